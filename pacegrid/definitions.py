"""DuckDB reference queries that define each job's expected output.

The queries live in the ``sql`` directories next to the jobs, and tests compare each job with its
query. They favor readability, so they use loops and all-pairs comparisons that the jobs avoid.

A file declares its dependencies with a ``-- uses: first, second`` line. With
``first as table``, subsequent queries read ``first`` in place of that input table.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a query and its transitive dependencies in topological order."""
    sql, ctes = _load_sql_files()[name], {}
    for line in _USES_PATTERN.findall(sql):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes |= _resolve_dependencies(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
    return ctes | {name: sql}


def exists(name: str) -> bool:
    """Check whether a reference query with this name exists."""
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
