"""Synthetic text and reference implementations for testing the training-data operators."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_parquet_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def min_reachable_nodes(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
