"""Helpers shared by the tests."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacegrid import definitions
from pacegrid.operators.relational import create_local_df
from pacegrid.schemas import TABLE_SCHEMAS

Rows = Iterable[Sequence]


def make_tables(spark: SparkSession, **rows: Rows) -> dict[str, DataFrame]:
    """Build a job's input DataFrames from the given rows. Unspecified tables are empty."""
    return {
        name: create_local_df(spark, rows.get(name, []), TABLE_SCHEMAS[name])
        for name in TABLE_SCHEMAS
    }


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(source_dir: Path, rows: Mapping[str, Rows]) -> Path:
    """Write each input table as an appendable Parquet directory under ``source_dir``.

    Streaming sources are split into two files so they can be read in two micro-batches.
    """
    for table in TABLE_SCHEMAS:
        table_rows = list(rows.get(table, []))
        num_files = (
            2
            if table in ("topic_records", "device_logs") and len(table_rows) > 1
            else 1
        )
        for part in range(num_files):
            write_rows(
                source_dir / f"{table}.parquet" / f"{part}.parquet",
                table,
                table_rows[part::num_files],
            )
    return source_dir


def query(source_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = source_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(source_dir: Path, name: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB and return its result."""
    return query(source_dir, definitions.build_query(name))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        repr(round(value, 6) if isinstance(value, float) else value)
        for value in floats_last
    ]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row} where {expected_row} was expected"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, source_dir: Path, name: str
) -> None:
    """Assert that a job's result matches the SQL definition ``name`` run on ``source_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql_definition(source_dir, name)
    assert actual.column_names == expected.column_names
    assert_rows_equal(sorted_rows(actual), sorted_rows(expected))


def data_files(directory: Path) -> set[str]:
    """List data files recursively. Spark never reuses a file name, so rewrites are detectable."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def start_concurrent_runs(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[Callable]:
    """Submit ``run`` with the parameters of each selected test that uses the calling fixture.

    On small tables, single-threaded query planning dominates, so several jobs can run concurrently.
    Yields a function that waits for the run with the given parameters and returns its result.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [test.callspec.params for test in tests]
    with ThreadPoolExecutor(6) as pool:
        futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
