"""Upsert by key, implemented as an aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_VERSION_COLUMN = "first_version"
LAST_VERSION_COLUMN = "last_version"


def with_version_columns(df: DataFrame, version: Column) -> DataFrame:
    """Initialize both version columns to ``version``, which orders a document's records."""
    return df.withColumns({FIRST_VERSION_COLUMN: version, LAST_VERSION_COLUMN: version})


def upsert_by_key(
    df: DataFrame,
    keys: Sequence[str],
    header_cols: Sequence[str],
    payload_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per key, with the earliest ``header_cols`` and the latest ``payload_cols``.

    The result retains both version columns, so it can be unioned with new rows and merged again.
    The merge is idempotent and order-independent, so late and replayed input is safe. Hot keys
    are partially aggregated before the shuffle. ``extra_aggs`` are also computed per key.
    """

    def select_version(agg_fn, version_col: str, columns: Sequence[str]) -> Column:
        return agg_fn(F.struct(*columns, version_col), version_col)

    merged = df.groupBy(*keys).agg(
        select_version(F.min_by, FIRST_VERSION_COLUMN, header_cols).alias("_first"),
        select_version(F.max_by, LAST_VERSION_COLUMN, payload_cols).alias("_last"),
        *extra_aggs,
    )
    return merged.select("*", "_first.*", "_last.*").drop("_first", "_last")
