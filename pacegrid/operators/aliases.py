"""Resolve aliases to canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE_LIMIT = 64


class AliasResolver:
    """Resolve names using a two-column lookup table: unique alias, then canonical name.

    A table with at most ``inline_limit`` rows is inlined as an expression. Unlike a join, this
    preserves Spark's size estimate, so the optimizer still treats a small dimension table as small
    after its names are normalized. Larger lookup tables are joined.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._table = table.toDF("_spelling", "_name")
        first_rows = self._table.take(inline_limit + 1)
        self._inline = dict(first_rows) if len(first_rows) <= inline_limit else None

    def canonical(self, df: DataFrame, column: str) -> DataFrame:
        """Resolve ``column`` with one exact-match lookup, leaving unmatched values unchanged."""
        if self._inline is not None:
            return df.replace(self._inline, subset=[column]) if self._inline else df
        return (
            df.join(self._table, F.col(column) == F.col("_spelling"), "left")
            .withColumn(column, F.coalesce("_name", column))
            .drop("_spelling", "_name")
        )
