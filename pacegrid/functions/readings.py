"""Per-row aggregations over a document's array of readings.

Aggregating within the row avoids shuffling the large arrays of big cities, and lets the
Parquet reader prune the nested device names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacegrid.functions.sums import WIDE_INTEGER


def list_length(activity_col: str = "activity") -> Column:
    """Count all readings, including those with a null quantity. A null array yields 0."""
    return F.coalesce(F.array_size(F.col(activity_col)["quantity"]), F.lit(0)).cast(
        "bigint"
    )


def quantity_count(activity_col: str = "activity") -> Column:
    """Count the non-null quantities."""
    non_null_quantities = F.array_compact(F.col(activity_col)["quantity"])
    return F.coalesce(F.array_size(non_null_quantities), F.lit(0)).cast("bigint")


def quantity_sum(activity_col: str = "activity") -> Column:
    """Sum the non-null quantities as a ``WIDE_INTEGER``, returning 0 if there are none."""

    def sum_as(data_type: str) -> Column:
        def add(acc: Column, quantity: Column) -> Column:
            return F.try_add(acc, F.coalesce(quantity, F.lit(0)))

        return F.aggregate(
            F.col(activity_col)["quantity"], F.lit(0).cast(data_type), add
        )

    # Fall back to the slower decimal sum only when the bigint sum overflows.
    return F.coalesce(sum_as("bigint"), sum_as(WIDE_INTEGER), F.lit(0))
