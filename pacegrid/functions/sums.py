"""Order-independent sums that cannot overflow on valid input.

A double is decomposed into a power-of-two scale and a decimal. Decimals with the same scale sum
exactly, so a value of any magnitude can be retracted without leaving rounding error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacegrid.functions.numeric import is_finite

WIDE_INTEGER = "decimal(38,0)"

# Width of each scale bucket in bits. Scale 1 covers roughly 1e-6 to 1e6.
_SCALE_BITS = 40


def wide_sum(value_col: str) -> Column:
    """Aggregate function: return the exact sum of an integer column."""
    return F.sum(F.col(value_col).cast(WIDE_INTEGER))


def try_cast_bigint(total: Column) -> Column:
    """Cast an exact sum to bigint, returning null on overflow."""
    return total.try_cast("bigint")


def decompose_double(value_col: str) -> dict[str, Column]:
    """Split a double into ``digits * scale``. Sum ``digits`` by ``scale`` for ``sum_decomposed``."""
    value = F.coalesce(value_col, F.lit(0.0))
    exponent = (
        F.coalesce(F.rint(F.log2(F.abs(value)) / _SCALE_BITS), F.lit(0)) * _SCALE_BITS
    )
    scale = F.pow(2.0, F.least(F.greatest(exponent, F.lit(-1060)), F.lit(1020)))
    return {
        "scale": F.when(is_finite(value), scale).otherwise(value),
        "digits": F.when(is_finite(value), value / scale)
        .otherwise(1)
        .cast("decimal(38,20)"),
    }


def sum_decomposed() -> Column:
    """Aggregate function: combine summed ``digits``, one row per ``scale``, into a double."""
    partial_sums = F.collect_list(
        F.when(F.col("digits") != 0, F.col("digits") * F.col("scale"))
    )
    return F.aggregate(F.sort_array(partial_sums), F.lit(0.0), lambda acc, x: acc + x)
