"""Rounding, rates and scaling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this decimal place are floating-point noise, not information.
DENOISE_DIGITS = 9


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double as NumPy does: scale it, round half to even, scale back.

    ``round`` and ``bround`` work on the decimal text of the number and give other results.
    Adding zero turns ``-0.0`` into ``0.0``.
    """
    factor = 10.0**digits
    return F.rint(value * factor) / factor + 0.0


def denoise(value: Column) -> Column:
    """Drop floating-point noise, so that values that are equal on paper compare as equal."""
    return F.round(value, DENOISE_DIGITS)


def ceil_to(value: Column, digits: int) -> Column:
    """Round up to ``digits`` places, as a decimal. Noise above an exact value adds nothing."""
    return F.ceil(value.cast(f"decimal(28,{DENOISE_DIGITS})"), digits)


def rate_per(count: Column, base: Column, per: int = 100_000) -> Column:
    """``count`` for every ``per`` units of ``base``; null when ``base`` is 0."""
    return F.try_divide(count, base) * per


def min_max_scale(value: Column, low: Column | int, high: Column | int) -> Column:
    """Map ``low`` to 0 and ``high`` to 1, without clipping."""
    return (value - low) / (high - low)


def row_sum(values: Iterable[Column]) -> Column:
    """Add columns from left to right; one null makes the sum null."""
    return reduce(operator.add, values)


def row_mean(columns: Iterable[str]) -> Column:
    """Equal-weight mean of the named columns, added in the order given."""
    values = [F.col(name) for name in columns]
    return row_sum(values) / len(values)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: the sum, or 0 for a group without any value."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_finite(value: Column) -> Column:
    """False for NaN and the infinities, null for null."""
    return F.abs(value) < float("inf")


def lookup(key: Column | str, table: Mapping) -> Column:
    """The value that a small fixed table gives for ``key``; null if it has none."""
    entries = (F.lit(part) for entry in table.items() for part in entry)
    return F.try_element_at(F.create_map(*entries), key)
