"""Estimates of each municipality's daily active population, using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction of sports participants who are active on a given day.
ACTIVE_FRACTION = Decimal("0.5")

# Fraction of active people who do squats; the same fraction applies to push-ups.
STRENGTH_FRACTION = Decimal("0.078")


def estimate_active_population() -> Column:
    """Estimate the unrounded active population from ``population`` and ``sporty_pop``."""
    return F.col("population") * F.col("sporty_pop") * ACTIVE_FRACTION


def steps_cohort() -> Column:
    """Return the size of the steps cohort: the entire active population, rounded half up."""
    return F.round(estimate_active_population()).cast("bigint")


def strength_cohort() -> Column:
    """Return the size of the squats or push-ups cohort, rounded half to even."""
    return F.bround(steps_cohort() * STRENGTH_FRACTION).cast("bigint")
