"""Expected facility accesses, estimated from each municipality's active population."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacegrid.functions.days import DayRange, utc_day
from pacegrid.functions.numeric import DENOISE_DIGITS, lookup
from pacegrid.operators.relational import expand_date_spine
from pacegrid.plans.cohorts import estimate_active_population
from pacegrid.sources.tables import Source, Tables, open_tables

# Fraction of the remaining demand allocated to each typology, applied in this order.
DEMAND_FRACTIONS = {
    "fitness_centre": 1 / 3,
    "swimming_pool": 1 / 3,
    "stadium": 1 / 3,
    "swimming_area": 3 / 4,
    "ice_rink": 1 / 5,
}

# Once the unallocated share after a pass is at or below this threshold, it is split equally.
SMALL_REMAINDER = 0.1

PLANNING_PERIOD = date(2022, 8, 1), date(2022, 9, 1)


def typology_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the facility count and demand share per municipality and typology.

    Demand is allocated in passes until at most ``SMALL_REMAINDER`` is left. Each pass shrinks the
    remainder by a constant ratio, so shares are computed in closed form as a geometric series.
    Typologies missing from ``DEMAND_FRACTIONS`` get a share of zero.
    """
    places = open_tables(spark, source)["places"]
    priorities = {
        typology: priority for priority, typology in enumerate(DEMAND_FRACTIONS)
    }
    window = Window.partitionBy("istat").orderBy(lookup("typology", priorities))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fraction = F.col("fraction")
    ratio = F.col("left_by_pass")
    num_typologies = F.col("takers")
    first_pass = (
        places.groupBy("istat", "typology")
        .agg(F.count("*").alias("facilities"))
        .withColumn("fraction", lookup("typology", DEMAND_FRACTIONS))
        .withColumns(
            {
                "taken": fraction
                * F.coalesce(F.product(1 - fraction).over(preceding), F.lit(1.0)),
                "left_by_pass": F.product(1 - fraction).over(unbounded),
                "takers": F.count(fraction).over(unbounded),
            }
        )
    )
    remainder = ratio ** F.ceil(F.log(F.lit(SMALL_REMAINDER)) / F.log(ratio))
    allocation = (
        F.col("taken") * (1 - remainder) / (1 - ratio) + remainder / num_typologies
    )
    share = (
        F.when(fraction.isNull(), 0.0)
        .when(num_typologies == 1, 1.0)
        .otherwise(allocation)
    )
    return first_pass.select("istat", "typology", "facilities", share.alias("share"))


def expected_accesses(tables: Tables) -> DataFrame:
    """Return expected accesses per place, with ``region``, by known municipality and typology."""
    active_pop = estimate_active_population().cast("double")
    accesses = (
        F.sqrt(F.when(active_pop >= 0, active_pop))
        * F.col("share")
        / F.col("facilities")
    )
    return (
        typology_shares(tables.spark, tables)
        .join(tables["municipalities"], "istat")
        .withColumn("expected_accesses", F.floor(accesses + 10.0**-DENOISE_DIGITS))
        .select("istat", "typology", "region", "expected_accesses")
    )


def _places_with_expected_accesses(tables: Tables) -> DataFrame:
    return tables["places"].join(expected_accesses(tables), ["istat", "typology"])


def allocate_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily accesses for every facility in a known municipality.

    A municipality's demand is the square root of its active population. It is split among
    typologies by ``typology_shares``, then equally among their places, and rounded down.
    """
    allocated = _places_with_expected_accesses(open_tables(spark, source))
    return allocated.select("place_id", "istat", "typology", "expected_accesses")


def demand_calendar(
    spark: SparkSession, source: Source, between: DayRange = PLANNING_PERIOD
) -> DataFrame:
    """Return expected accesses per facility and day in ``between``, as a baseline for actuals."""
    return expand_date_spine(
        _places_with_expected_accesses(open_tables(spark, source)), between
    ).select(
        "place_id", "day", "epoch_s", "istat", "region", "typology", "expected_accesses"
    )


def accesses_versus_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each facility's mean accesses per reporting day with its allocated demand."""
    tables = open_tables(spark, source)
    reported_accesses = (
        tables["access_docs"]
        .filter(F.col("accesses").isNotNull())
        .groupBy("place_id")
        .agg(
            F.count_distinct(utc_day()).alias("days_reported"),
            F.sum("accesses").alias("total"),
        )
    )
    mean_accesses = F.try_divide("total", "days_reported")
    return (
        allocate_demand(spark, tables)
        .join(reported_accesses, "place_id", "left")
        .select(
            "place_id",
            "expected_accesses",
            F.coalesce("days_reported", F.lit(0)).alias("days_reported"),
            mean_accesses.alias("mean_accesses"),
            F.try_divide(mean_accesses, "expected_accesses").alias("load_factor"),
        )
    )
