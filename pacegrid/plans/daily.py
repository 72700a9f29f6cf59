"""Daily regional index: computation, storage, lookup and trends."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacegrid.functions.days import (
    DayRange,
    Days,
    list_days,
    is_epoch_in_days,
    is_date_in_days,
)
from pacegrid.operators.relational import conform_schema
from pacegrid.plans.activity import feed_totals, score_totals
from pacegrid.plans.density import regional_density
from pacegrid.plans.index import combine_scores
from pacegrid.plans.interest import INDEX_KEYWORD, keyword_interest, score_interest
from pacegrid.plans.regions import region_rank
from pacegrid.sources.day_table import DayPartitionedTable
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import Location, join_path, resolve_output_folder

DAILY_INDEX_SCHEMA = """
    day date, region string, ratio double, interest bigint, total_accesses double,
    total_steps bigint, total_squats bigint, total_pushups bigint, index_value double"""


def daily_results_table(spark: SparkSession, output: str) -> DayPartitionedTable:
    """Return the day-partitioned ``daily_index`` table under ``output``."""
    return DayPartitionedTable(
        spark, join_path(output, "daily_index"), DAILY_INDEX_SCHEMA
    )


def filter_tables_by_days(tables: Tables, days: Days | None) -> Tables:
    """Filter the activity, access and search tables to ``days``; None keeps all days."""
    if days is None:
        return tables
    return tables.replace(
        activity_docs=tables["activity_docs"].filter(is_epoch_in_days(days)),
        access_docs=tables["access_docs"].filter(is_epoch_in_days(days)),
        search_interest=tables["search_interest"].filter(
            is_date_in_days(F.col("search_date"), days)
        ),
    )


def daily_interest(tables: Tables) -> DataFrame:
    """Return raw and scaled search interest per region and ``day``."""
    interest = score_interest(keyword_interest(tables, [INDEX_KEYWORD], F.lit(True)))
    return interest.withColumnRenamed("search_date", "day")


def with_daily_index(
    feed_scores: DataFrame, tables: Tables, density: DataFrame | None = None
) -> DataFrame:
    """Add density, daily search interest and the index to scaled totals per day and region.

    Facility density does not vary by day, so a precomputed ``density`` can be passed in.
    """
    density = regional_density(tables) if density is None else density
    return combine_scores(
        density, daily_interest(tables), feed_scores, ["day", "region"]
    )


def compute_daily_index(
    tables: Tables, days: Days | None = None, density: DataFrame | None = None
) -> DataFrame:
    """Compute the index for each of ``days`` (default: all) from its own documents and searches."""
    tables = filter_tables_by_days(tables, days)
    feed_scores = score_totals(feed_totals(tables, ["day"]), ["day"])
    return conform_schema(
        with_daily_index(feed_scores, tables, density), DAILY_INDEX_SCHEMA
    )


def daily_index(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    between: DayRange | None = None,
) -> DataFrame:
    """Compute and store the six indicators and the index for every day and region.

    If ``between`` is set, only that date range is read, overwritten and returned.
    """
    days = list_days(between) if between else None
    results = daily_results_table(spark, resolve_output_folder(spark, output))
    results.write(compute_daily_index(open_tables(spark, source), days), days)
    return results.read(days)


def index_lookup(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    between: DayRange | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the stored daily index, ranked within each day; defaults to the latest seven days.

    Only the requested day partitions are read. Ranks are computed across all regions before the
    ``regions`` filter is applied. If ``output`` has no results yet, all days are backfilled first.
    """
    results = daily_results_table(spark, resolve_output_folder(spark, output))
    if not results.days():
        results.write(compute_daily_index(open_tables(spark, source)))
    if between is None and (latest_day := results.latest_day()):
        between = latest_day - timedelta(days=6), latest_day
    ranked = results.read(list_days(between) if between else []).select(
        "day",
        "region",
        "index_value",
        region_rank("index_value", ["day"]).alias("day_rank"),
        F.count("*").over(Window.partitionBy("day")).cast("int").alias("regions"),
    )
    return (
        ranked
        if regions is None
        else ranked.filter(F.col("region").isin(list(regions)))
    )


def index_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's daily index with its previous-day value, 7-day mean and rank gain.

    Windows use calendar-day ranges, so an older row never substitutes for a missing day.
    """
    window = Window.partitionBy("region").orderBy(F.unix_date("day"))
    previous_day_window = window.rangeBetween(-1, -1)
    week_window = window.rangeBetween(-6, 0)
    return (
        compute_daily_index(open_tables(spark, source))
        .withColumn("day_rank", region_rank("index_value", ["day"]))
        .select(
            "day",
            "region",
            "index_value",
            F.max("index_value").over(previous_day_window).alias("previous_value"),
            F.avg("index_value").over(week_window).alias("week_mean"),
            F.count("*").over(week_window).cast("int").alias("week_days"),
            "day_rank",
            (F.max("day_rank").over(previous_day_window) - F.col("day_rank")).alias(
                "rank_gain"
            ),
        )
    )
