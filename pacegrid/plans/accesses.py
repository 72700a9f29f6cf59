"""Facility visits: most visited places, weekday statistics and reporting gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacegrid.functions.days import utc_day
from pacegrid.operators.ordering import top_k, compute_value_positions
from pacegrid.plans.activity import access_totals
from pacegrid.plans.density import places_with_region
from pacegrid.plans.regions import filter_and_normalize_regions
from pacegrid.sources.tables import Source, open_tables


def top_places(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the ``k`` most visited facilities per region and typology.

    Region and typology come from the register, not the reports. Ties are broken by lowest id.
    """
    tables = open_tables(spark, source)
    place_totals = (
        places_with_region(spark, tables)
        .filter(F.col("region").isNotNull())
        .join(access_totals(tables["access_docs"], ["place_id"]), "place_id")
    )
    order_by = [F.desc("total_accesses"), "place_id"]
    return top_k(
        place_totals, ["region", "typology"], order_by, k, "place_rank"
    ).select(
        "region", "typology", "place_rank", "place_id", "place_name", "total_accesses"
    )


def weekday_accesses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total, mean and exact median of accesses per region, typology and weekday.

    Monday is 1. The median is derived from the cumulative frequencies of distinct values, which
    avoids collecting all of a group's reports in a single task.
    """
    tables = open_tables(spark, source)
    group_cols = ["region", "typology", "weekday"]
    reports = (
        filter_and_normalize_regions(tables["access_docs"], tables)
        .filter(F.col("typology").isNotNull() & F.col("accesses").isNotNull())
        .withColumn("weekday", F.weekday(utc_day()) + 1)
    )
    frequency = F.col("copies")
    last_pos = F.col("last_position")
    median_pos = (F.col("group_size") + 1) / 2

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(last_pos - frequency + 1, last_pos), F.col("accesses")
            )
        )

    total = F.sum(F.col("accesses") * frequency)
    return (
        compute_value_positions(reports, group_cols, "accesses")
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("documents"),
            total.alias("total_accesses"),
            (total / F.sum(frequency)).alias("mean_accesses"),
            ((value_at(F.floor(median_pos)) + value_at(F.ceil(median_pos))) / 2).alias(
                "median_accesses"
            ),
        )
    )


def missing_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Find each place's ranges of consecutive days without a report.

    The date range spans the first to the last day of any document. To avoid a date spine, each
    place gets a sentinel date just before and just after the range, and gaps are found with a lag.
    """
    tables = open_tables(spark, source)
    places = tables["places"].select("place_id")
    documents = tables["access_docs"].withColumn("day", utc_day())
    sentinel_days = F.array(F.date_sub(F.min("day"), 1), F.date_add(F.max("day"), 1))
    sentinels = places.withColumn("days", documents.agg(sentinel_days).scalar())
    reported_days = (
        documents.filter(F.col("accesses").isNotNull())
        .select("place_id", "day")
        .distinct()
    )
    place_days = reported_days.join(places, "place_id", "left_semi").union(
        sentinels.select("place_id", F.explode("days"))
    )
    previous_day = F.lag("day").over(Window.partitionBy("place_id").orderBy("day"))
    return place_days.select(
        "place_id",
        F.date_add(previous_day, 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.date_diff("day", previous_day) - 1).alias("days"),
    ).filter(F.col("days") > 0)
