"""Stored device readings: flattened rows, regional totals and distribution statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import utc_day
from pacegrid.operators.scaling import min_max_scaler, scale_columns, zscore_scaler
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.tables import Source, Tables, open_tables

# Metrics recorded in the access and activity documents.
FEEDS = ("accesses", *ACTIVITY_TYPES)


def explode_quantities(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-null ``quantity``, keeping ``columns``. Device names are not read."""
    projected = documents.select(*columns, F.col("activity.quantity").alias("quantity"))
    return projected.withColumn("quantity", F.explode("quantity")).filter(
        F.col("quantity").isNotNull()
    )


def quantity_of(activity_type: str) -> Column:
    """Return ``quantity`` for this type and null otherwise, to aggregate all types in one pass."""
    return F.when(F.col("activity_type") == activity_type, F.col("quantity"))


def access_totals(documents: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum accesses per group, omitting groups that have only nulls."""
    reports = documents.filter(F.col("accesses").isNotNull())
    return reports.groupBy(*group_cols).agg(F.sum("accesses").alias("total_accesses"))


def feed_totals(tables: Tables, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute feed totals, mean readings and the ``latest`` timestamp per region, including null.

    Pass ``group_cols=["day"]`` for daily totals. A total is null if it has no input values or
    overflows 64 bits. Spark prunes the aggregates that the caller does not use.
    """
    header_cols = "region", "epoch_s", utc_day().alias("day")
    quantity = F.explode_outer("activity.quantity").alias("quantity")
    readings = with_canonical_region(tables["activity_docs"], tables)
    reports = with_canonical_region(tables["access_docs"], tables).select(
        *header_cols, "accesses"
    )
    measurements = (
        readings.select(*header_cols, "activity_type", "activity")
        .select("region", "epoch_s", "day", "activity_type", quantity)
        .unionByName(reports, allowMissingColumns=True)
    )
    return measurements.groupBy(*group_cols, "region").agg(
        F.sum("accesses").alias("total_accesses"),
        *(
            F.try_sum(quantity_of(name)).alias(f"total_{name}")
            for name in ACTIVITY_TYPES
        ),
        *(F.avg(quantity_of(name)).alias(f"mean_{name}") for name in ACTIVITY_TYPES),
        F.max("epoch_s").alias("latest"),
    )


def score_totals(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the regions that have all four totals and min-max scale each total within its group."""
    complete_totals = totals.dropna(
        subset=["region", *(f"total_{feed}" for feed in FEEDS)]
    )
    specs = {f"norm_{feed}": (f"total_{feed}", min_max_scaler()) for feed in FEEDS}
    return scale_columns(complete_totals, specs, group_cols, small_groups=True)


def activity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total accesses, steps, squats and push-ups per region, both raw and scaled to 0..1.

    Documents are attributed by their own ``region`` field. Regions missing any total are dropped
    before scaling, so they do not affect the other regions' scores.
    """
    metric_cols = (f"{prefix}_{feed}" for prefix in ("total", "norm") for feed in FEEDS)
    return score_totals(feed_totals(open_tables(spark, source))).select(
        "region", *metric_cols
    )


def regional_quantities(tables: Tables) -> DataFrame:
    """Return each stored quantity with its ``activity_type`` and canonical ``region``."""
    return explode_quantities(
        filter_and_normalize_regions(tables["activity_docs"], tables),
        "region",
        "activity_type",
    )


def activity_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean and sample stddev of readings per region and activity type."""
    return (
        regional_quantities(open_tables(spark, source))
        .groupBy("region", "activity_type")
        .agg(
            F.count("*").alias("readings"),
            F.avg("quantity").alias("mean_quantity"),
            F.stddev_samp("quantity").alias("sd_quantity"),
        )
    )


def approx_reading_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of readings per region and activity type.

    Each result is an observed value with a relative rank error of at most ``1 / accuracy``. Groups
    are reduced to mergeable sketches, so raw readings are not shuffled.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        regional_quantities(open_tables(spark, source))
        .groupBy("region", "activity_type")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("quantity", probabilities, accuracy).alias("quantity"),
        )
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "quantity"))
    return quantiles.select("region", "activity_type", "readings", pairs).select(
        "region", "activity_type", "pct", "readings", "quantity"
    )


def explode_readings(
    spark: SparkSession, source: Source, activity_type: str | None = None
) -> DataFrame:
    """Flatten the nested activity documents to one row per reading."""
    documents = open_tables(spark, source)["activity_docs"].withColumn("day", utc_day())
    if activity_type is not None:
        documents = documents.filter(F.col("activity_type") == activity_type)
    header_cols = ["day", "city_code", "region", "activity_type"]
    return documents.select("doc_id", *header_cols, F.posexplode("activity")).select(
        "doc_id",
        (F.col("pos") + 1).alias("reading_no"),
        *header_cols,
        "col.device",
        "col.quantity",
    )


def reading_zscores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reading's z-score and min-max scaled value within its day and activity type."""
    documents = open_tables(spark, source)["activity_docs"].withColumn("day", utc_day())
    group_cols = ["day", "activity_type"]
    elements = F.posexplode("activity.quantity").alias("pos", "quantity")
    readings = (
        documents.select("doc_id", *group_cols, elements)
        .select(
            "doc_id", (F.col("pos") + 1).alias("reading_no"), *group_cols, "quantity"
        )
        .filter(F.col("quantity").isNotNull())
    )
    specs = {
        "z": ("quantity", zscore_scaler(digits=2)),
        "scaled": ("quantity", min_max_scaler()),
    }
    return scale_columns(readings, specs, group_cols)
