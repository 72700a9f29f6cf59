"""Flat device feeds: reading statistics, device coverage, sampling and population weighting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import row_sum
from pacegrid.operators.raking import rake
from pacegrid.operators.sampling import repeat_rows, sample_per_group
from pacegrid.operators.scaling import compute_column_stats
from pacegrid.plans.cohorts import steps_cohort, strength_cohort
from pacegrid.plans.regions import join_city_region, filter_and_normalize_regions
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.files import write_csv
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import (
    Location,
    checkpoint,
    join_path,
    resolve_output_folder,
    overwrite_table,
)

# Sketches have 2**14 entries, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# Inclusive population lower bounds for size classes 2, 3 and 4.
SIZE_CLASS_LOWER_BOUNDS = (2_000, 10_000, 50_000)


def unpivot_activity_types(
    df: DataFrame, id_cols: Sequence[str], value_col: str = "quantity"
) -> DataFrame:
    """Unpivot the steps, squats and pushups columns into one row per non-null value."""
    unpivoted = df.unpivot(
        list(id_cols), list(ACTIVITY_TYPES), "activity_type", value_col
    )
    return unpivoted.filter(F.col(value_col).isNotNull())


def _has_count() -> Column:
    return F.coalesce(*ACTIVITY_TYPES).isNotNull()


def regional_feed_means(tables: Tables) -> DataFrame:
    """Average steps, squats and push-ups per region, pre-aggregating by city before the join."""
    sums = (F.sum(F.col(name).cast("double")).alias(name) for name in ACTIVITY_TYPES)
    counts = (F.count(name).alias(f"n_{name}") for name in ACTIVITY_TYPES)
    means = (
        F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name)
        for name in ACTIVITY_TYPES
    )
    city_totals = tables["device_logs"].groupBy("city_code").agg(*sums, *counts)
    return join_city_region(city_totals, tables).groupBy("region").agg(*means)


def union_device_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three device feeds in long format by activity type, keeping duplicates."""
    logs = open_tables(spark, source)["device_logs"]
    return unpivot_activity_types(logs, ["device", "city_code", "log_date"])


def reading_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, range, mean and standard deviation per feed as a data quality check."""
    tables = open_tables(spark, source)
    device_stats = compute_column_stats(tables["device_logs"], ACTIVITY_TYPES, "feed")
    return device_stats.unionByName(
        compute_column_stats(tables["access_docs"], ["accesses"], "feed")
    )


def device_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare distinct devices with the estimated active population per municipality and activity.

    Counts are exact. Rows are pre-aggregated by device to avoid skew from large cities.
    """
    tables = open_tables(spark, source)
    readings = union_device_feeds(spark, tables).withColumnRenamed("city_code", "istat")
    device_counts = (
        readings.drop("quantity")
        .distinct()
        .groupBy("istat", "activity_type", "device")
        .agg(F.count("log_date").alias("days"))
        .groupBy("istat", "activity_type")
        .agg(F.count("*").alias("devices"), F.sum("days").alias("device_days"))
    )
    cohorts = {
        "steps": steps_cohort(),
        "squats": strength_cohort(),
        "pushups": strength_cohort(),
    }
    return (
        tables["municipalities"]
        .withColumns(cohorts)
        .unpivot("istat", list(cohorts), "activity_type", "cohort")
        .join(device_counts, ["istat", "activity_type"], "left")
        .fillna(0, ["devices", "device_days"])
        .withColumn("coverage", F.try_divide("devices", "cohort"))
        .select(
            "istat", "activity_type", "devices", "device_days", "cohort", "coverage"
        )
    )


def _regional_device_logs(tables: Tables) -> DataFrame:
    """Return logs with at least one activity count, joined to their region.

    Device IDs are hashed because sketches ignore empty strings.
    """
    logs = (
        tables["device_logs"]
        .filter(_has_count())
        .withColumn("device", F.xxhash64("device"))
    )
    return join_city_region(logs, tables)


def approx_active_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct devices per region, for each feed and across all feeds (``any``).

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of devices,
    not on row order or duplicates.
    """

    def estimate_device_count(condition: Column) -> Column:
        sketch = F.theta_sketch_agg(F.when(condition, F.col("device")), SKETCH_BITS)
        return F.theta_sketch_estimate(sketch)

    filters = {name: F.col(name).isNotNull() for name in ACTIVITY_TYPES} | {
        "any": F.lit(True)
    }
    return (
        _regional_device_logs(open_tables(spark, source))
        .groupBy("region")
        .agg(
            *(
                estimate_device_count(condition).alias(name)
                for name, condition in filters.items()
            )
        )
        .unpivot("region", list(filters), "feed", "devices")
        .filter(F.col("devices") > 0)
    )


def estimate_rolling_device_counts(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct devices per day and over the trailing ``window_days`` from HLL sketches."""
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("region", F.date_add("log_date", "age").alias("log_date"))
        .agg(
            F.max(daily_estimate).alias("day_devices"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_devices"),
        )
        .filter(F.col("day_devices").isNotNull())
    )


def approx_weekly_devices(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Estimate each region's daily and rolling seven-day active devices.

    A single scan of the logs builds a HyperLogLog sketch of at most 16 KB per region and day. The
    sketches are stored as ``device_sketches`` and can be merged to query any other date range.
    """
    sketches = (
        _regional_device_logs(open_tables(spark, source))
        .filter(F.col("log_date").isNotNull())
        .groupBy("region", "log_date")
        .agg(F.hll_sketch_agg("device", SKETCH_BITS).alias("sketch"))
    )
    stored = overwrite_table(
        sketches, join_path(resolve_output_folder(spark, output), "device_sketches")
    )
    return estimate_rolling_device_counts(stored)


def sampled_regional_means(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` readings per region and activity type, and return the sample means.

    The sample is written to the CSV table ``sampled_readings`` for offline analysis. Each reading
    is keyed by its values and occurrence number, so duplicates are sampled independently. The
    sample is deterministic for the same rows and seed, regardless of partitioning or row order.
    """
    tables = open_tables(spark, source)
    group_cols = ["region", "activity_type"]
    feeds = union_device_feeds(spark, tables)
    readings = join_city_region(
        repeat_rows(feeds.groupBy(feeds.columns).count()), tables
    )
    key_cols = ["device", "city_code", "log_date", "quantity", "copy"]
    sample = checkpoint(
        sample_per_group(readings, group_cols, key_cols, size, seed).drop("copy")
    )
    write_csv(
        sample.drop("group_size"),
        join_path(resolve_output_folder(spark, output), "sampled_readings"),
    )
    return sample.groupBy(*group_cols).agg(
        F.max("group_size").alias("readings"),
        F.count("*").alias("sampled"),
        F.avg("quantity").alias("sample_mean"),
    )


def panel_raking(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Rake the step-counting device panel to population totals by region and size class.

    ``weight`` is the number of residents represented by each device in the municipality.
    """
    tables = open_tables(spark, source)
    device_counts = (
        tables["device_logs"]
        .filter(F.col("steps").isNotNull())
        .groupBy(F.col("city_code").alias("istat"))
        .agg(F.count_distinct("device").alias("devices"))
    )
    population = F.col("population")
    size_class = 1 + row_sum(
        (population >= bound).cast("int") for bound in SIZE_CLASS_LOWER_BOUNDS
    )
    panel = checkpoint(
        filter_and_normalize_regions(
            tables["municipalities"].filter(population > 0), tables
        )
        .join(device_counts, "istat")
        .select(
            "istat", "region", size_class.alias("size_class"), "devices", "population"
        )
    )
    weighted = rake(
        panel, ["region", "size_class"], "devices", "population", iterations
    )
    return weighted.select("istat", "region", "size_class", "devices", "weight")
