"""Anomaly detection for faulty and cheating devices.

Every reading included in the regional means is screened, including superseded and undated uploads.
Each device's history in each feed is aggregated into a few signals, where higher values are more
anomalous. A signal's baseline is estimated from peer devices, using a median and a spread that are
robust to outliers. Sparse data never disables a signal: short histories get a wider spread, and
the baselines of small regions are shrunk towards the national baselines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacegrid.functions.numeric import lookup
from pacegrid.plans.devices import unpivot_activity_types, regional_feed_means
from pacegrid.plans.regions import with_canonical_region
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import materialize

THRESHOLD = 4.5

# Lower bound on each signal's spread, for when nearly all devices have the same value.
MIN_SPREADS = {
    "inflated": 0.1,
    "deflated": 0.4,
    "spike": 0.55,
    "shifted": 0.3,
    "negative": 1.0,
    "frozen": 2.2,
    "invalid": 0.08,
    "roaming": 0.23,
    "flooding": 1.0,
}

# The z-score of the upper quartile of a normal distribution.
_NORMAL_QUARTILE_Z = 0.6745

_FEED_KEY = ("device", "activity_type")


def _aggregate_device_days(logs_df: DataFrame) -> DataFrame:
    """Aggregate uploads to one row per device, feed and day. Undated rows use their arrival date.

    ``repeats`` counts the consecutive preceding reported days with the same maximum count.
    """
    day = F.coalesce("log_date", F.col("received_at").cast("date")).alias("day")
    readings_df = unpivot_activity_types(
        logs_df, ["device", "city_code", "log_date", "received_at"]
    )
    daily_df = readings_df.groupBy(*_FEED_KEY, day).agg(
        F.count("*").alias("readings"),
        F.min("quantity").alias("low"),
        F.max("quantity").alias("high"),
        F.max("city_code").alias("city_code"),
    )
    window = Window.partitionBy(*_FEED_KEY).orderBy("day")
    row_num = F.row_number().over(window)
    has_changed = ~F.lag("high").over(window).eqNullSafe(F.col("high"))
    numbered_df = daily_df.withColumns(
        {"place": row_num, "change": F.when(has_changed, row_num)}
    )
    return numbered_df.withColumn(
        "repeats", F.col("place") - F.max("change").over(window)
    )


def _signal_aggregates() -> dict[str, Column]:
    """Build signal aggregates over daily rows, on a log scale as users differ multiplicatively."""
    num_days = F.count("*")
    log_highs = F.sort_array(F.collect_list(F.log("high")), asc=False)
    median_index = F.floor(F.size(log_highs) / 2).cast("int")
    # Trim the two highest and two lowest days as possible outliers, or fewer for short histories.
    trim_count = F.least(median_index, F.lit(2))
    log_max, trimmed_max, trimmed_min = (
        F.get(log_highs, i) for i in (0, trim_count, F.size(log_highs) - 1 - trim_count)
    )
    return {
        "inflated": trimmed_max,
        "deflated": -log_max,
        "spike": log_max - F.get(log_highs, median_index),
        "shifted": trimmed_max - trimmed_min,
        "negative": F.log1p(F.greatest(-F.min("low").cast("double"), F.lit(0.0))),
        # Weight repeats by magnitude: small counts repeat by chance, but large ones rarely do.
        "frozen": F.max(F.col("repeats") * F.log1p(F.abs(F.col("high") * 0.3))),
        "invalid": F.count_if(F.col("low") <= 0) / (num_days + 3),
        "roaming": F.greatest(F.size(F.collect_set("city_code")) - 1, F.lit(0))
        / F.sqrt(num_days + 1),
        "flooding": F.log(F.sum("readings") / num_days),
    }


def _device_signals(tables: Tables) -> DataFrame:
    """Return one row per device, feed and signal, with the region of its most frequent city."""
    regions_df = with_canonical_region(
        tables["municipalities"].select("istat", "region"), tables
    )
    device_stats_df = (
        _aggregate_device_days(tables["device_logs"])
        .groupBy(*_FEED_KEY)
        .agg(
            F.count("*").alias("days"),
            F.mode("city_code", deterministic=True).alias("istat"),
            *(signal.alias(name) for name, signal in _signal_aggregates().items()),
        )
        .join(regions_df, "istat", "left")
    )
    signals_df = materialize(device_stats_df).unpivot(
        [*_FEED_KEY, "region", "days"], list(MIN_SPREADS), "signal", "value"
    )
    return signals_df.filter(F.col("value").isNotNull())


def _norms(signals_df: DataFrame, group_cols: list[str], output_col: str) -> DataFrame:
    """Compute each group's ``centre``, ``spread`` and ``peers`` count as struct ``output_col``."""
    quantiles = F.percentile_approx("value", [0.5, 0.75], 2000)
    spread = F.greatest(
        (quantiles[1] - quantiles[0]) / _NORMAL_QUARTILE_Z,
        lookup("signal", MIN_SPREADS),
    )
    baseline = F.struct(
        quantiles[0].alias("centre"),
        spread.alias("spread"),
        F.count("*").alias("peers"),
    )
    return materialize(signals_df.groupBy(*group_cols).agg(baseline.alias(output_col)))


def implausible_devices(
    spark: SparkSession,
    source: Source,
    threshold: float = THRESHOLD,
    national_weight: int = 200,
) -> DataFrame:
    """Score every device that reported a count by its most anomalous signal, and flag outliers.

    ``score`` is the distance from the device's peers in robust standard deviations, and ``flagged``
    is true when it exceeds ``threshold``. Regional baselines are blended with the national ones,
    weighted as ``national_weight`` devices. ``activity_type`` and ``signal`` identify the anomaly:

    - ``inflated``, ``deflated``: its highest daily counts are far above or below its peers'.
    - ``spike``: one upload far exceeds the device's median count.
    - ``shifted``: several days show a level shift relative to the rest.
    - ``negative``: it has reported a large negative count.
    - ``frozen``: it reports the same count day after day.
    - ``invalid``: many of its counts are zero or negative.
    - ``roaming``: it reports from a different municipality nearly every day.
    - ``flooding``: it uploads so often that it outweighs many devices in the means.
    """
    signals_df = _device_signals(open_tables(spark, source))
    signal_keys = ["activity_type", "signal"]
    national = F.col("national")
    regional = F.col("regional")

    def blend_baselines(field: str) -> Column:
        regional_share = regional["peers"] / (regional["peers"] + national_weight)
        return national[field] + F.coalesce(
            regional_share * (regional[field] - national[field]), F.lit(0.0)
        )

    spread = blend_baselines("spread") * F.sqrt(1 + 1 / F.col("days"))
    score = F.greatest(
        (F.col("value") - blend_baselines("centre")) / spread, F.lit(0.0)
    )
    return (
        signals_df.join(_norms(signals_df, signal_keys, "national"), signal_keys)
        .join(
            _norms(signals_df, [*signal_keys, "region"], "regional"),
            [*signal_keys, "region"],
            "left",
        )
        .groupBy("device")
        .agg(F.max(F.struct(score.alias("score"), *signal_keys, "days")).alias("worst"))
        .select("device", "worst.*")
        .withColumn("flagged", F.col("score") > threshold)
    )


def implausible_wearables(
    spark: SparkSession, source: Source, threshold: float = THRESHOLD
) -> DataFrame:
    """Run ``implausible_devices`` on the wrist trackers in ``wearable_logs`` instead of phones."""
    tables = open_tables(spark, source)
    return implausible_devices(
        spark, tables.replace(device_logs=tables["wearable_logs"]), threshold
    )


def screened_regional_means(
    spark: SparkSession, source: Source, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute regional mean readings with and without the devices flagged as implausible."""
    tables = open_tables(spark, source)
    flagged_df = materialize(
        implausible_devices(spark, tables, threshold).filter("flagged")
    )
    screened_tables = tables.replace(
        device_logs=tables["device_logs"].join(flagged_df, "device", "left_anti")
    )
    unscreened_df = unpivot_activity_types(
        regional_feed_means(tables), ["region"], "mean_quantity"
    )
    screened_df = unpivot_activity_types(
        regional_feed_means(screened_tables), ["region"], "screened_mean"
    )
    return unscreened_df.join(
        screened_df, ["region", "activity_type"], "left"
    ).withColumn("distortion", F.try_divide("mean_quantity", "screened_mean") - 1)
