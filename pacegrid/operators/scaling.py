"""Column statistics and feature scaling."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacegrid.functions.numeric import min_max_scale, round_half_even
from pacegrid.operators.relational import null_safe_join
from pacegrid.storage import materialize

_STATISTICS = {
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": F.avg,
    "sd_value": F.stddev,
}

# Maps a value and its group's statistics to a scaled value.
Scaler = Callable[[Column, Column], Column]


def _stats_struct(
    column: str, apply_window: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    value = F.col(column).cast("double")
    return F.struct(
        *(
            apply_window(agg_fn(value)).alias(name)
            for name, agg_fn in _STATISTICS.items()
        )
    )


def compute_column_stats(
    df: DataFrame, columns: Iterable[str], label_col: str
) -> DataFrame:
    """Compute non-null and null counts, min, max, mean and sample stddev per column in one pass."""
    summaries = [
        F.struct(
            F.lit(name).alias(label_col),
            F.count(name).alias("filled"),
            (F.count("*") - F.count(name)).alias("missing"),
            _stats_struct(name).alias("stats"),
        )
        for name in columns
    ]
    aggregated = df.agg(F.array(*summaries).alias("columns"))
    return aggregated.select(F.inline("columns")).select(
        label_col, "filled", "missing", "stats.*"
    )


def _maybe_round(value: Column, digits: int | None) -> Column:
    return value if digits is None else round_half_even(value, digits)


def min_max_scaler(digits: int | None = None, constant: float | None = 0.5) -> Scaler:
    """Return a ``(x - min) / (max - min)`` scaler. Zero-variance groups map to ``constant``."""

    def scale(value: Column, stats: Column) -> Column:
        low, high = stats["min_value"], stats["max_value"]
        scaled = _maybe_round(min_max_scale(value, low, high), digits)
        return F.when(low < high, scaled).when(value.isNotNull(), constant)

    return scale


def zscore_scaler(digits: int | None = None, constant: float | None = None) -> Scaler:
    """Return a ``(x - mean) / sample stddev`` scaler. Zero-variance groups map to ``constant``."""

    def scale(value: Column, stats: Column) -> Column:
        scaled = _maybe_round(
            F.try_divide(value - stats["mean_value"], stats["sd_value"]), digits
        )
        has_variance = stats["min_value"] < stats["max_value"]
        return F.when(has_variance, scaled).when(value.isNotNull(), constant)

    return scale


def scale_columns(
    df: DataFrame,
    specs: Mapping[str, tuple[str, Scaler]],
    group_cols: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Add scaled columns; ``specs`` maps each output column to its input column and scaler.

    Statistics are computed per group, ignoring nulls. By default they are aggregated and joined
    back, which supports any group size but scans ``df`` twice. ``small_groups`` scans it once,
    using a window that puts each group in a single task; use it for data like one row per region.
    """
    input_cols = list(dict.fromkeys(column for column, _ in specs.values()))
    if small_groups:
        window = Window.partitionBy(*group_cols)
        stats = (
            _stats_struct(name, lambda agg: agg.over(window)).alias(name)
            for name in input_cols
        )
        with_stats = df.withColumn("_stats", F.struct(*stats))
    else:
        stats = (_stats_struct(name).alias(name) for name in input_cols)
        group_stats = df.groupBy(*group_cols).agg(F.struct(*stats).alias("_stats"))
        if group_cols:
            with_stats = null_safe_join(df, materialize(group_stats), group_cols)
        else:
            with_stats = df.withColumn("_stats", group_stats.scalar())
    scaled_cols = {
        name: scaler(F.col(column), F.col("_stats")[column])
        for name, (column, scaler) in specs.items()
    }
    return with_stats.withColumns(scaled_cols).drop("_stats")
