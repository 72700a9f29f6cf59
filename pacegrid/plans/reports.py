"""Reports and map layers based on regional mean readings rather than totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import round_half_even, row_mean
from pacegrid.operators.relational import outer_join_all
from pacegrid.operators.scaling import min_max_scaler, scale_columns, zscore_scaler
from pacegrid.parallel import run_concurrently
from pacegrid.plans.activity import access_totals
from pacegrid.plans.density import regional_density
from pacegrid.plans.devices import unpivot_activity_types, regional_feed_means
from pacegrid.plans.interest import latest_interest
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.files import read_csv, write_csv
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import Location, checkpoint, join_path, resolve_output_folder

# Rounded scores are summed in the order listed; reordering can change the rounded mean.
REPORT_INDICATORS = (
    "squats",
    "steps",
    "pushups",
    "interest",
    "facilities_per100k",
    "gym_accesses",
)
MAP_INDICATORS = ("steps", "squats", "pushups", "interest")


def _means_path(output: str, activity_type: str) -> str:
    return join_path(output, "regional_means", activity_type)


def regional_means_export(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Average the three device feeds by region and write one CSV table per feed.

    Each table is written to ``regional_means/<activity type>``, overwriting any previous export.
    """
    output = resolve_output_folder(spark, output)
    means_df = checkpoint(regional_feed_means(open_tables(spark, source)))

    def export_means(activity_type: str) -> None:
        activity_df = means_df.select("region", activity_type).dropna()
        write_csv(activity_df, _means_path(output, activity_type))

    run_concurrently(spark, export_means, ACTIVITY_TYPES)
    return unpivot_activity_types(means_df, ["region"], "mean_quantity")


def indicator_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Return one wide row per region with six raw indicators and an index rounded for display.

    The mean readings are exported first and then read back, so the report matches the export.
    Regions with a missing indicator are kept with a null index.
    """
    tables, output = open_tables(spark, source), resolve_output_folder(spark, output)
    regional_means_export(spark, tables, output)

    def read_exported_means(name: str) -> DataFrame:
        return read_csv(
            spark, _means_path(output, name), f"region string, {name} double"
        )

    mean_dfs = run_concurrently(spark, read_exported_means, ACTIVITY_TYPES)
    accesses_df = access_totals(
        filter_and_normalize_regions(tables["access_docs"], tables), ["region"]
    )
    other_dfs = [
        accesses_df.withColumnRenamed("total_accesses", "gym_accesses"),
        latest_interest(tables).select("region", "interest"),
        regional_density(tables).select(
            "region", F.col("ratio").alias("facilities_per100k")
        ),
    ]
    raw_df = outer_join_all([*mean_dfs, *other_dfs], ["region"]).dropna(
        "all", subset=REPORT_INDICATORS
    )
    scalers = {
        f"norm_{name}": (name, min_max_scaler(digits=2)) for name in REPORT_INDICATORS
    }
    return scale_columns(raw_df, scalers, small_groups=True).select(
        "region",
        round_half_even(row_mean(scalers), 2).alias("index_value"),
        *raw_df.columns[1:],
    )


def _standardized_index(tables: Tables) -> DataFrame:
    interest_df = latest_interest(tables).select("region", "interest")
    raw_df = outer_join_all([regional_feed_means(tables), interest_df], ["region"])
    scalers = {f"z_{name}": (name, zscore_scaler(digits=2)) for name in MAP_INDICATORS}
    scored_df = scale_columns(
        raw_df.dropna("all", subset=MAP_INDICATORS), scalers, small_groups=True
    )
    return scored_df.withColumn("index_value", round_half_even(row_mean(scalers), 2))


def zscore_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a zero-centred map index: the mean z-score of three mean readings and interest."""
    return _standardized_index(open_tables(spark, source)).drop(*MAP_INDICATORS)


def map_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per region boundary and map layer, with the value used to colour it.

    The layers are the three mean readings, search interest and ``zscore_index``. Boundaries with a
    null value are kept so that the map has no gaps.
    """
    tables = open_tables(spark, source)
    boundaries_df = tables["boundaries"].filter(F.col("admin_level") == "region")
    layer_cols = [*map(F.col, MAP_INDICATORS), F.col("index_value").alias("index")]
    return (
        with_canonical_region(
            boundaries_df.withColumn("region", F.col("reg_name")), tables
        )
        .join(_standardized_index(tables), "region", "left")
        .unpivot(
            ["boundary_id", "reg_name", "region", "geojson"],
            layer_cols,
            "layer",
            "layer_value",
        )
        .select("boundary_id", "layer", "reg_name", "region", "layer_value", "geojson")
    )
