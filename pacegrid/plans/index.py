"""Regional index: the mean of six indicators, each scaled to [0, 1]."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacegrid.functions.days import SECONDS_PER_DAY
from pacegrid.functions.numeric import row_mean
from pacegrid.operators.relational import create_empty_df
from pacegrid.operators.scaling import min_max_scaler, scale_columns
from pacegrid.plans.activity import FEEDS, feed_totals, score_totals
from pacegrid.plans.density import regional_density
from pacegrid.plans.interest import interest_score
from pacegrid.plans.regions import region_rank
from pacegrid.sources.files import read_json
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import (
    Location,
    checkpoint,
    join_path,
    resolve_output_folder,
    replace_folder,
    replace_partitions,
)

INDICATORS = ("ratio", "interest", *FEEDS)
SCORE_COLUMNS = tuple(f"norm_{name}" for name in INDICATORS)
TOTAL_COLUMNS = tuple(f"total_{feed}" for feed in FEEDS)

RESULT_DOCUMENT_SCHEMA = "timestamp bigint, result array<map<string, double>>"


def combine_scores(
    density: DataFrame,
    interest: DataFrame,
    feed_scores: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    """Join the six scores and add their mean as ``index_value``, dropping regions missing any.

    Each input is already scaled over its own regions. ``interest`` and ``feed_scores`` are joined
    on ``join_keys``.
    """
    scored_density = density.filter(F.col("norm_ratio").isNotNull())
    joined = feed_scores.join(interest, join_keys).join(scored_density, "region")
    return joined.withColumn("index_value", row_mean(SCORE_COLUMNS))


def index_with_indicators(tables: Tables) -> DataFrame:
    """Compute the index over all stored days, along with its raw and scaled indicators.

    ``as_of`` is the latest document timestamp in whole seconds and identifies a run's results.
    """
    as_of = F.floor(F.max("latest").over(Window.partitionBy()))
    feed_scores = score_totals(feed_totals(tables).withColumn("as_of", as_of))
    interest = interest_score(tables.spark, tables)
    return combine_scores(regional_density(tables), interest, feed_scores, ["region"])


def regional_index(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Compute and store each region's index and its six scores.

    The scores are facility density, search interest, accesses, steps, squats and push-ups.
    ``index_joined`` uses the density from ``facility_density_joined`` instead. The result is stored
    with the unscaled indicators in ``regional_index/as_of=<timestamp>``. A rerun on the same
    documents overwrites only that partition.
    """
    index_joined = row_mean(["joined_norm_ratio", *SCORE_COLUMNS[1:]]).alias(
        "index_joined"
    )
    raw_cols = "ratio", "interest", *TOTAL_COLUMNS
    index = index_with_indicators(open_tables(spark, source)).select(
        "region", *raw_cols, *SCORE_COLUMNS, "index_value", index_joined, "as_of"
    )
    path = join_path(resolve_output_folder(spark, output), "regional_index")
    partitions = replace_partitions(index, path, "as_of")
    reader = spark.read.schema(index.schema).option("basePath", path)
    stored = (
        reader.parquet(join_path(path, *partitions))
        if partitions
        else create_empty_df(spark, index.schema)
    )
    return stored.drop(*raw_cols)


def _document_folder(output: str, as_of: int) -> str:
    try:
        day = date(1970, 1, 1) + timedelta(days=as_of // SECONDS_PER_DAY)
    except OverflowError:
        day = "unknown"
    return join_path(output, "results", f"day={day}", f"as_of={as_of}")


def publish_result(index: DataFrame, output: str) -> DataFrame:
    """Write the index as a single JSON document to its ``as_of`` partition, then read it back.

    Nothing is written if the index is empty. ``index`` is evaluated twice.
    """
    spark = index.sparkSession
    first_row = index.first()
    if first_row is None:
        return create_empty_df(spark, RESULT_DOCUMENT_SCHEMA)
    as_of = first_row["as_of"]
    regions = F.sort_array(F.collect_list(F.struct("region", "index_value")))
    entries = F.transform(
        regions, lambda x: F.create_map(x["region"], x["index_value"])
    )
    document = index.agg(F.lit(as_of).alias("timestamp"), entries.alias("result"))
    path = _document_folder(output, as_of)
    replace_folder(spark, path, document.write.json)
    return read_json(spark, path, RESULT_DOCUMENT_SCHEMA)


def result_document(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the index as a single JSON document for the front end and return one row per entry.

    The document has the form ``{"timestamp": ..., "result": [{"<region>": <index>}, ...]}`` and is
    written to ``results/day=<day>/as_of=<timestamp>``, overwriting only that partition.
    """
    tables = open_tables(spark, source)
    index = checkpoint(
        index_with_indicators(tables).select("region", "index_value", "as_of")
    )
    document = publish_result(index, resolve_output_folder(spark, output))
    return document.select(
        F.col("timestamp").alias("as_of"), F.posexplode("result")
    ).select(
        "as_of",
        (F.col("pos") + 1).alias("entry_no"),
        F.explode("col").alias("region", "index_value"),
    )


def per_capita_index(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the index with its four totals per capita and rank it alongside the standard index.

    Raw totals favour populous regions; the difference between the two ranks measures that bias.
    """
    per_capita = {feed: F.try_divide(f"total_{feed}", "population") for feed in FEEDS}
    index = index_with_indicators(open_tables(spark, source)).withColumns(per_capita)
    scores = {f"norm_{feed}": (feed, min_max_scaler()) for feed in FEEDS}
    return (
        scale_columns(index, scores, small_groups=True)
        .select(
            "region", "index_value", row_mean(SCORE_COLUMNS).alias("per_capita_value")
        )
        .withColumn("index_rank", region_rank("index_value"))
        .withColumn("per_capita_rank", region_rank("per_capita_value"))
    )


def index_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each region's leave-one-out index and rank for each of the six indicators."""
    leave_one_out_means = [
        row_mean(score for score in SCORE_COLUMNS if score != f"norm_{name}").alias(
            name
        )
        for name in INDICATORS
    ]
    return (
        index_with_indicators(open_tables(spark, source))
        .withColumn("full_rank", region_rank("index_value"))
        .unpivot(
            ["region", "full_rank"], leave_one_out_means, "omitted", "reduced_value"
        )
        .withColumn("reduced_rank", region_rank("reduced_value", ["omitted"]))
        .select("region", "omitted", "reduced_value", "full_rank", "reduced_rank")
    )
