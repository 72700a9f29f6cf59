"""Reader and writer for GeoJSON FeatureCollection files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import sum_or_zero
from pacegrid.sources.files import read_json
from pacegrid.storage import replace_folder

TARGET_FILE_BYTES = 8 * 2**20


def write_features(
    df: DataFrame, geometry_col: str, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write one feature per row. ``geometry_col`` holds GeoJSON text; other columns are properties.

    A FeatureCollection is a single JSON value and is not splittable on read, so features are
    hash-partitioned into enough files to keep each close to ``file_bytes``.
    """
    properties = F.to_json(
        F.struct(*(name for name in df.columns if name != geometry_col))
    )
    feature = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, geometry_col
    )
    features_df = df.select(feature.alias("feature"))
    num_files = (
        features_df.agg(sum_or_zero(F.octet_length("feature"))).first()[0] // file_bytes
        + 1
    )
    collections_df = features_df.groupBy(
        F.pmod(F.xxhash64("feature"), F.lit(num_files))
    ).agg(F.concat_ws(",", F.collect_list("feature")).alias("features"))
    geojson = F.concat(
        F.lit('{"type":"FeatureCollection","features":['), "features", F.lit("]}")
    )
    writer = collections_df.select(geojson).write.option("maxRecordsPerFile", 1)
    replace_folder(df.sparkSession, path, writer.text)


def read_features(spark: SparkSession, path: str, properties_ddl: str) -> DataFrame:
    """Read one row per feature, with the ``properties_ddl`` fields and its ``geojson`` geometry."""
    schema = f"features array<struct<properties: struct<{properties_ddl}>, geometry: string>>"
    features_df = read_json(spark, path, schema).select(F.inline("features"))
    return features_df.select("properties.*", F.col("geometry").alias("geojson"))
