"""Readers for municipal register deliveries: JSON arrays with trailer records and corrections."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacegrid.functions.strict_json import parse_object_array, coerce_fields
from pacegrid.operators.relational import with_pushdown_barrier
from pacegrid.storage import Location

# The fields that are read from each kind of file.
RECORD_SCHEMAS = {
    "provinces": "sigla string, provincia string, residenti bigint, num_comuni bigint",
    "cities": "istat bigint, comune string, regione string, provincia string, population bigint",
    "geo": "istat bigint, lat double, lng double",
    "patches": "istat bigint, regione string",
    "shares": "istat bigint, sporty_pop decimal(3,2)",
}

# Province records require a code and a name. All other records require a municipality code.
_KEY_SCHEMA = "sigla string, provincia string, istat bigint"

_DELIVERY_PATH_PATTERN = (
    r"/(?:kind=)?([^/]+)/(?:file_id=|(?=[^/]+\.json$))(-?[0-9]+)(?:\.json|/[^/]+)$"
)


def read_delivery(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the files ``<folder>/<kind>/<number>.json`` as the ``register_files`` table.

    The number defines the delivery order, so copying the folder or changing file timestamps does
    not affect it. The ``kind=<kind>/file_id=<number>`` layout is also supported. Any other JSON
    file raises an error.
    """
    files_df = spark.read.load(
        os.fspath(folder), "binaryFile", recursiveFileLookup=True
    )
    path = F.col("path")
    is_delivery_path = path.rlike(_DELIVERY_PATH_PATTERN)
    error_message = F.concat(F.lit("No delivery number in "), path)
    file_id = F.when(
        is_delivery_path,
        F.regexp_extract(path, _DELIVERY_PATH_PATTERN, 2).cast("bigint"),
    )
    return files_df.filter(is_delivery_path | path.endswith(".json")).select(
        file_id.otherwise(F.raise_error(error_message)).alias("file_id"),
        F.regexp_extract(path, _DELIVERY_PATH_PATTERN, 1).alias("kind"),
        F.col("content").cast("string").alias("body"),
    )


def parse_register_records(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse records from files of the given ``kinds``, or from all files if none are given.

    A file is ``readable`` if it is one well-formed array of objects. Each record has a
    ``position``, a ``key`` that is null for totals or blank trailers, and its fields in a struct
    column named after its kind. A file without records produces one row with a null position.
    """
    if kinds:
        files_df = files_df.filter(F.col("kind").isin(*kinds))
    record, kind, kinds = F.col("record"), F.col("kind"), kinds or tuple(RECORD_SCHEMAS)
    combined_ddl = ", ".join([_KEY_SCHEMA, *(RECORD_SCHEMAS[name] for name in kinds)])
    field_names = dict.fromkeys(StructType.fromDDL(combined_ddl).names)
    key_fields = coerce_fields(record, _KEY_SCHEMA)
    key = F.when(kind != "provinces", key_fields["istat"].cast("string"))
    key = key.when(key_fields["provincia"].isNotNull(), key_fields["sigla"])
    struct_cols = (
        F.when(kind == x, coerce_fields(record, RECORD_SCHEMAS[x])).alias(x)
        for x in kinds
    )
    return (
        with_pushdown_barrier(
            files_df, records=parse_object_array(F.col("body"), field_names)
        )
        .withColumn("readable", F.col("records").isNotNull())
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .select(
            "file_id", "kind", "readable", "position", key.alias("key"), *struct_cols
        )
    )


def get_latest_records(records_df: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    """Return the fields of the latest record per key, by delivery order and then file position.

    ``extra_cols`` names additional columns to include from that record's row, such as ``file_id``.
    """
    record = F.struct(f"{kind}.*", *extra_cols)
    return (
        records_df.filter((F.col("kind") == kind) & F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(record, F.struct("file_id", "position")).alias("record"))
        .select("record.*")
    )


def read_latest_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse the files of one ``kind`` and return the latest record per key."""
    return get_latest_records(parse_register_records(files_df, kind), kind)


def summarize_files(records_df: DataFrame) -> DataFrame:
    """Count the ``data_records`` and ``trailers`` in each file."""
    return records_df.groupBy("file_id", "kind", "readable").agg(
        F.count("key").alias("data_records"),
        (F.count("position") - F.count("key")).alias("trailers"),
    )
