"""Load and update the province and municipality tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.geo import geo_point
from pacegrid.functions.text import format_address
from pacegrid.operators.relational import (
    conform_schema,
    update_by_key,
    select_and_rename,
)
from pacegrid.plans.regions import with_canonical_region
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.sources.files import report_findings
from pacegrid.sources.register import (
    get_latest_records,
    summarize_files,
    read_latest_records,
    read_delivery,
    parse_register_records,
)
from pacegrid.sources.tables import Source, Tables, open_tables, table_path
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    release,
    overwrite_table,
)

# File kinds used to build the municipalities table.
MUNICIPALITY_FILE_KINDS = ("cities", "geo", "patches")


def parse_and_audit_records(tables: Tables, output: str, *kinds: str) -> DataFrame:
    """Parse files of the given ``kinds`` once, and report any that are rejected or have footers."""
    records = materialize(parse_register_records(tables["register_files"], *kinds))
    flagged_files = summarize_files(records).filter(
        ~F.col("readable") | (F.col("trailers") > 0)
    )
    report_findings(flagged_files, output, f"rejected_files_and_footers_in_{kinds[0]}")
    return records


def build_province_table(records: DataFrame) -> DataFrame:
    """Extract province codes and names from register records."""
    column_mapping = {"sigla": "province", "provincia": "province_name"}
    return select_and_rename(
        get_latest_records(records, "provinces"), rename=column_mapping
    )


def build_municipality_table(records: DataFrame, tables: Tables) -> DataFrame:
    """Build the ``municipalities`` table from register records, leaving ``sporty_pop`` null."""
    cities, geo, patches = (
        get_latest_records(records, kind) for kind in MUNICIPALITY_FILE_KINDS
    )
    column_mapping = {
        "comune": "municipality",
        "provincia": "province",
        "regione": "region",
    }
    municipalities = (
        update_by_key(cities, patches, "istat")
        .join(geo, "istat", "left")
        .withColumnsRenamed(column_mapping)
        .withColumns(
            {"coords": geo_point(F.col("lat"), F.col("lng")), "sporty_pop": F.lit(None)}
        )
    )
    return conform_schema(
        with_canonical_region(municipalities, tables), TABLE_SCHEMAS["municipalities"]
    )


def filter_municipalities_by_province(
    tables: Tables, provinces: DataFrame | None = None
) -> DataFrame:
    """Return municipalities in ``provinces``, which defaults to those in the register files."""
    if provinces is None:
        provinces = build_province_table(
            parse_register_records(tables["register_files"], "provinces")
        )
    return tables["municipalities"].join(provinces, "province", "left_semi")


def register_scan(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Return each register file's parse status and its data, footer and current record counts.

    A record is current if it is the latest for its kind and key. Unreadable files are copied in
    full to ``quarantined_files``.
    """
    files = open_tables(spark, source)["register_files"]
    records = materialize(parse_register_records(files))
    unreadable_files = files.join(
        records.filter(~F.col("readable")), "file_id", "left_semi"
    )
    overwrite_table(
        unreadable_files,
        join_path(resolve_output_folder(spark, output), "quarantined_files"),
    )
    current_counts = (
        records.filter(F.col("key").isNotNull())
        .groupBy("kind", "key")
        .agg(F.max("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("current_records"))
    )
    return (
        summarize_files(records)
        .join(current_counts, "file_id", "left")
        .fillna({"current_records": 0})
    )


def province_load(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load codes and names from the province files into the ``provinces`` table."""
    output = resolve_output_folder(spark, output)
    records = parse_and_audit_records(open_tables(spark, source), output, "provinces")
    return overwrite_table(
        build_province_table(records), table_path(output, "provinces")
    )


def municipality_load(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Build a new ``municipalities`` table from the city, coordinate and patch files.

    Records are joined on ISTAT code. Patches override a city's region before it is normalized.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))
    records = parse_and_audit_records(tables, output, *MUNICIPALITY_FILE_KINDS)
    municipalities = overwrite_table(
        build_municipality_table(records, tables), table_path(output, "municipalities")
    )
    return municipalities.select("*", "coords.*").drop("coords", "sporty_pop")


def sporty_share_update(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Update the sports participation rates of existing municipalities from the share files.

    Commits a new ``municipalities`` table in a single atomic write and leaves the input unchanged.
    Returns the old and new rate for each municipality.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))
    shares = materialize(read_latest_records(tables["register_files"], "shares"))
    existing = tables["municipalities"].withColumn(
        "old_sporty_pop", F.col("sporty_pop")
    )
    updated = update_by_key(existing, shares, "istat", flag="updated")
    overwrite_table(
        updated.drop("old_sporty_pop", "updated"), table_path(output, "municipalities")
    )
    return updated.select(
        "istat",
        "municipality",
        "region",
        "population",
        "old_sporty_pop",
        "sporty_pop",
        "updated",
    )


def register_folder_load(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    delivery: Location | None = None,
) -> DataFrame:
    """Build the full register from a delivery folder, applying files in numeric order.

    ``delivery`` contains ``<kind>/<number>.json``; if omitted, the ``register_files`` table is read.
    The ``provinces`` and ``municipalities`` tables are rebuilt from all files, so earlier partial
    loads do not affect the result. Both are materialized before either is overwritten. Returns each
    municipality with its province name and the ``file_id`` of its latest record.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))
    if delivery is not None:
        tables = tables.replace(register_files=read_delivery(spark, delivery))
    records = parse_and_audit_records(
        tables, output, "provinces", *MUNICIPALITY_FILE_KINDS, "shares"
    )
    cities = update_by_key(
        build_municipality_table(records, tables),
        get_latest_records(records, "shares"),
        "istat",
    )
    file_ids = get_latest_records(records, "cities", "file_id").select(
        "istat", "file_id"
    )
    output_tables = {
        "provinces": build_province_table(records),
        "municipalities": cities.join(file_ids, "istat"),
    }
    materialized = {name: materialize(df) for name, df in output_tables.items()}
    provinces, municipalities = (
        overwrite_table(materialized[name], table_path(output, name))
        for name in output_tables
    )
    release(records, *materialized.values())
    columns = (
        "istat",
        "municipality",
        "province",
        "province_name",
        "region",
        "population",
    )
    return municipalities.join(provinces, "province", "left").select(
        *columns, "coords.*", "sporty_pop", "file_id"
    )


def municipality_addresses(
    spark: SparkSession, source: Source, country: str = "Italy"
) -> DataFrame:
    """Return a geocoding address for each municipality in a known province."""
    address = format_address("municipality", "province", "region", country).alias(
        "address"
    )
    return filter_municipalities_by_province(open_tables(spark, source)).select(
        "istat", "province", address
    )
