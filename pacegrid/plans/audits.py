"""Cross-source data quality checks that detect silent data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.geo import geo_point
from pacegrid.operators.ordering import top_k
from pacegrid.operators.relational import select_and_rename, union_tagged
from pacegrid.plans.density import with_facility_count
from pacegrid.plans.geography import (
    municipal_outlines,
    join_points_to_outlines,
    with_polygons,
)
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.plans.register import MUNICIPALITY_FILE_KINDS, build_municipality_table
from pacegrid.sources.register import read_latest_records, parse_register_records
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import materialize

# The region name column of each source table.
REGION_COLUMNS = {
    "activity_docs": "region",
    "access_docs": "region",
    "municipalities": "region",
    "search_interest": "region",
    "boundaries": "reg_name",
}

# Fields compared when diffing two snapshots of the register.
REGISTER_FIELDS = ("municipality", "province", "region", "population", "coords")


def region_name_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each source's region spellings and whether they resolve to a registered region.

    A spelling that is not ``registered`` needs a new row in ``region_aliases``.
    """
    tables = open_tables(spark, source)
    spellings = {
        table: tables[table].select(F.col(column).alias("spelling")).dropna()
        for table, column in REGION_COLUMNS.items()
    }
    registered = (
        filter_and_normalize_regions(tables["municipalities"], tables)
        .select("region")
        .distinct()
    )
    return (
        union_tagged(spellings, "source_table")
        .groupBy("source_table", "spelling")
        .agg(F.count("*").alias("row_count"))
        .join(
            tables["region_aliases"], F.col("spelling") == F.col("alias_name"), "left"
        )
        .withColumn("region", F.coalesce("region", "spelling"))
        .join(registered.withColumn("registered", F.lit(True)), "region", "left")
        .select(
            "source_table",
            "spelling",
            "region",
            "row_count",
            F.col("alias_name").isNotNull().alias("aliased"),
            F.col("registered").isNotNull().alias("registered"),
        )
    )


def _problems(documents: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failure_flags = [condition.alias(name) for name, condition in checks.items()]
    return documents.unpivot(
        ["doc_id", "city_code"], failure_flags, "problem", "found"
    ).filter("found")


def reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate documents against municipalities and places, returning one row per violation."""
    tables = open_tables(spark, source)
    register = with_canonical_region(tables["municipalities"], tables)
    cities = select_and_rename(register, ["istat"], {"region": "city_region"})
    places = select_and_rename(
        tables["places"],
        ["place_id"],
        {"istat": "place_city", "typology": "place_typology"},
    )

    def join_cities(table_name: str) -> DataFrame:
        documents = with_canonical_region(tables[table_name], tables)
        return documents.join(cities, F.col("city_code") == F.col("istat"), "left")

    city_checks = {
        "unknown_city": F.col("istat").isNull(),
        "missing_region": F.col("region").isNull(),
        "other_region": F.col("region") != F.col("city_region"),
    }
    place_checks = {
        "unknown_place": F.col("place_city").isNull(),
        "other_city": F.col("city_code") != F.col("place_city"),
        "other_typology": F.col("typology") != F.col("place_typology"),
    }
    accesses = join_cities("access_docs").join(places, "place_id", "left")
    violations = {
        "activity_docs": _problems(join_cities("activity_docs"), city_checks),
        "access_docs": _problems(accesses, city_checks | place_checks),
    }
    return union_tagged(violations, "source_table").select(
        "source_table", "doc_id", "problem", "city_code"
    )


def register_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the incoming register against the stored municipalities.

    Returns one row per municipality that would be ``added``, ``removed`` or ``changed``, with the
    changed fields and its number of stored places, which a removal would orphan. Region spelling
    differences are ignored, and a centre missing either coordinate is treated as null.
    """
    tables = open_tables(spark, source)
    records = materialize(
        parse_register_records(tables["register_files"], *MUNICIPALITY_FILE_KINDS)
    )

    def build_snapshot(municipalities: DataFrame, alias: str) -> DataFrame:
        centre = geo_point(F.col("coords.lat"), F.col("coords.lng"))
        normalized = municipalities.withColumn("coords", centre)
        return normalized.select("istat", F.struct(*REGISTER_FIELDS).alias(alias))

    stored = build_snapshot(
        with_canonical_region(tables["municipalities"], tables), "old"
    )
    incoming = build_snapshot(build_municipality_table(records, tables), "new")
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in REGISTER_FIELDS
    )
    return (
        stored.join(incoming, "istat", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "istat",
            change_kind.alias("change_kind"),
            F.when(change_kind == "changed", F.concat_ws(", ", *changed_fields)).alias(
                "changed_fields"
            ),
        )
        .transform(with_facility_count, tables["places"])
    )


def province_totals_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each province's declared population and municipality count with the stored data.

    A large ``population_gap`` indicates municipalities that are missing or in the wrong province,
    either of which distorts every per-capita rate.
    """
    tables = open_tables(spark, source)
    provinces = read_latest_records(tables["register_files"], "provinces")
    column_mapping = {
        "sigla": "province",
        "num_comuni": "declared_municipalities",
        "residenti": "declared_population",
    }
    aggs = F.count("*").alias("municipalities"), F.sum("population").alias("population")
    return (
        select_and_rename(provinces, rename=column_mapping)
        .join(
            tables["municipalities"].groupBy("province").agg(*aggs), "province", "left"
        )
        .fillna(0, ["municipalities", "population"])
        .withColumn(
            "population_gap", F.try_divide("population", "declared_population") - 1
        )
    )


def centre_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each municipality's centre lies inside its own boundary.

    Coordinates and boundaries come from different files, and an error in either assigns facilities
    to the wrong municipality. ``finding`` is ``inside``, ``outside``, ``no_centre`` or
    ``no_boundary``; ``lies_in`` is the smallest other code whose boundary contains the centre.
    """
    tables = open_tables(spark, source)
    centres = tables["municipalities"].select("istat", "coords.*")
    outlines = municipal_outlines(tables)
    valid_outlines = with_polygons(outlines.dropna(subset="istat")).filter("usable")
    codes = materialize(valid_outlines.select("outline", "istat").distinct())
    # The two smallest codes per outline are enough to find one that differs from the centre's own.
    smallest_codes = top_k(codes, ["outline"], ["istat"], 2, "rank").withColumnRenamed(
        "istat", "area"
    )
    min_other_code = F.min(F.when(F.col("area") != F.col("istat"), F.col("area")))
    matches = (
        join_points_to_outlines(centres, "istat", outlines)
        .join(codes.withColumn("own", F.lit(True)), ["outline", "istat"], "left")
        .join(materialize(smallest_codes), "outline")
        .groupBy("istat")
        .agg(F.bool_or("own").alias("inside"), min_other_code.alias("lies_in"))
    )
    finding = (
        F.when(F.col("lat").isNull() | F.col("lng").isNull(), "no_centre")
        .when(F.col("count").isNull(), "no_boundary")
        .when(F.col("inside"), "inside")
        .otherwise("outside")
    )
    return (
        centres.join(matches, "istat", "left")
        .join(codes.groupBy("istat").count(), "istat", "left")
        .select("istat", finding.alias("finding"), "lies_in")
    )


def offset_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the offset range and the duplicate and missing record counts per topic partition.

    The broker assigns contiguous offsets, so ``missing`` counts lost messages.
    """
    record_count = F.count_distinct("offset_no")
    first_offset = F.min("offset_no")
    last_offset = F.max("offset_no")
    return (
        open_tables(spark, source)["topic_records"]
        .groupBy("topic", "partition_no")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            record_count.alias("records"),
            (F.count("*") - record_count).alias("redeliveries"),
            (last_offset - first_offset + 1 - record_count).alias("missing"),
        )
    )
