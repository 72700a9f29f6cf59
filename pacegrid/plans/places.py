"""Build the places table from a map extract, on its own or as part of a full register rebuild."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.operators.relational import update_by_key, union_tagged
from pacegrid.plans.density import facility_density
from pacegrid.plans.geography import (
    locate_features,
    municipal_outlines,
    sport_features,
    with_polygons,
)
from pacegrid.plans.register import (
    MUNICIPALITY_FILE_KINDS,
    parse_and_audit_records,
    filter_municipalities_by_province,
    build_municipality_table,
    build_province_table,
)
from pacegrid.sources.files import report_findings
from pacegrid.sources.register import get_latest_records
from pacegrid.sources.tables import Source, Tables, open_tables, table_path
from pacegrid.storage import (
    Location,
    join_path,
    is_complete,
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def mapped_facilities(tables: Tables, output: str) -> DataFrame:
    """Return sport features within a municipal boundary, and report unusable boundaries."""
    boundaries = municipal_outlines(tables)
    invalid_boundaries = (
        with_polygons(boundaries)
        .filter(~F.col("usable"))
        .select("boundary_id", "istat")
    )
    report_findings(invalid_boundaries, output, "unusable_boundaries")
    features = materialize(sport_features(tables.spark, tables))
    located = features.join(locate_features(features, boundaries), "feature_id")
    return located.select("feature_id", "place_name", "typology", "istat", "lat", "lng")


def _build_place_table(
    tables: Tables, output: str, provinces: DataFrame | None = None
) -> DataFrame:
    return (
        mapped_facilities(tables, output)
        .join(
            filter_municipalities_by_province(tables, provinces), "istat", "left_semi"
        )
        .select(
            F.col("feature_id").alias("place_id"), "place_name", "typology", "istat"
        )
    )


def places_load(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Build a new ``places`` table, assigning each sport feature to its containing municipality.

    Features are dropped if their municipality or its province is unknown.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))
    return overwrite_table(
        _build_place_table(tables, output), table_path(output, "places")
    )


def validate_register(
    provinces: DataFrame, municipalities: DataFrame, places: DataFrame
) -> None:
    """Raise ``ValueError`` on duplicate keys or places that reference an unknown municipality."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(F.col(key).cast("string").alias("key")).count()
        return counts.filter(F.col("count") > 1).select("key")

    orphans = places.join(municipalities, "istat", "left_anti")
    violations = {
        "repeated province": find_duplicate_keys(provinces, "province"),
        "repeated municipality": find_duplicate_keys(municipalities, "istat"),
        "repeated place": find_duplicate_keys(places, "place_id"),
        "place without municipality": orphans.select(
            F.col("place_id").cast("string").alias("key")
        ),
    }
    if (
        examples := union_tagged(violations, "problem")
        .groupBy("problem")
        .agg(F.min("key"))
        .collect()
    ):
        raise ValueError(
            "; ".join(f"{problem}, such as {key}" for problem, key in sorted(examples))
        )


def density_from_raw_files(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Rebuild provinces, municipalities and places from raw files, and return facility density.

    The tables are written sequentially to ``staging`` and validated together before being
    published to ``output``. A rerun with the same ``output`` reuses completed staging tables, so
    use a separate folder for each new delivery.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))

    def stage_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = table_path(join_path(output, "staging"), name)
        return (
            spark.read.parquet(path)
            if is_complete(spark, path)
            else overwrite_table(build(), path)
        )

    def build_provinces() -> DataFrame:
        return build_province_table(
            parse_and_audit_records(tables, output, "provinces")
        )

    def build_municipalities_with_shares() -> DataFrame:
        records = parse_and_audit_records(
            tables, output, *MUNICIPALITY_FILE_KINDS, "shares"
        )
        shares = get_latest_records(records, "shares")
        return update_by_key(build_municipality_table(records, tables), shares, "istat")

    provinces = stage_table("provinces", build_provinces)
    municipalities = stage_table("municipalities", build_municipalities_with_shares)
    rebuilt_tables = tables.replace(municipalities=municipalities)
    places = stage_table(
        "places", lambda: _build_place_table(rebuilt_tables, output, provinces)
    )

    staged = {
        "provinces": provinces,
        "municipalities": municipalities,
        "places": places,
    }
    validate_register(**staged)
    for name, df in staged.items():
        overwrite_table(df, table_path(output, name))

    # Regions are already canonical; empty the alias table so aliases are not resolved twice.
    rebuilt_tables = rebuilt_tables.replace(
        places=places, region_aliases=tables["region_aliases"].limit(0)
    )
    counts = municipalities.groupBy("region").agg(
        F.count("*").alias("municipalities"), F.count("sporty_pop").alias("with_share")
    )
    return counts.join(
        facility_density(spark, rebuilt_tables).drop("whole_ratio"), "region"
    )
