"""Spatial analysis of boundaries and map features: containment, proximity and connectivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.geo import (
    to_cartesian,
    is_valid_multipolygon,
    bounding_box,
    is_valid_point,
    parse_polygons,
)
from pacegrid.functions.numeric import sum_or_zero
from pacegrid.operators.components import with_component_aggregates
from pacegrid.operators.containment import join_points_to_areas
from pacegrid.operators.proximity import cluster_by_distance, find_nearest_targets
from pacegrid.operators.relational import with_pushdown_barrier
from pacegrid.sources.geojson import read_features, write_features
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import Location, join_path, materialize, resolve_output_folder

# Values of the ``leisure`` map tag that identify a sport facility.
TYPOLOGIES = (
    "fitness_centre",
    "sport_centre",
    "ice_rink",
    "stadium",
    "swimming_area",
    "swimming_pool",
)

BOUNDARY_PROPERTIES_SCHEMA = (
    "boundary_id bigint, admin_level string, istat bigint, reg_name string"
)


def with_polygons(boundaries: DataFrame) -> DataFrame:
    """Parse ``geojson`` into ``polygons`` and flag valid geometries as ``usable``."""
    parsed = with_pushdown_barrier(
        boundaries, polygons=parse_polygons(F.col("geojson"))
    )
    return parsed.withColumn("usable", is_valid_multipolygon(F.col("polygons")))


def municipal_outlines(tables: Tables) -> DataFrame:
    """Return municipal boundaries with an ``outline`` key, the MD5 hash of their ``geojson``."""
    boundaries = tables["boundaries"].filter(F.col("admin_level") == "municipality")
    return boundaries.select(
        "boundary_id", "istat", "geojson", F.md5("geojson").alias("outline")
    )


def join_points_to_outlines(
    points: DataFrame, id_col: str, outlines: DataFrame
) -> DataFrame:
    """Run a point-in-polygon join against valid outlines with a non-null ``istat``.

    Outlines are deduplicated first so that identical geometries are tested only once.
    """
    deduped = outlines.dropna(subset="istat").select("outline", "geojson").distinct()
    return join_points_to_areas(
        points, id_col, with_polygons(deduped).filter("usable"), "outline"
    )


def locate_features(features: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``istat`` and ``matches`` for each of the distinct ``features`` inside a municipality.

    Where boundaries overlap, ``matches`` exceeds 1 and the lowest ISTAT code is used. Codes are
    aggregated once per set of matched outlines to avoid join fan-out on duplicate geometries.
    """
    matches = materialize(
        join_points_to_outlines(features, "feature_id", outlines)
        .groupBy("feature_id")
        .agg(F.sort_array(F.collect_list("outline")).alias("stack"))
    )
    exploded = (
        matches.select("stack").distinct().withColumn("outline", F.explode("stack"))
    )
    grouped_codes = exploded.join(outlines.dropna(subset="istat"), "outline").groupBy(
        "stack"
    )
    aggs = F.min("istat").alias("istat"), F.count_distinct("istat").cast("int").alias(
        "matches"
    )
    return matches.join(materialize(grouped_codes.agg(*aggs)), "stack").drop("stack")


def boundary_scan(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Validate boundaries, export the valid ones as GeoJSON, and compute statistics on the export.

    A geometry is valid if it is a Polygon or MultiPolygon whose rings are all closed. Invalid
    boundaries are returned with null statistics. Files are written to ``boundary_files``.
    """
    boundaries = open_tables(spark, source)["boundaries"]
    path = join_path(resolve_output_folder(spark, output), "boundary_files")
    validated = materialize(with_polygons(boundaries).drop("polygons"))
    write_features(validated.filter("usable").drop("usable"), "geojson", path)
    rings = F.flatten("polygons")
    stats = (
        with_polygons(read_features(spark, path, BOUNDARY_PROPERTIES_SCHEMA))
        .withColumn("positions", F.flatten(rings))
        .withColumns(
            {
                "polygons": F.size("polygons"),
                "holes": F.size(rings) - F.size("polygons"),
                "vertices": F.size("positions") - F.size(rings),
                **bounding_box(F.col("positions")),
            }
        )
    )
    invalid = validated.filter(~F.col("usable"))
    return invalid.unionByName(stats, allowMissingColumns=True).drop(
        "geojson", "positions"
    )


def sport_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct map features whose ``leisure`` tag is a sport facility typology."""
    features = open_tables(spark, source)["map_features"].select(
        "feature_id",
        F.try_element_at("tags", F.lit("name")).alias("place_name"),
        F.try_element_at("tags", F.lit("leisure")).alias("typology"),
        "lat",
        "lng",
    )
    return features.filter(F.col("typology").isin(*TYPOLOGIES)).distinct()


def features_in_municipality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each map feature's containing municipality, if any, and its number of matches."""
    tables = open_tables(spark, source)
    features = tables["map_features"].select("feature_id", "lat", "lng").distinct()
    located = locate_features(features, municipal_outlines(tables))
    return (
        features.select("feature_id")
        .join(located, "feature_id", "left")
        .fillna({"matches": 0})
    )


def to_cartesian_points(df: DataFrame) -> DataFrame:
    """Drop invalid points and replace ``lat`` and ``lng`` with Cartesian ``x``, ``y`` and ``z``."""
    return df.filter(is_valid_point()).withColumns(to_cartesian()).drop("lat", "lng")


def nearest_facility(
    spark: SparkSession, source: Source, tie_m: float = 0.001
) -> DataFrame:
    """Find the nearest mapped facility of each typology to every municipality's centre.

    There is no distance limit. Facilities within ``tie_m`` metres of the minimum distance are
    tied, and ties are broken by the lowest feature ID.
    """
    tables = open_tables(spark, source)
    centres = to_cartesian_points(tables["municipalities"].select("istat", "coords.*"))
    query_points = centres.withColumn("typology", F.explode(F.lit(list(TYPOLOGIES))))
    facilities = to_cartesian_points(sport_features(spark, tables))
    return find_nearest_targets(
        query_points, "istat", facilities, "feature_id", "typology", tie_m
    )


def duplicate_facilities(
    spark: SparkSession, source: Source, radius_m: float = 50.0
) -> DataFrame:
    """Cluster duplicate map features of the same facility into sites.

    Uses single-linkage clustering within each typology, linking features at most ``radius_m``
    metres apart. ``site_id`` is the lowest feature ID in the cluster.
    """
    facilities = to_cartesian_points(sport_features(spark, source).drop("place_name"))
    return cluster_by_distance(facilities, "feature_id", "typology", radius_m).select(
        "feature_id",
        "typology",
        F.col("cluster_id").alias("site_id"),
        F.col("cluster_size").alias("site_size"),
    )


def facility_deserts(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of municipalities with no facilities, and their total populations.

    Municipalities are adjacent if their outlines share a vertex. Each is linked to the lowest ISTAT
    code at that vertex, which yields the same components without generating all pairwise edges.
    """
    tables = open_tables(spark, source)
    served = tables["places"].select("istat").distinct()
    unserved = (
        tables["municipalities"]
        .select("istat", "population")
        .join(served, "istat", "anti")
    )
    unserved = materialize(unserved)
    outlines = tables["boundaries"].join(unserved, "istat", "left_semi")
    vertices = materialize(
        with_polygons(municipal_outlines(tables.replace(boundaries=outlines)))
        .filter("usable")
        .select("istat", F.explode(F.flatten(F.flatten("polygons"))).alias("position"))
        .select(
            "istat",
            F.col("position")[0].alias("lng"),
            F.col("position")[1].alias("lat"),
        )
        .distinct()
    )
    hubs = materialize(vertices.groupBy("lng", "lat").agg(F.min("istat").alias("hub")))
    return with_component_aggregates(
        unserved,
        "istat",
        vertices.join(hubs, ["lng", "lat"]).select("istat", "hub"),
        F.min("istat").alias("desert_id"),
        F.count("*").alias("desert_size"),
        sum_or_zero("population").alias("desert_population"),
    ).drop("population")
