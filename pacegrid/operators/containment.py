"""Point-in-polygon join using two equi-joins and ray casting (the even-odd rule).

1. Index each polygon on a grid whose resolution matches its size, so any polygon covers at most 25
   cells. Join points to polygons on the grid cell and filter by bounding box.
2. Index each polygon's edges by horizontal strip. Join each point to the edges in its strip, and
   keep those crossed by an eastward ray from the point.
3. A point is inside a ring if its ray crosses an odd number of the ring's edges.

Full geometries are never shuffled with the points, and the points of a dense polygon are spread
across its cells and strips to limit skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.functions.geo import bounding_box
from pacegrid.storage import materialize

# Cells at grid level n are 4**n degrees wide; the finest are about half a metre.
_FINEST_LEVEL = -9


def _cell_index(coordinate_column: str) -> Column:
    return F.floor(F.col(coordinate_column) / F.col("cell_size"))


def _strip_index(lat: Column) -> Column:
    height = F.col("max_lat") - F.col("min_lat")
    clamped_offset = F.least(F.greatest(lat, "min_lat"), "max_lat") - F.col("min_lat")
    return F.floor(clamped_offset / height * F.col("strips"))


def _explode_polygons(areas_df: DataFrame, area_id_column: str) -> DataFrame:
    """Explode areas into one row per polygon, with its bounding box, cell size and strip count."""
    max_extent = F.greatest(
        F.col("max_lng") - F.col("min_lng"), F.col("max_lat") - F.col("min_lat")
    )
    level = F.greatest(F.ceil(F.log(4.0, max_extent)) - 1, F.lit(_FINEST_LEVEL))
    return (
        areas_df.select(area_id_column, F.explode("polygons").alias("rings"))
        .withColumns(bounding_box(F.col("rings")[0]))
        .withColumns(
            {
                "shape": F.monotonically_increasing_id(),
                "cell_size": F.pow(4.0, level),
                "strips": F.ceil(F.sqrt(F.size(F.flatten("rings")))),
            }
        )
        .filter(F.col("min_lat") < F.col("max_lat"))
    )


def _explode_edges_by_strip(polygons_df: DataFrame) -> DataFrame:
    """Return one row for each non-horizontal edge and each strip it intersects.

    Edges are always oriented from ``south`` to ``north``. Adjacent polygons therefore evaluate the
    same arithmetic on a shared boundary, and a point on it is assigned to exactly one of them.
    """

    def get_vertex(index: Column) -> Column:
        position = F.col("positions")[index]
        return F.struct(position[1].alias("lat"), position[0].alias("lng"))

    def build_edge(index: Column) -> Column:
        endpoints = get_vertex(index - 1), get_vertex(index)
        return F.struct(
            F.least(*endpoints).alias("south"), F.greatest(*endpoints).alias("north")
        )

    polygon_columns = ["shape", "strips", "min_lat", "max_lat"]
    edges = F.transform(F.sequence(F.lit(1), F.size("positions") - 1), build_edge)
    strips = F.sequence(
        _strip_index(F.col("south.lat")), _strip_index(F.col("north.lat"))
    )
    return (
        polygons_df.select(
            *polygon_columns, F.posexplode("rings").alias("ring", "positions")
        )
        .select(*polygon_columns, "ring", F.inline(edges))
        .filter(F.col("south.lat") < F.col("north.lat"))
        .select("shape", "ring", "south", "north", F.explode(strips).alias("strip"))
    )


def _ray_crosses_edge() -> Column:
    lat = F.col("lat")
    lng = F.col("lng")
    south = F.col("south")
    north = F.col("north")
    delta_lat = north["lat"] - south["lat"]
    delta_lng = north["lng"] - south["lng"]
    west_of_edge = (lng - south["lng"]) * delta_lat < (lat - south["lat"]) * delta_lng
    return (south["lat"] <= lat) & (lat < north["lat"]) & west_of_edge


def join_points_to_areas(
    points_df: DataFrame, point_id_column: str, areas_df: DataFrame, area_id_column: str
) -> DataFrame:
    """Return the distinct (point, area) pairs where the area contains the point.

    ``points_df`` must be unique on ``point_id_column``; ``lat`` and ``lng`` are treated as planar
    coordinates. ``areas_df`` has ``area_id_column``, which need not be unique, and closed
    ``polygons`` as returned by ``parse_polygons``. A point on a boundary is treated as if shifted
    slightly east, and by a much smaller amount north.
    """
    polygons_df = materialize(_explode_polygons(areas_df, area_id_column))
    # Cell sizes are powers of four, so real data has only a few distinct values.
    cell_sizes = polygons_df.agg(F.collect_set("cell_size")).scalar()
    cells_df = (
        polygons_df.drop("rings")
        .withColumn(
            "cell_x",
            F.explode(F.sequence(_cell_index("min_lng"), _cell_index("max_lng"))),
        )
        .withColumn(
            "cell_y",
            F.explode(F.sequence(_cell_index("min_lat"), _cell_index("max_lat"))),
        )
    )
    crossings_df = (
        points_df.select(point_id_column, "lat", "lng", cell_sizes.alias("cell_sizes"))
        .select(
            point_id_column, "lat", "lng", F.explode("cell_sizes").alias("cell_size")
        )
        .withColumns({"cell_x": _cell_index("lng"), "cell_y": _cell_index("lat")})
        .join(cells_df, ["cell_size", "cell_x", "cell_y"])
        .filter(F.col("lng").between(F.col("min_lng"), F.col("max_lng")))
        .filter(F.col("lat").between(F.col("min_lat"), F.col("max_lat")))
        .withColumn("strip", _strip_index(F.col("lat")))
        .join(_explode_edges_by_strip(polygons_df), ["shape", "strip"])
        .filter(_ray_crosses_edge())
    )
    # All three aggregations reuse one shuffle by point. Ring 0 is the exterior; the rest are holes.
    return (
        crossings_df.repartition(point_id_column)
        .groupBy(point_id_column, area_id_column, "shape", "ring")
        .count()
        .filter(F.col("count") % 2 == 1)
        .groupBy(point_id_column, area_id_column, "shape")
        .agg(F.max("ring").alias("innermost"))
        .filter(F.col("innermost") == 0)
        .select(point_id_column, area_id_column)
        .distinct()
    )
