"""Geospatial helpers for spherical coordinates and GeoJSON polygons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacegrid.functions.strict_json import decode_json

EARTH_RADIUS_M = 6_371_000.0

_POLYGON_SCHEMA = "array<array<array<double>>>"


def geo_point(lat: Column, lng: Column) -> Column:
    """Build a ``(lat, lng)`` struct, or null if either coordinate is null."""
    return F.when(
        lat.isNotNull() & lng.isNotNull(), F.struct(lat.alias("lat"), lng.alias("lng"))
    )


def is_valid_point(lat_col: str = "lat", lng_col: str = "lng") -> Column:
    """Check whether latitude and longitude are within their valid ranges in degrees."""
    return F.col(lat_col).between(-90, 90) & F.col(lng_col).between(-180, 180)


def to_cartesian(lat_col: str = "lat", lng_col: str = "lng") -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres.

    Euclidean distance in this space is monotonic in great-circle distance, and the poles and
    the antimeridian need no special handling.
    """
    lat_rad = F.radians(lat_col)
    lng_rad = F.radians(lng_col)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lng_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lng_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def chord_to_arc_length(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * F.asin(F.least(chord / diameter, F.lit(1.0)))


def parse_polygons(geojson: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into MultiPolygon coordinates; null for other input."""

    def parse_coordinates(schema: str) -> Column:
        return decode_json(geojson, f"coordinates {schema} NOT NULL")["coordinates"]

    geometry_type = F.get_json_object(geojson, "$.type")
    polygon = F.array(parse_coordinates(_POLYGON_SCHEMA))
    multipolygon = parse_coordinates(f"array<{_POLYGON_SCHEMA}>")
    return F.when(geometry_type == "Polygon", polygon).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def _is_closed_ring(ring: Column) -> Column:
    return (
        (F.size(ring) >= 4)
        & F.forall(ring, lambda position: F.size(position) >= 2)
        & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1))
    )


def is_valid_multipolygon(polygons: Column) -> Column:
    """Check for one or more polygons, each with one or more rings, all closed. Never null."""
    all_valid = F.forall(
        polygons, lambda rings: (F.size(rings) > 0) & F.forall(rings, _is_closed_ring)
    )
    return F.coalesce((F.size(polygons) > 0) & all_valid, F.lit(False))


def bounding_box(positions: Column) -> dict[str, Column]:
    """Compute the bounding box of an array of GeoJSON positions (longitude first)."""
    lngs = F.transform(positions, lambda position: position[0])
    lats = F.transform(positions, lambda position: position[1])
    return {
        "min_lng": F.array_min(lngs),
        "max_lng": F.array_max(lngs),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }
