"""Upsert a new map extract into the existing places while keeping place IDs stable.

Access history is keyed by ``place_id``, so an ID must never be reassigned to another facility. The
``place_origins`` table maps each place to its source feature, and that mapping is tried first.
Fallback rules accept only one-to-one matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.text import normalize_name
from pacegrid.operators.ordering import number_rows
from pacegrid.operators.proximity import find_nearest_targets
from pacegrid.operators.relational import (
    conform_schema,
    create_empty_df,
    null_safe_join,
)
from pacegrid.plans.geography import to_cartesian_points
from pacegrid.plans.places import mapped_facilities
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.sources.tables import Source, Tables, open_tables, table_path
from pacegrid.storage import (
    Location,
    materialize,
    resolve_output_folder,
    overwrite_table,
)

_DETAIL_COLUMNS = ("place_name", "typology", "istat")
_ORIGINS_TABLE = "place_origins"


def _match_by_feature_id(places: DataFrame, features: DataFrame) -> DataFrame:
    return places.join(features, "feature_id", "left_semi").select(
        "place_id", "feature_id"
    )


def _match_by_proximity(
    places: DataFrame, features: DataFrame, radius_m: float
) -> DataFrame:
    """Match each place to the nearest feature of the same typology within ``radius_m``.

    If several places match the same feature, only the closest is kept.
    """
    nearest = find_nearest_targets(
        to_cartesian_points(places),
        "place_id",
        to_cartesian_points(features),
        "feature_id",
        "typology",
    )
    closest_place = F.min(F.struct("distance_m", "place_id"))["place_id"].alias(
        "place_id"
    )
    return (
        nearest.filter(F.col("distance_m") <= radius_m)
        .groupBy("feature_id")
        .agg(closest_place)
    )


def _match_by_keys(
    places: DataFrame, features: DataFrame, keys: list[str]
) -> DataFrame:
    """Match places and features one-to-one on ``keys``, returning ambiguous candidates unpaired."""
    sides = places.select(*keys, "place_id"), features.select(*keys, "feature_id")
    candidates = materialize(sides[0].unionByName(sides[1], allowMissingColumns=True))
    id_exprs = (F.max(name).alias(name) for name in ("place_id", "feature_id"))
    groups = materialize(
        candidates.groupBy(keys).agg(*id_exprs, F.count("*").alias("members"))
    )
    matched_groups = groups.dropna(subset=["place_id", "feature_id"])
    ambiguous_keys = matched_groups.filter(F.col("members") > 2).select(keys)
    unique_matches = matched_groups.filter(F.col("members") == 2).drop("members")
    return unique_matches.unionByName(
        null_safe_join(candidates, ambiguous_keys, keys, "left_semi")
    ).drop(*keys)


def _match_places_to_features(
    places: DataFrame, features: DataFrame, radius_m: float
) -> DataFrame:
    """Apply the matching rules in priority order and return ``place_id``, ``feature_id`` pairs.

    Ambiguous candidates are returned with a null for the other ID.
    """
    has_name = F.col("name").isNotNull()
    has_origin = F.coalesce("feature_id", "lat").isNotNull()
    fallback_rules = (
        lambda existing, incoming: _match_by_proximity(existing, incoming, radius_m),
        lambda existing, incoming: _match_by_keys(
            existing.filter(has_name | ~has_origin),
            incoming,
            ["istat", "typology", "name"],
        ),
        lambda existing, incoming: _match_by_keys(
            existing.filter(has_name), incoming, ["istat", "name"]
        ),
    )
    matches = materialize(_match_by_feature_id(places, features))
    for rule in fallback_rules:
        unmatched_places = materialize(
            places.join(matches.dropna(subset="place_id"), "place_id", "left_anti")
        )
        unmatched_features = features.join(
            matches.dropna(subset="feature_id"), "feature_id", "left_anti"
        )
        matches = matches.unionByName(
            materialize(rule(unmatched_places, unmatched_features))
        )
    return matches


def reconcile(
    places: DataFrame, origins: DataFrame, facilities: DataFrame, radius_m: float = 50.0
) -> DataFrame:
    """Match existing ``places`` to mapped ``facilities`` and assign IDs to new facilities.

    Rows with a feature take their attributes and coordinates from that feature.
    """
    existing = places.join(origins, "place_id", "left")
    existing = existing.withColumn(
        "name", F.coalesce(normalize_name("mapped_name"), normalize_name("place_name"))
    )
    features = materialize(facilities.withColumn("name", normalize_name("place_name")))
    matches = _match_places_to_features(existing, features, radius_m).withColumn(
        "linked", F.lit(True)
    )

    is_ambiguous = F.col("linked") & (
        F.col("place_id").isNull() | F.col("feature_id").isNull()
    )
    old_typologies = places.select("place_id", F.col("typology").alias("old_typology"))
    status = (
        F.when(is_ambiguous, "ambiguous")
        .when(F.col("feature_id").isNull(), "unmapped")
        .when(F.col("place_id").isNull(), "new")
        .when(F.col("typology") == F.col("old_typology"), "kept")
        .otherwise("retagged")
    )
    mapped = features.join(
        matches.join(old_typologies, "place_id", "left"), "feature_id", "left"
    )
    unmapped = places.join(matches, "place_id", "left").filter(
        F.col("feature_id").isNull()
    )
    reconciled = mapped.unionByName(unmapped, allowMissingColumns=True).withColumn(
        "status", status
    )
    reconciled = materialize(
        reconciled.select(
            "place_id", "feature_id", *_DETAIL_COLUMNS, "status", "lat", "lng"
        )
    )

    has_id = F.col("place_id").isNotNull()
    used_ids = places.select("place_id").union(origins.select("place_id"))
    max_id = used_ids.agg(F.coalesce(F.max("place_id"), F.lit(0))).scalar()
    new_places = number_rows(reconciled.filter(~has_id), ["feature_id"], turn=[])
    new_places = new_places.withColumn("place_id", max_id + F.col("turn")).drop("turn")
    return reconciled.filter(has_id).unionByName(new_places)


def _read_origins(tables: Tables) -> DataFrame:
    return (
        tables[_ORIGINS_TABLE]
        if _ORIGINS_TABLE in tables
        else create_empty_df(tables.spark, TABLE_SCHEMAS[_ORIGINS_TABLE])
    )


def place_reconciliation(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    radius_m: float = 50.0,
) -> DataFrame:
    """Upsert the map extract into the existing places, and write ``places`` and ``place_origins``.

    A place is first matched to its source feature, even if that feature has moved. If the feature
    no longer exists, matching falls back to an unmatched feature of the same typology within
    ``radius_m`` metres, then to municipality and name, ignoring case and punctuation. Each place
    appears once, with one of these statuses:

    - ``kept``, ``retagged``: matched with the same or a different typology. The ID is preserved and
      attributes are updated from the map. Two places loaded from one feature are both retained.
    - ``new``: a feature with no existing place. It is assigned an ID above the current maximum.
    - ``unmapped``: a place missing from the extract. It is retained because history references it.
    - ``ambiguous``: several places or features match equally well. No match is made: the places
      stay unmapped and the features get new IDs.

    Pass both output tables to the next run so that features still present keep their place IDs.
    """
    tables = open_tables(spark, source)
    output = tables.apart_from_inputs(resolve_output_folder(spark, output))
    origins = _read_origins(tables)
    facilities = mapped_facilities(tables, output)
    merged = materialize(reconcile(tables["places"], origins, facilities, radius_m))
    updated_origins = merged.dropna(subset="feature_id").withColumnRenamed(
        "place_name", "mapped_name"
    )
    retained_origins = origins.join(updated_origins, "place_id", "left_anti")
    overwrite_table(
        retained_origins.union(
            conform_schema(updated_origins, TABLE_SCHEMAS[_ORIGINS_TABLE])
        ),
        table_path(output, _ORIGINS_TABLE),
    )
    return overwrite_table(merged.drop("lat", "lng"), table_path(output, "places"))
