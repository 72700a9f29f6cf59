"""Tests for merging a map extract into the existing places table."""

from pacegrid import Tables
from pacegrid.plans.reconciliation import place_reconciliation
from tests.awkward import polygon, square
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    sorted_rows,
    make_tables,
)

BOUNDARIES = [(n, "municipality", n, None, polygon(square(n, 0))) for n in (1, 2, 3)]


def feature(feature_id, name, typology, istat, lat=0.5):
    tags = {"leisure": typology} | ({} if name is None else {"name": name})
    return feature_id, tags, lat, istat + 0.5


def test_matches_by_name_only_when_unambiguous(spark, many_partitions):
    existing = [
        (1, ' Lido, "Da Noi" ', "swimming_area", 1),
        (2, "Arena", "stadium", 1),
        (3, None, "swimming_pool", 1),
        (4, None, "swimming_pool", 1),
        (5, "Arena", "stadium", 2),
        (9, None, "ice_rink", 2),
    ]
    incoming = [
        (11, "LIDO da noi", "swimming_area", 1),
        (12, "Arena", "ice_rink", 1),
        (13, None, "swimming_pool", 1),
        (14, "", "swimming_pool", 1),
        (16, "Arena", "stadium", 3),
        (17, None, "stadium", 2),
    ]
    features = [feature(*row) for row in incoming]
    tables = make_tables(
        spark, places=existing, map_features=features, boundaries=BOUNDARIES
    )
    del tables["place_origins"]
    assert_rows_equal(
        sorted_rows(place_reconciliation(spark, tables)),
        [
            (1, *incoming[0], "kept"),
            (2, *incoming[1], "retagged"),
            (3, None, *existing[2][1:], "ambiguous"),
            (4, None, *existing[3][1:], "ambiguous"),
            (5, None, *existing[4][1:], "unmapped"),
            (9, None, *existing[5][1:], "unmapped"),
            (10, *incoming[2], "ambiguous"),
            (11, *incoming[3], "ambiguous"),
            (12, *incoming[4], "new"),
            (13, *incoming[5], "new"),
        ],
    )


def test_place_ids_are_stable_across_extracts(spark, tmp_path):
    pools = {
        n: feature(n, None, "swimming_pool", 1, n / 100) for n in (10, 11, 12, 13, 14)
    }
    first_extract = [*list(pools.values())[1:], feature(20, "Arena", "stadium", 1)]
    place_reconciliation(
        spark,
        make_tables(spark, map_features=first_extract, boundaries=BOUNDARIES),
        tmp_path,
    )

    redrawn_pool = feature(30, None, "swimming_pool", 1, 0.1401)
    second_extract = [
        pools[10],
        pools[12],
        pools[13],
        redrawn_pool,
        feature(20, "Dome", "ice_rink", 2),
    ]
    new_tables = make_tables(spark, map_features=second_extract, boundaries=BOUNDARIES)
    tables = Tables(
        spark,
        tmp_path,
        **{name: new_tables[name] for name in ("map_features", "boundaries")}
    )
    assert sorted_rows(
        place_reconciliation(spark, tables), "place_id", "feature_id", "status"
    ) == [
        (1, None, "unmapped"),
        (2, 12, "kept"),
        (3, 13, "kept"),
        (4, 30, "kept"),
        (5, 20, "retagged"),
        (6, 10, "new"),
    ]


def test_merge_is_lossless_and_rerun_preserves_ids(spark, awkward_tables, tmp_path):
    tables = Tables(spark, awkward_tables)
    merged = sorted_rows(
        place_reconciliation(spark, tables, tmp_path), "place_id", "feature_id"
    )
    place_ids = [place_id for place_id, _ in merged]
    assert len(set(place_ids)) == len(place_ids)
    assert {
        place_id for (place_id,) in sorted_rows(tables["places"], "place_id")
    } < set(place_ids)
    located = run_sql_definition(awkward_tables, "features_in_municipality")
    match_counts = dict(sorted_rows(located, "feature_id", "matches"))
    features = sorted_rows(
        run_sql_definition(awkward_tables, "sport_features"), "feature_id"
    )
    assert sorted(x for _, x in merged if x) == sorted(
        x for (x,) in features if match_counts[x]
    )

    stored_tables = {
        name: Tables(spark, tmp_path)[name] for name in ("places", "place_origins")
    }
    rerun_df = place_reconciliation(spark, tables.replace(**stored_tables))
    assert sorted_rows(rerun_df, "place_id", "feature_id") == merged
    assert set(sorted_rows(rerun_df, "status")) == {("kept",), ("unmapped",)}
