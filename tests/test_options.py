"""Tests for non-default job options and invariants that hold for any input."""

from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from pacegrid import Tables
from pacegrid.plans.activity import explode_readings
from pacegrid.plans.demand import DEMAND_FRACTIONS, typology_shares
from pacegrid.plans.geography import locate_features, municipal_outlines
from pacegrid.plans.index import regional_index
from pacegrid.plans.interest import search_interest_scan
from pacegrid.streaming.corrections import city_time_upsert
from pacegrid.streaming.messages import ACTIVITIES
from tests import awkward
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_sql_definition,
    sorted_rows,
    write_tables,
)


def test_closed_form_shares_match_sql_for_all_typology_combinations(spark, tmp_path):
    subsets = [
        subset
        for size in range(1, 6)
        for subset in combinations(DEMAND_FRACTIONS, size)
    ]
    places = [
        (typology, code)
        for code, subset in enumerate(subsets)
        for typology in (*subset, "sport_centre")
    ]
    source = write_tables(
        tmp_path, {"places": [(n, None, *place) for n, place in enumerate(places)]}
    )
    shares = typology_shares(spark, source)
    assert_matches_sql_definition(shares, source, "typology_shares")
    assert_rows_equal(
        sorted_rows(shares.groupBy("istat").sum("share")),
        [(code, 1.0) for code in range(31)],
    )


def test_index_is_independent_of_row_order_and_join_strategy(
    spark, many_partitions, awkward_tables
):
    tables = Tables(spark, awkward_tables)
    inputs = (
        "activity_docs",
        "access_docs",
        "municipalities",
        "places",
        "search_interest",
    )
    shuffled = tables.replace(
        **{name: tables[name].orderBy(F.rand(1)) for name in inputs}
    )
    assert_matches_sql_definition(
        regional_index(spark, shuffled), awkward_tables, "regional_index"
    )


def test_match_count_is_exact_for_many_identical_polygons(spark, tmp_path):
    rows = awkward.tables()
    geometry = awkward.polygon(awkward.square(0.5, 0.5))
    rows["boundaries"] += [
        (100 + n, "municipality", n % 20, None, geometry) for n in range(30)
    ]
    tables = Tables(spark, write_tables(tmp_path, rows))
    features = tables["map_features"].drop("tags").distinct()
    expected = sorted_rows(run_sql_definition(tmp_path, "features_in_municipality"))
    located = locate_features(features, municipal_outlines(tables))
    assert_rows_equal(sorted_rows(located), [row for row in expected if row[2]])


def test_upsert_key_with_activity_type_prevents_mislabelling(spark, awkward_tables):
    documents = city_time_upsert(spark, awkward_tables, ACTIVITIES.key)
    expected = sorted_rows(
        run_sql_definition(awkward_tables, "streamed_documents"),
        *ACTIVITIES.key,
        "messages"
    )
    assert_rows_equal(
        sorted_rows(documents, *ACTIVITIES.key, "messages", "mislabelled"),
        [(*row, False) for row in expected if row[1] is not None],
    )


def test_explode_readings_filters_by_activity_type(spark, awkward_tables):
    all_rows = sorted_rows(run_sql_definition(awkward_tables, "explode_readings"))
    steps_df = explode_readings(spark, awkward_tables, "steps")
    assert_rows_equal(
        sorted_rows(steps_df), [row for row in all_rows if row[5] == "steps"]
    )


def test_search_interest_filters_by_keyword_and_date_range(spark, awkward_tables):
    day = date(2022, 8, 4)
    all_rows = sorted_rows(run_sql_definition(awkward_tables, "search_interest_scan"))
    filtered_df = search_interest_scan(spark, awkward_tables, ["nuoto"], (day, day))
    assert (
        sorted_rows(filtered_df)
        == [row for row in all_rows if (row[0], row[2]) == (day, "nuoto")]
        != []
    )
