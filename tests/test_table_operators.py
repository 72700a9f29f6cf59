"""Test joins, scaling, ordering, upserts and sampling against plain Python references."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pacegrid.operators.aliases import AliasResolver
from pacegrid.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    number_rows,
    paginate,
    assign_range_partitions,
    top_k,
    compute_value_positions,
    with_version_history,
)
from pacegrid.operators.raking import rake
from pacegrid.operators.relational import (
    outer_join_all,
    update_by_key,
    select_and_rename,
    create_local_df,
)
from pacegrid.operators.sampling import sample_per_group
from pacegrid.operators.scaling import min_max_scaler, scale_columns, zscore_scaler
from pacegrid.operators.upsert import with_version_columns, upsert_by_key
from tests.support import assert_rows_equal, sorted_rows


@pytest.fixture(scope="module")
def rows():
    """Return skewed (group, id, value) rows that include a hot key and a null key."""
    rng = random.Random(1)
    groups = ["hot"] * 12 + ["a", "b", "z", None]
    return [(rng.choice(groups), n, rng.randint(0, 40)) for n in range(600)]


@pytest.fixture
def frame(spark, many_partitions, rows):
    return create_local_df(spark, rows, "g string, id bigint, v bigint")


def group_sorted_rows(rows, sort_key):
    ordered = sorted(rows, key=lambda row: (str(row[0]), sort_key(row)))
    return [list(members) for _, members in groupby(ordered, key=lambda row: row[0])]


def best_first(row):
    return -row[2], row[1]


def test_range_partitioning_splits_hot_key(frame):
    partition_sizes_df = (
        assign_range_partitions(frame, ["g", "id"])
        .groupBy(RANGE_PARTITION_COLUMN)
        .count()
    )
    assert max(size for _, size in sorted_rows(partition_sizes_df)) < 600 / 4


def test_rows_are_numbered_across_partitions(frame, rows):
    global_ranks = {row: n for n, row in enumerate(sorted(rows, key=best_first), 1)}
    groups = group_sorted_rows(rows, best_first)
    expected = [
        (*row, global_ranks[row], n)
        for group in groups
        for n, row in enumerate(group, 1)
    ]
    assert_rows_equal(
        sorted_rows(number_rows(frame, [F.desc("v"), "id"], overall=[], own=["g"])),
        expected,
    )


def test_value_positions_match_cumulative_counts(frame, rows):
    expected = [
        (
            group[0][0],
            value,
            frequency,
            sum(row[2] <= value for row in group),
            len(group),
        )
        for group in group_sorted_rows(rows, best_first)
        for value, frequency in Counter(row[2] for row in group).items()
    ]
    assert_rows_equal(sorted_rows(compute_value_positions(frame, ["g"], "v")), expected)


def test_version_history_carries_values_across_partitions(frame, rows):
    expected = [
        (*row, n + 1, group[0][2], group[n - 1][2] if n else None)
        for group in group_sorted_rows(rows, lambda row: row[1])
        for n, row in enumerate(group)
    ]
    assert_rows_equal(
        sorted_rows(with_version_history(frame, ["g"], "id", "v")), expected
    )


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_below_and_above_the_group_limit(frame, rows, k):
    groups = group_sorted_rows(rows, best_first)
    expected = [(*row, n) for group in groups for n, row in enumerate(group[:k], 1)]
    assert_rows_equal(
        sorted_rows(top_k(frame, ["g"], [F.desc("v"), "id"], k, "rank")), expected
    )


def test_paginate_returns_partial_last_page(frame):
    last_page_df = paginate(frame, ["id"], size=5, offset=598, rank="rank")
    assert sorted_rows(last_page_df, "id", "rank") == [(598, 599), (599, 600)]


def test_upsert_is_independent_of_order_duplicates_and_batching(frame, rows):
    versions_df = with_version_columns(frame.withColumn("w", F.col("v")), F.col("id"))

    def upsert(batch_df):
        return upsert_by_key(batch_df, ["g"], ["v"], ["w"])

    newer_df = upsert(versions_df.filter("id >= 250"))
    merged_df = upsert(newer_df.unionByName(versions_df.filter("id < 400").drop("id")))
    expected = [
        (g[0][0], g[0][2], g[-1][2])
        for g in group_sorted_rows(rows, lambda row: row[1])
    ]
    assert_rows_equal(sorted_rows(merged_df, "g", "v", "w"), expected)


@pytest.mark.parametrize("small_groups", [False, True])
def test_scaling_handles_nulls_and_constants(spark, small_groups):
    values = [(None, x) for x in (1, 2, 5, None)] + [
        ("same", 3),
        ("same", 3),
        ("none", None),
    ]
    scalers = {
        "unit": min_max_scaler(),
        "strict": min_max_scaler(constant=None),
        "z": zscore_scaler(2),
    }
    scaling_specs = {name: ("v", scaler) for name, scaler in scalers.items()}
    df = create_local_df(spark, values, "g string, v int")
    scaled_df = scale_columns(df, scaling_specs, ["g"], small_groups)
    assert_rows_equal(
        sorted_rows(scaled_df, "unit", "strict", "z"),
        [(0.0, 0.0, -0.8), (0.25, 0.25, -0.32), (1.0, 1.0, 1.12)]
        + [(0.5, None, None), (None, None, None)] * 2,
    )


@pytest.mark.parametrize("inline_limit", [0, 10])
def test_alias_resolution_is_not_transitive_whether_inlined_or_joined(
    spark, inline_limit
):
    chained_aliases_df = create_local_df(
        spark, [("a", "b"), ("b", "c")], "x string, y string"
    )
    resolver = AliasResolver(chained_aliases_df, inline_limit)
    names_df = create_local_df(
        spark, enumerate(["a", "b", "A", None]), "id int, name string"
    )
    assert sorted_rows(resolver.canonical(names_df, "name")) == list(
        enumerate(["b", "c", "A", None])
    )


def test_update_sets_nulls_and_never_inserts(spark):
    target_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (3, "c")], "k int, v string"
    )
    updates_df = create_local_df(
        spark, [(1, "x"), (2, None), (9, "y")], "k int, v string"
    )
    updated_df = update_by_key(target_df, updates_df, "k", flag="hit")
    assert sorted_rows(updated_df) == [(1, "x", True), (2, None, True), (3, "c", False)]


def test_outer_join_matches_by_key_not_position(spark):
    left_df = create_local_df(spark, [(1, "a"), (2, "b")], "k int, v string")
    right_df = create_local_df(spark, [(3, 30), (1, 10)], "k int, w int")
    joined_df = outer_join_all([left_df, right_df], ["k"])
    assert sorted_rows(joined_df) == [(1, "a", 10), (2, "b", None), (3, None, 30)]


def test_column_names_can_be_swapped(spark):
    df = create_local_df(spark, [(1, 2), (3, 4)], "a int, b int")
    swapped_df = select_and_rename(df, rename={"b": "a", "a": "b"})
    assert sorted_rows(swapped_df, "a", "b") == [(2, 1), (4, 3)]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(20_005).withColumn("g", F.col("id") < 5)

    def collect_sample(rows, seed):
        return sorted_rows(
            sample_per_group(rows, ["g"], ["id"], 400, seed), "g", "group_size", "id"
        )

    sample = collect_sample(df, 1)
    assert Counter(row[:2] for row in sample) == {(True, 5): 5, (False, 20_000): 400}
    assert sample == collect_sample(df.repartition(3), 1) != collect_sample(df, 2)
    sampled_ids = [row_id for is_small_group, _, row_id in sample if not is_small_group]
    assert (
        abs(statistics.mean(sampled_ids) - 10_000)
        < 4 * statistics.pstdev(range(20_000)) / 20
    )


def test_raking_matches_last_margin_in_memory_and_with_joins(spark):
    rows = [
        ("a", 1, 3, 90),
        ("a", 1, 1, 10),
        ("a", 2, 2, 500),
        ("b", 1, 4, 70),
        ("b", 2, 1, 300),
    ]
    panel_df = create_local_df(
        spark, rows, "region string, band int, devices int, people int"
    )
    in_memory_df, join_based_df = (
        rake(panel_df, ["region", "band"], "devices", "people", 2, limit)
        for limit in (4, 3)
    )
    assert_rows_equal(sorted_rows(join_based_df), sorted_rows(in_memory_df))
    weighted_totals_df = in_memory_df.groupBy("band").agg(
        F.sum(F.col("devices") * F.col("weight"))
    )
    assert_rows_equal(sorted_rows(weighted_totals_df), [(1, 170.0), (2, 800.0)])
