"""Test source mixing against targets from an iterative reference budget allocation."""

import math
import re
from collections import Counter, defaultdict

import pytest

from pacegrid.llm import jobs
from pacegrid.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import prose, has_python_operator, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_budget_allocation(sizes, weights, budget):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in targets
        )
        shares = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in targets
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def assert_balanced(plan_rows, weights, budget):
    """Assert that exponentially tilted rates meet each target and copy counts are rounded rates."""
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_budget_allocation(sizes, weights, budget).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-6, abs=0.5
        )
        tilts = [
            math.log(r.rate) / r.size for r in rows if r.size and 1e-300 < r.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)
        assert all(
            abs(r.copies - r.rate) < 1 and r.taken == r.copies * r.size for r in rows
        )
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 0.5
        )


def test_mix_meets_targets_on_sample_documents(spark, sample_tables):
    docs = read_parquet_rows(sample_tables, "documents", "doc_id", "text", "source")
    result_df = jobs.source_mix(spark, sample_tables)
    plan_rows = result_df.collect()
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, text, _ in docs
    }
    assert {
        row.doc_id: row.size for row in plan_rows
    } == word_counts and not has_python_operator(result_df)
    sources = sorted({source for *_, source in docs})
    assert_balanced(
        plan_rows, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5
    )
    for _, target, sampled_size in sorted_rows(
        result_df.groupBy("source", "target").sum("taken")
    ):
        assert sampled_size == pytest.approx(target, rel=0.01)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = create_local_df(
        spark, [("é",), (None,), ("b",), ("Z",), ("b",)], "origin string"
    )
    expected = [("Z", 5.0), ("b", 2.0), ("é", 1.0), (None, 5.0)]
    assert_rows_equal(
        sorted_rows(assign_cyclic_weights(sources_df, (5, 2, 1))), expected
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, many_partitions):
    rows = [(n, prose(n, 1 + n % 40), "hot" if n % 3 else None) for n in range(900)]
    rows += [(n, prose(n, 9), "unweighted") for n in range(900, 910)]
    rows += [
        (1000, prose(0, 100_000), "hot"),
        (1001, None, "hot"),
        (1002, " ", "wordless"),
    ]
    rows += [(None, "no id", "hot"), (5, prose(5, 6), "hot")]
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 as size", "2 as _plan", "3 as copy"
    )
    weights = {"hot": 5.0, None: 1.0, "wordless": 2.0}
    weights_df = create_local_df(spark, weights.items(), WEIGHTS_SCHEMA)
    config = MixConfig(budget=0.1)
    plan_rows = plan_mix(docs_df, weights_df, config).collect()
    assert_balanced(plan_rows, weights | {"unweighted": 0}, 0.1)
    copy_counts = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert copy_counts[1001] == copy_counts[1002] == 1 and copy_counts[900] == 0

    mixed_df = mix_sources(docs_df.repartition(7), weights_df, config)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in sorted_rows(mixed_df, "doc_id")) == copy_counts
    )


def test_sampling_rate_is_uniform_within_source_without_length_tilt(spark):
    docs_df = create_local_df(
        spark, [(n, prose(n, 1 + n), "a") for n in range(50)], DOCS_SCHEMA
    )
    plan_df = plan_mix(
        docs_df,
        create_local_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
        MixConfig(2.5, 3, length_tilt=0),
    )
    assert [row.rate for row in plan_df.collect()] == pytest.approx(
        [2.5] * 50, abs=1e-3
    )


def test_empty_input(spark):
    docs_df = create_local_df(spark, [], DOCS_SCHEMA)
    assert (
        mix_sources(
            docs_df, assign_cyclic_weights(docs_df.select("source"), [1])
        ).collect()
        == []
    )
