"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from pacegrid.llm import jobs
from pacegrid.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import DOCS_SCHEMA, min_reachable_nodes, prose, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

UINT64_MASK = 2**64 - 1


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


def expected_groups(rows):
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    group_ids = min_reachable_nodes(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )
    return [(doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in rows]


def test_groups_match_brute_force_on_sample_documents(spark, sample_tables):
    expected = expected_groups(
        read_parquet_rows(sample_tables, "documents", "doc_id", "text")
    )
    actual = sorted_rows(jobs.simhash_groups(spark, sample_tables))
    assert_rows_equal(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
    assert len({group_id for *_, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


@pytest.mark.parametrize(
    "distance, max_variants", [(4, 2**21), (4, 20_000), (3, 2**21), (0, 2**21)]
)
def test_components_match_brute_force_on_dense_cluster_and_chain(
    spark, distance, max_variants
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_bits(UINT64_MASK, rng.randint(0, 5)) for _ in range(300)]
    for _ in range(300):
        values.append(flip_bits(values[-1], rng.randint(2, 5)))
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = sorted_rows(find_fingerprint_edges(fingerprints_df, distance, max_variants))
    assert min_reachable_nodes(fingerprints, edges) == min_reachable_nodes(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    long_text = prose(1, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É b",
        "é b",
        "a b c",
        long_text,
        long_text + " end",
    ]
    rows = [*enumerate(texts), (3, "One")]
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 as fingerprint", "2 as key"
    )
    actual = [
        (doc_id, fingerprint & UINT64_MASK, group_id)
        for doc_id, fingerprint, group_id in sorted_rows(
            find_near_duplicate_groups(docs_df)
        )
    ]
    assert_rows_equal(actual, expected_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (prose(seed, 400) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, a.upper().replace("É", "é").replace("Ü", "ü")),
        (5, b),
        (None, c),
    ]
    rows += [(9, c), (10, None), (11, "")]
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'own' as _key", "3 as count"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        sorted_rows(deduped_df),
        [(*row, "own", 3) for row in [(5, a), (5, b), (None, c), (10, None)]],
    )


def test_empty_input(spark):
    docs_df = create_local_df(spark, [], DOCS_SCHEMA)
    assert (
        find_near_duplicate_groups(docs_df).isEmpty()
        and drop_near_duplicates(docs_df).isEmpty()
    )
