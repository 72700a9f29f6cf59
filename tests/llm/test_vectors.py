"""Test embedding deduplication and nearest-neighbour search against exact cosine similarities."""

from collections import defaultdict

import numpy as np
import pytest

from pacegrid.llm import jobs
from pacegrid.llm.embedding_dedup import find_near_duplicate_vectors
from pacegrid.llm.neighbours import HashIndexConfig, MultiIndex, find_nearest_neighbours
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import min_reachable_nodes, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def cosine_similarity_matrix(matrix):
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def generate_test_vectors(dim, seed=0):
    """Generate random vectors, pairs just above and below cosine 0.95, a cluster and duplicates."""
    rng = np.random.default_rng(seed)
    base_vectors = rng.normal(size=(500, dim))
    near_threshold = base_vectors[:300] + rng.normal(size=(300, dim)) * 0.33
    cluster = base_vectors[0] + rng.normal(size=(400, dim)) * 0.22
    return rng.permutation(
        np.vstack([base_vectors, near_threshold * 3, cluster, cluster[[0] * 40]])
    )


@pytest.mark.parametrize("length, cell_rows", [(64, 8192), (64, 40), (11, 40)])
def test_counts_each_near_duplicate_pair_once(spark, length, cell_rows):
    matrix = generate_test_vectors(length)
    adjacency = (cosine_similarity_matrix(matrix) >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    group_ids = min_reachable_nodes(range(len(matrix)), np.argwhere(adjacency).tolist())
    expected = [
        (n, degree, group_ids[n], group_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(1).tolist())
    ]
    vectors_df = create_local_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    assert_rows_equal(
        sorted_rows(find_near_duplicate_vectors(vectors_df, cell_rows=cell_rows)),
        expected,
    )


def test_deduplication_handles_edge_case_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [2.0, 0.0]),
    ]
    rows += [
        (30, [1.0, 0, 0, 0, 0]),
        (31, [19.0, 5, 3, 2, 1]),
        (40, [-1.0]),
        (40, [-1.0]),
    ]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 as node", "2 as n_links"
    )
    expected = [(n, 0, n, True) for n in range(12)] + [(40, 1, 40, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_rows_equal(sorted_rows(find_near_duplicate_vectors(vectors_df)), expected)


def test_probing_retrieves_every_code_at_its_hamming_distance():
    codes = np.random.default_rng(0).integers(0, 2**64, (3000, 2), np.uint64)
    codes[1:200] = codes[0] ^ (codes[201:400] & codes[401:600] & codes[601:800])
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius, row_indices in enumerate(MultiIndex(codes).rings(codes[0])):
        assert sorted(row_indices) == np.flatnonzero(distances == radius).tolist()


def recall(result_df, matrix, query_stride):
    """Validate scores, ranks and tie-breaking, then return recall@5."""
    similarities = cosine_similarity_matrix(matrix)
    neighbours = defaultdict(list)
    np.fill_diagonal(similarities, -2)
    for query, rank, neighbour, score in sorted(sorted_rows(result_df)):
        assert score == pytest.approx(similarities[query, neighbour], abs=1e-12)
        neighbours[query].append((-score, neighbour))
        assert rank == len(neighbours[query]) and neighbours[query] == sorted(
            neighbours[query]
        )
    assert {query: len(rows) for query, rows in neighbours.items()} == {
        query: 5 for query in range(0, len(matrix), query_stride)
    }
    top5_cutoffs = np.sort(similarities, axis=1)[:, -5]
    return np.mean(
        [
            -score >= top5_cutoffs[query] - 1e-12
            for query in neighbours
            for score, _ in neighbours[query]
        ]
    )


def test_recall_on_sample_embeddings(spark, sample_tables):
    rows = sorted(read_parquet_rows(sample_tables, "embeddings", "vec_id", "embedding"))
    matrix = np.array([vector for _, vector in rows])
    assert recall(jobs.embedding_neighbours(spark, sample_tables), matrix, 50) >= 0.9


@pytest.mark.parametrize("length, shift", [(64, 0), (200, 2), (3, 0)])
def test_recall_across_multiple_shards(spark, length, shift):
    matrix = generate_test_vectors(length) + shift
    vectors_df = create_local_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index_config = HashIndexConfig(sample_rows=500, shard_rows=700)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, index_config
    )
    assert recall(result_df, matrix, 5) >= 0.9


def test_neighbour_search_handles_edge_case_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (None, [1.0, 0.0]),
        (30, [1.0]),
        (31, [-2.0]),
        (40, [1.0, 1, 1]),
    ]
    rows += [(n, [float(n), 0.0]) for n in (13, 12, 11, 10, 10)]
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 as rank", "2 as id"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id not in (10, 11, 13, 31)"), k=2
    )
    assert_rows_equal(
        sorted_rows(result_df), [(12, 1, 10, 1.0), (12, 2, 11, 1.0), (30, 1, 31, -1.0)]
    )


def test_empty_input(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
