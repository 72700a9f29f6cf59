"""Approximate nearest neighbour search using multi-index hashing.

Vectors are encoded as binary codes using a rotation learned with iterative quantization (Gong and
Lazebnik, 2011). Each code is split into m substrings, each with its own hash table. Two codes within
Hamming distance r have a substring within r / m, so probing the tables to that radius retrieves
every such code (Norouzi, Punjani and Fleet, 2012). Candidates are reranked by exact cosine
similarity.

The search radius is adaptive. For each query, it grows until it covers the expected Hamming distance
of any vector that could beat the current k-th best. Recall therefore holds regardless of data size
or distribution, and queries with closer neighbours cost less.

The index is sharded by a hash of the id to distribute duplicate vectors evenly. Each block of
queries is run against every shard, and Spark merges the top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.tasks import lengths_to_offsets, expand_ranges
from pacegrid.llm.vectors import (
    TILE_COLUMNS,
    as_matrix,
    assign_tiles,
    is_valid_vector,
    random_rotation,
    sample_by_dimension,
    normalize_rows,
)
from pacegrid.operators.ordering import top_k
from pacegrid.storage import materialize

SUBSTRING_BITS = 16

_NUM_SUBSTRING_KEYS = 1 << SUBSTRING_BITS
_QUERIES_PER_BLOCK = 128, 32_768


@dataclass(frozen=True)
class HashIndexConfig:
    """Configuration for the hash index.

    Codes have ``code_words`` times 64 bits and are trained on at most ``sample_rows`` vectors. The
    search radius is calibrated to a target recall of ``coverage`` on that sample. ``shard_rows`` is
    the approximate maximum number of vectors per shard.
    """

    code_words: int = 2
    sample_rows: int = 4096
    iterations: int = 20
    coverage: float = 0.97
    shard_rows: int = 65_536
    seed: int = 0


def _hamming_distance_stats(
    cosine: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Hamming distance's mean and standard deviation for random hyperplane codes."""
    flip_probability = np.arccos(np.clip(cosine, -1, 1)) / math.pi
    return bits * flip_probability, np.sqrt(
        bits * flip_probability * (1 - flip_probability) + 1
    )


class _BinaryEncoder:
    """Encode unit vectors of a fixed dimension as binary codes by centring and rotating them."""

    def __init__(self, sample: np.ndarray, config: HashIndexConfig):
        self.bits = 64 * config.code_words
        self.centre = sample.sum(axis=0) / (len(sample) + 1)
        centred = sample - self.centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -self.bits :]
        projected = centred @ components
        rotation = random_rotation(components.shape[1], self.bits, config.seed)
        for _ in range(config.iterations):
            # Add the previous rotation to regularize directions a small sample leaves undetermined.
            cross_covariance = projected.T @ np.sign(projected @ rotation) + rotation
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
        self._projection = components @ rotation
        self.margin = self._margin(sample, config.coverage)

    def _margin(self, sample: np.ndarray, coverage: float) -> float:
        """Return the Hamming distance z-score needed to reach ``coverage`` recall on the sample."""
        if len(sample) < 100:
            return math.inf
        query_indices = np.arange(min(len(sample), 512))
        neighbour_indices = np.argpartition(sample[query_indices] @ sample.T, -6)[
            :, -6:
        ]
        directions = normalize_rows(sample - self.centre)
        codes = self.encode(sample)
        cosines = (directions[query_indices, None] * directions[neighbour_indices]).sum(
            axis=2
        )
        mean, stddev = _hamming_distance_stats(cosines, self.bits)
        distances = np.bitwise_count(
            codes[query_indices, None] ^ codes[neighbour_indices]
        ).sum(axis=2)
        z_scores = ((distances - mean) / stddev)[
            neighbour_indices != query_indices[:, None]
        ]
        return max(np.quantile(z_scores, coverage), 1.5)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self._projection > 0, axis=1
        ).view(np.uint64)


class MultiIndex:
    """Index of binary codes with one hash table per substring, mapping values to row indices."""

    def __init__(self, codes: np.ndarray):
        self._words = codes.T.copy()
        substrings = codes.view(np.uint16)
        self._tables = substrings.shape[1]
        keys = (substrings + np.arange(self._tables) * _NUM_SUBSTRING_KEYS).ravel()
        self._rows = np.argsort(keys, kind="stable") // self._tables
        self._sizes = np.bincount(keys, minlength=self._tables * _NUM_SUBSTRING_KEYS)
        self._starts, self._filled = lengths_to_offsets(self._sizes), self._sizes > 0
        popcounts = np.bitwise_count(np.arange(_NUM_SUBSTRING_KEYS))
        self._masks = [
            np.flatnonzero(popcounts == count) for count in range(SUBSTRING_BITS + 1)
        ]

    def rings(self, code: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices at Hamming distance 0, 1, 2 and so on from ``code``.

        Each step extends one table's probe radius by one bit. A row still unseen after r + 1 steps
        differs in at least r + 1 bits, so all rows at distance r have been found by then.
        """
        substrings = code.view(np.uint16)
        seen = np.zeros(self._words.shape[1], bool)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0, np.int16)
        for radius in range(self._tables * SUBSTRING_BITS + 1):
            num_flips, table = divmod(radius, self._tables)
            keys = self._masks[num_flips] ^ (
                table * _NUM_SUBSTRING_KEYS + int(substrings[table])
            )
            keys = keys[self._filled[keys]]
            if len(keys):
                rows = self._rows[expand_ranges(self._starts[keys], self._sizes[keys])]
                rows = rows[~seen[rows]]
                seen[rows] = True
                word_distances = np.bitwise_count(
                    self._words.take(rows, axis=1) ^ code[:, None]
                )
                candidates = np.concatenate([candidates, rows])
                distances = np.concatenate(
                    [distances, word_distances.sum(axis=0, dtype=np.int16)]
                )
            yield candidates[distances == radius]


class _IndexShard:
    """A shard of vectors of the same dimension, with its hash index."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, encoder: _BinaryEncoder):
        self._ids = ids
        self._matrix = matrix
        self._coder = encoder
        self._norms = np.linalg.norm(matrix, axis=1)
        unit_vectors = normalize_rows(matrix)
        self._index = MultiIndex(encoder.encode(unit_vectors))
        centred_norms = np.linalg.norm(unit_vectors - encoder.centre, axis=1)
        self._reach_range = centred_norms.min(), centred_norms.max()

    def _radius_for(self, unit_query: np.ndarray, score: float) -> float:
        """Return the Hamming radius for a cosine score, using the worst-case angle after centring."""
        squared_distance = 2 - 2 * score
        query_norm = np.linalg.norm(unit_query - self._coder.centre)
        neighbour_norm = np.clip(
            math.sqrt(max(query_norm**2 - squared_distance, 0)), *self._reach_range
        )
        cosine = (query_norm**2 + neighbour_norm**2 - squared_distance) / (
            2 * query_norm * neighbour_norm
        )
        mean, stddev = _hamming_distance_stats(cosine, self._coder.bits)
        return mean + self._coder.margin * stddev

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the top ``k`` candidates, excluding ``query_id``."""
        norm = np.linalg.norm(query)
        ids = self._ids[:0]
        scores = np.empty(0)
        max_radius = math.inf
        for radius, rows in enumerate(
            self._index.rings(self._coder.encode(query[None] / norm)[0])
        ):
            rows = rows[self._ids[rows] != query_id]
            if len(rows):
                # Unlike a matrix product, einsum scores equal vectors identically at any position.
                new_scores = np.einsum("ij,j->i", self._matrix[rows], query) / (
                    self._norms[rows] * norm
                )
                is_candidate = new_scores >= (
                    scores[-1] if len(scores) == k else -math.inf
                )
                if is_candidate.any():
                    ids = np.r_[ids, self._ids[rows[is_candidate]]]
                    scores = np.r_[scores, new_scores[is_candidate]]
                    top_indices = np.lexsort((ids, -scores))[:k]
                    ids = ids[top_indices]
                    scores = scores[top_indices]
                    if len(top_indices) == k:
                        max_radius = self._radius_for(query / norm, scores[-1])
            if radius >= max_radius:
                break
        return ids, scores


def _search_tile(
    tile: pa.Table, encoders: dict[int, _BinaryEncoder], config: HashIndexConfig, k: int
) -> pa.Table:
    ids, is_probe, is_stored = (
        tile[name].to_numpy() for name in ("id", "is_probe", "is_stored")
    )
    matrix = as_matrix(tile["vector"])
    results = [(ids[:0], ids[:0], np.empty(0))]
    if is_stored.any():
        encoder = encoders.get(matrix.shape[1]) or _BinaryEncoder(matrix[:0], config)
        shard = _IndexShard(ids[is_stored], matrix[is_stored], encoder)
        for query_id, query in zip(ids[is_probe], matrix[is_probe]):
            neighbour_ids, scores = shard.nearest(query_id, query, k)
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )


def _deduplicate_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(F.col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    valid_vectors = vectors.filter(F.col("id").isNotNull() & is_valid_vector("vector"))
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: HashIndexConfig = HashIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by cosine similarity, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, the neighbour's id and the exact cosine similarity as
    ``score``. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them
    all.

    Both DataFrames must have an integer id and a vector. Rows with a null id are skipped, as are
    null, empty and zero vectors and those with a null or non-finite component. Only vectors of the
    same dimension are compared. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    index_vectors, query_vectors = (
        _deduplicate_by_id(df, id_column, vector_column) for df in (embeddings, queries)
    )
    samples = sample_by_dimension(index_vectors, config.sample_rows)
    encoders = {
        dimension: _BinaryEncoder(sample, config)
        for dimension, sample in samples.items()
    }

    # The index is replicated for each query block, so create just enough blocks to use all cores.
    num_shards = max(index_vectors.count() / config.shard_rows, 1)
    num_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    block_size = math.ceil(
        np.clip(query_vectors.count() * num_shards / num_cores, *_QUERIES_PER_BLOCK)
    )
    all_vectors = query_vectors.withColumn("is_probe", F.lit(True)).union(
        index_vectors.select("*", F.lit(False))
    )
    all_vectors = all_vectors.withColumns(
        {"is_stored": ~F.col("is_probe"), "cell": F.size("vector")}
    )
    tiles = assign_tiles(all_vectors, "id", block_size, config.shard_rows).groupBy(
        "cell", *TILE_COLUMNS
    )
    candidates = tiles.applyInArrow(
        lambda tile: _search_tile(tile, encoders, config, k),
        "query_id long, id long, score double",
    )
    ranked = top_k(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
