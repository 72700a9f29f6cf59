"""Connected components by randomized contraction.

Each pass shuffles the edges by node, merges connected nodes within each partition, and rewrites
the edges between the merged nodes. Each set's representative is chosen by a hash reseeded on every
pass, so each pass eliminates a constant fraction of the nodes regardless of graph diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.storage import materialize, release

MAX_EDGES_IN_MEMORY = 2_000_000

Batches = Iterator[pa.RecordBatch]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run task-local union-find on edges; ``roots`` maps each index to the smallest in its set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _make_partition_merger(edges_in_memory: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that maps a partition's edges to ``(node, root)`` rows."""

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_indices])
        nodes, (left, right) = nodes[hash_order], np.argsort(hash_order)[
            endpoints
        ].reshape(2, -1)
        roots = union_roots(np.arange(len(nodes)), left, right)
        return pa.record_batch({"node": nodes, "root": nodes[roots]})

    def merge_partition(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= edges_in_memory:
                yield merge_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield merge_batches(buffer)

    return merge_partition


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    joined_df = df.join(roots_df.toDF(column, "_next"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered_df.filter(F.col("a") < F.col("b")).distinct())


def find_connected_components(
    edges_df: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` connected to another node to the ``root`` that identifies its component.

    ``edges_df`` must have two bigint columns. Each task buffers up to about ``edges_in_memory`` edges.
    """
    remaining_df = _normalize_edges(edges_df.toDF("a", "b"))
    root_mappings = []
    while not remaining_df.isEmpty():
        seed = F.lit(len(root_mappings))
        reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        candidate_roots_df = (
            remaining_df.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))
            .hint("rebalance", "a")
            .select("a", "b", F.xxhash64(seed, "a"), F.xxhash64(seed, "b"))
            .mapInArrow(
                _make_partition_merger(edges_in_memory), "node bigint, root bigint"
            )
        )
        # Every task that sees a node emits a candidate root, so a star graph contracts in one pass.
        min_hash_root = F.min_by("root", F.xxhash64(seed, "root")).alias("root")
        roots_df = materialize(candidate_roots_df.groupBy("node").agg(min_hash_root))
        root_mappings.append(roots_df)
        contracted_df = _normalize_edges(
            _replace_with_roots(
                _replace_with_roots(remaining_df, "a", roots_df), "b", roots_df
            )
        )
        release(remaining_df)
        remaining_df = contracted_df
    if not root_mappings:
        return remaining_df.toDF("node", "root")
    release(remaining_df)
    roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        resolved_df = materialize(_replace_with_roots(mapping_df, "root", roots_df))
        release(mapping_df, roots_df)
        roots_df = resolved_df
    return roots_df


def with_component_aggregates(
    df: DataFrame, node_column: str, edges_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and join them back to each row.

    A node with no edges forms its own component.
    """
    with_roots_df = df.withColumn("_root", F.col(node_column))
    with_roots_df = materialize(
        _replace_with_roots(with_roots_df, "_root", find_connected_components(edges_df))
    )
    aggregates_df = materialize(with_roots_df.groupBy("_root").agg(*aggregates))
    return with_roots_df.join(aggregates_df, "_root").drop("_root")
