"""Find near-duplicate embeddings with a subspace pigeonhole join that has no false negatives.

Unit vectors with cosine similarity t have squared distance 2 - 2t. A random rotation spreads that
distance across the dimensions, which are split into blocks of eight. Each block's budget is its
proportional share of the distance, so by the pigeonhole principle at least one is within budget.

Each block is range-joined on a grid. A vector is stored in its home cell, and probes that cell and
any higher-numbered cells within budget. Candidate pairs are verified by exact cosine similarity and
counted only in the first block that generates them. Tasks return link counts and a spanning forest
instead of pairs. Identical vectors are deduplicated first, and skewed cells are split into tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.tasks import (
    limit_arrow_batch_size,
    build_list_array,
    build_struct_array,
)
from pacegrid.llm.vectors import (
    TILE_COLUMNS,
    as_matrix,
    group_by_dimension,
    assign_tiles,
    is_valid_vector,
    random_rotation,
    sample_by_dimension,
    normalize_rows,
)
from pacegrid.operators.components import union_roots, with_component_aggregates
from pacegrid.storage import materialize

BLOCK_DIMENSIONS = 8

# Number of vectors sampled to choose the grid boundaries. Affects performance only.
SAMPLE_ROWS = 4096

# Rotated coordinates are quantized to integers at this scale. Distances within a block are then
# exact in single precision, so all tasks agree on which block generates a candidate pair.
_SCALE = 1024
_STRIPE_SIZE = 128


@dataclass(frozen=True)
class _SubspaceBlock:
    """A subset of dimensions, its squared-distance budget, and each dimension's grid boundaries."""

    columns: np.ndarray
    budget: int
    cuts: list[np.ndarray]

    def within_budget(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the ``left`` and ``right`` points within the block's budget."""
        return self.lifted(left, 1) @ self.lifted(right, -1).T <= self.budget

    def lifted(self, points: np.ndarray, side: int) -> np.ndarray:
        """Augment points so that the dot product of sides 1 and -1 is their squared distance."""
        coords = points[:, self.columns]
        squared_norms = np.square(coords).sum(axis=1)
        extra_columns = [squared_norms, np.ones_like(squared_norms)][::side]
        return np.column_stack([coords if side > 0 else -2 * coords, *extra_columns])

    def cells_reached(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each probe's point index, its cell, and whether that is the point's home cell."""
        rows = np.arange(len(points))
        home_cells = np.zeros_like(rows)
        cells = np.zeros_like(rows)
        sq_distances = np.zeros(len(points))
        for values, boundaries in zip(points[:, self.columns].T, self.cuts):
            edges = np.r_[-np.inf, boundaries, np.inf]
            column = values[:, None]
            gaps = np.maximum(edges[:-1] - column, column - edges[1:]).clip(min=0)
            totals = sq_distances[:, None] + np.square(gaps)[rows]
            probe_indices, bin_indices = np.nonzero(totals <= self.budget)
            rows = rows[probe_indices]
            sq_distances = totals[probe_indices, bin_indices]
            cells = cells[probe_indices] * (len(boundaries) + 1) + bin_indices
            home_cells = home_cells * (len(boundaries) + 1) + np.searchsorted(
                boundaries, values
            )
        should_probe = cells >= home_cells[rows]
        return (
            rows[should_probe],
            cells[should_probe],
            (cells == home_cells[rows])[should_probe],
        )


class _Subspaces:
    """The rotation and blocks for one vector dimension, with about ``num_cells`` cells each."""

    def __init__(
        self, sample: np.ndarray, num_cells: float, threshold: float, seed: int
    ):
        dim = sample.shape[1]
        self._rotation = random_rotation(dim, dim, seed)
        points, self.blocks = self.points(sample), []
        for columns in np.array_split(
            np.arange(dim), math.ceil(dim / BLOCK_DIMENSIONS)
        ):
            radius = _SCALE * math.sqrt((2 - 2 * threshold) * len(columns) / dim)
            rounding_margin = math.sqrt(len(columns))
            bins_per_dim = np.ones(len(columns), int)
            while bins_per_dim.prod() < num_cells:
                bins_per_dim[bins_per_dim.argmin()] += 1
            boundaries = [
                np.sort(points[:, column])[
                    np.arange(1, num_bins) * len(points) // num_bins
                ]
                for column, num_bins in zip(columns, bins_per_dim)
            ]
            self.blocks.append(
                _SubspaceBlock(
                    columns, math.ceil((radius + rounding_margin) ** 2), boundaries
                )
            )

    def points(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize and rotate the vectors, then quantize them to integer values."""
        return np.rint(normalize_rows(matrix) @ self._rotation * _SCALE).astype(
            np.float32
        )


class _SimilarityJoin:
    """The executor-side steps of the similarity join."""

    def __init__(
        self, distinct_df: DataFrame, threshold: float, cell_rows: int, seed: int
    ):
        self._threshold, self._seed = threshold, seed
        samples = sample_by_dimension(distinct_df, SAMPLE_ROWS)
        row_count = distinct_df.count()
        cells_per_sample_row = max(row_count / SAMPLE_ROWS, 1) / cell_rows
        self._by_length = {
            dim: _Subspaces(sample, len(sample) * cells_per_sample_row, threshold, seed)
            for dim, sample in samples.items()
        }

    def _subspaces(self, matrix: np.ndarray) -> _Subspaces:
        """Look up subspaces by dimension; a dimension not in the sample gets one cell per block."""
        fitted = self._by_length.get(matrix.shape[1])
        return fitted or _Subspaces(matrix[:0], 1, self._threshold, self._seed)

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return each ``cell`` that a vector probes, with ``is_stored`` set for its home cells."""
        assignments = []
        for positions, matrix in group_by_dimension(vectors):
            subspaces = self._subspaces(matrix)
            points = subspaces.points(matrix)
            for index, block in enumerate(subspaces.blocks):
                rows, cells, is_home_cell = block.cells_reached(points)
                assignments.append(
                    np.broadcast_arrays(
                        positions[rows], matrix.shape[1], index, cells, is_home_cell
                    )
                )
        table = np.hstack(assignments)
        rows, dim, block, index, is_home_cell = table[
            :, np.argsort(table[0], kind="stable")
        ].copy()
        cell = build_struct_array(length=dim, block=block, number=index)
        return build_list_array(
            build_struct_array(cell=cell, is_stored=is_home_cell > 0), np.bincount(rows)
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each matched ``node`` with its ``links`` count and component ``root`` in a tile."""
        nodes, copy_counts, is_probe, is_stored, is_home_cell = (
            tile[name].to_numpy()
            for name in ("node", "copies", "is_probe", "is_stored", "at_home")
        )
        matrix = as_matrix(tile["vector"])
        norms = np.linalg.norm(matrix, axis=1)
        subspaces = self._subspaces(matrix)
        points = subspaces.points(matrix)
        *previous_blocks, block = subspaces.blocks[
            : tile["cell"][0]["block"].as_py() + 1
        ]
        probe_rows = np.flatnonzero(is_probe)
        stored_rows = np.flatnonzero(is_stored)
        queries = block.lifted(points, 1)
        targets = block.lifted(points[stored_rows], -1).T.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for start in range(0, len(probe_rows), _STRIPE_SIZE):
            left = probe_rows[start : start + _STRIPE_SIZE]
            is_candidate = queries[left] @ targets <= block.budget
            has_candidate = is_candidate.any(axis=0)
            right = stored_rows[has_candidate]
            is_match = is_candidate[:, has_candidate]
            # Vectors with the same home cell probe each other, so count each pair only once.
            is_match &= ~is_home_cell[left, None] | (nodes[left, None] < nodes[right])
            similarities = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            )
            is_match &= similarities >= self._threshold
            has_match = is_match.any(axis=0)
            right = right[has_match]
            is_match = is_match[:, has_match]
            for previous_block in previous_blocks if len(right) else ():
                is_match &= ~previous_block.within_budget(points[left], points[right])
            link_counts[left] += is_match @ copy_counts[right]
            link_counts[right] += copy_counts[left] @ is_match
            rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
            roots = union_roots(roots, left[rows], right[columns])
        has_links = link_counts > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "links": link_counts[has_links],
            }
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 8192,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's id, ``n_links`` to other rows, ``component_id`` (the minimum id in its
    connected component), and ``kept`` (true for the row with that id). ``cell_rows`` controls the
    grid and tile sizes; neither it nor ``seed`` affects the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Duplicate rows count as separate copies. A row with a null
    id can be linked, but never supplies the component id and is not kept. Other columns are
    ignored; empty input gives empty output.
    """
    limit_arrow_batch_size(embeddings_df.sparkSession)
    vectors_df = embeddings_df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    valid_df = vectors_df.filter(is_valid_vector("vector"))
    grouped_df = valid_df.groupBy("vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        grouped_df.withColumn("node", F.monotonically_increasing_id())
    )

    join = _SimilarityJoin(distinct_df, threshold, cell_rows, seed)
    assign_cells_udf = F.arrow_udf(
        join.place,
        "array<struct<cell: struct<length: long, block: long, number: long>, is_stored: boolean>>",
    )
    cells_df = distinct_df.select(
        "node", "copies", "vector", F.inline_outer(assign_cells_udf("vector"))
    )
    cells_df = cells_df.withColumns(
        {"is_probe": F.lit(True), "at_home": F.col("is_stored")}
    )
    tiles = assign_tiles(cells_df, "node", 4 * cell_rows, 2 * cell_rows).groupBy(
        "cell", *TILE_COLUMNS
    )
    tile_links_df = tiles.applyInArrow(
        lambda tile: join.link(tile), "node long, root long, links long"
    )
    links_df = materialize(tile_links_df)

    link_counts_df = distinct_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    members_df = valid_df.join(materialize(link_counts_df), "vector").select(
        "id", "node", n_links.alias("n")
    )
    components_df = with_component_aggregates(
        members_df, "node", links_df.select("node", "root"), F.min("id")
    )
    invalid_df = vectors_df.filter(~is_valid_vector("vector")).select(
        "id", F.lit(0), "id"
    )
    result_df = (
        components_df.drop("node")
        .union(invalid_df)
        .toDF(id_column, "n_links", "component_id")
    )
    is_representative = F.coalesce(
        F.col(id_column) == F.col("component_id"), F.lit(False)
    )
    return result_df.withColumn("kept", is_representative)
