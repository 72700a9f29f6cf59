"""Shared helpers for embedding operators: vector validation, sampling and bounded-size tiling."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.operators.sampling import sample_by_hash
from pacegrid.storage import materialize

TILE_COLUMNS = ("probe_part", "stored_part")


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of the same dimension to the rows of a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents its
    squared norm from overflowing or underflowing.
    """
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, yielding each group's row indices and matrix."""
    dimensions = np.asarray(pc.list_value_length(vectors))
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, as_matrix(vectors.take(indices))


def sample_by_dimension(
    vectors_df: DataFrame, sample_size: int
) -> dict[int, np.ndarray]:
    """Hash-sample up to ``sample_size`` values of ``vector``, as normalized rows per dimension."""
    sample = sample_by_hash(vectors_df.select("vector"), sample_size).toArrow()
    return {
        matrix.shape[1]: normalize_rows(matrix)
        for _, matrix in group_by_dimension(sample["vector"])
    }


def random_rotation(num_rows: int, num_columns: int, seed: int) -> np.ndarray:
    """Generate a random matrix with orthonormal rows. Requires ``num_columns >= num_rows``."""
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_columns, num_rows))
    ).Q.T


def assign_tiles(
    df: DataFrame, salt_column: str, max_probes: int, max_stored: int
) -> DataFrame:
    """Partition the comparisons in each ``cell`` into tiles, adding ``TILE_COLUMNS`` as the key.

    The ``is_probe`` and ``is_stored`` flags mark which sides of the comparison a row is on. Each
    side of a cell is hashed on ``salt_column`` into buckets of roughly the given size, so every
    probe/stored pair in the cell appears in exactly one tile. The output flags apply per tile.
    """

    def count_buckets(flag_column: str, bucket_size: int) -> Column:
        return F.ceil(F.count_if(flag_column) / bucket_size).cast("int")

    def assign_bucket(flag_column: str, count_column: str) -> Column:
        return F.when(
            F.col(flag_column),
            F.pmod(F.xxhash64(salt_column), F.col(count_column)).cast("int"),
        )

    def build_tile_key(probe_part: Column, stored_part: Column) -> Column:
        return F.struct(
            probe_part.alias("probe_part"), stored_part.alias("stored_part")
        )

    def list_buckets(flag_column: str, count_column: str) -> Column:
        return F.when(
            F.col(flag_column), F.sequence(F.lit(0), F.col(count_column) - 1)
        ).otherwise(F.array())

    cells_df = df.groupBy("cell").agg(
        count_buckets("is_probe", max_probes).alias("probe_parts"),
        count_buckets("is_stored", max_stored).alias("stored_parts"),
    )
    active_cells_df = materialize(
        cells_df.filter((F.col("probe_parts") > 0) & (F.col("stored_parts") > 0))
    )
    probe_bucket = assign_bucket("is_probe", "probe_parts")
    stored_bucket = assign_bucket("is_stored", "stored_parts")
    tiles = F.array_union(
        F.transform(
            list_buckets("is_probe", "stored_parts"),
            lambda bucket: build_tile_key(probe_bucket, bucket),
        ),
        F.transform(
            list_buckets("is_stored", "probe_parts"),
            lambda bucket: build_tile_key(bucket, stored_bucket),
        ),
    )
    tile_flags = {
        "is_probe": probe_bucket.eqNullSafe(F.col("probe_part")),
        "is_stored": stored_bucket.eqNullSafe(F.col("stored_part")),
    }
    tiled_df = df.join(active_cells_df, "cell").select("*", F.inline(tiles))
    return tiled_df.withColumns(tile_flags).select(*df.columns, *TILE_COLUMNS)
