"""Deterministic, bounded-size sampling that is independent of partitioning and row order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacegrid.operators.relational import null_safe_join
from pacegrid.storage import materialize

_COPIES_PER_BLOCK = 65_536


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, with a zero-based index in the ``copy`` column."""
    last_index = F.col("count") - 1
    block_start = F.col("_block")
    block_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK))
    indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, last_index)
    )
    exploded = df.withColumn("_block", F.explode(block_starts)).withColumn(
        "copy", F.explode(indices)
    )
    return exploded.drop("count", "_block")


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by content hash.

    A prefilter limits the shuffle to about ``2 * size`` rows, regardless of the number of tasks.
    """
    row_hash = F.xxhash64(*df.columns)
    below_threshold = row_hash / 2.0**64 + 0.5 <= 2 * size / max(df.count(), 1)
    return df.filter(below_threshold).distinct().orderBy(row_hash).limit(size)


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping smaller groups in full.

    ``id_cols`` must uniquely identify rows within a group. The rows with the smallest seeded hash
    of those columns are selected, so the sample is stable across task retries. Adds ``group_size``.

    Only rows with a hash below a threshold are shuffled. The threshold oversamples enough that the
    probability of getting fewer than ``size`` rows is below 1e-21 (Meng, "Scalable simple random
    sampling and stratified sampling", 2013).
    """
    group_sizes = materialize(
        df.groupBy(*group_cols).agg(F.count("*").alias("group_size"))
    )
    oversample_size = size + 50 + math.sqrt(2500 + 100 * size)
    row_hash = F.xxhash64(F.lit(seed), *group_cols, *id_cols)
    window = Window.partitionBy(*group_cols).orderBy(row_hash, *id_cols)
    return (
        null_safe_join(df, group_sizes, group_cols)
        .filter(row_hash / 2.0**64 + 0.5 <= oversample_size / F.col("group_size"))
        .withColumn("_drawn", F.row_number().over(window))
        .filter(F.col("_drawn") <= size)
        .drop("_drawn")
    )
