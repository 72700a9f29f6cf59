"""Ranking, running totals and pagination.

A window function processes each group in a single task. When a group may be a large fraction of the
table, these operators first split the rows into range partitions of similar size. The window then
runs per partition, and one summary row per partition propagates counts and values across partition
boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacegrid.operators.relational import null_safe_join
from pacegrid.storage import materialize

RANGE_PARTITION_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def assign_range_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows on ``order_by`` and add the partition id as ``RANGE_PARTITION_COLUMN``.

    Boundaries are sampled and vary between runs, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )


def _preceding_partitions_window(group_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(RANGE_PARTITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(group_by: Sequence[str], order_by: SortOrder) -> WindowSpec:
    window = Window.partitionBy(RANGE_PARTITION_COLUMN, *group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_running_total(
    df: DataFrame,
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add a running sum and group ``_total`` to ``df``, whose rows must match ``partitioned_df``."""
    offsets_df = (
        partitioned_df.groupBy(RANGE_PARTITION_COLUMN, *group_by)
        .agg(F.sum(weight).alias("_own"))
        .select(
            RANGE_PARTITION_COLUMN,
            *group_by,
            F.coalesce(
                F.sum("_own").over(_preceding_partitions_window(group_by)), F.lit(0)
            ).alias("_carried"),
            F.sum("_own").over(Window.partitionBy(*group_by)).alias("_total"),
        )
    )
    local_totals_df = df.withColumn(
        output_column, F.sum(weight).over(_cumulative_window(group_by, order_by))
    )
    joined_df = null_safe_join(
        local_totals_df, offsets_df, [RANGE_PARTITION_COLUMN, *group_by]
    )
    return joined_df.withColumn(
        output_column, F.col(output_column) + F.col("_carried")
    ).drop("_carried")


def number_rows(
    df: DataFrame, order_by: SortOrder, **ranks: Sequence[str]
) -> DataFrame:
    """Assign 1-based row numbers by ``order_by``, which must have no ties.

    Each keyword argument maps an output column name to its grouping columns.
    """
    ranked_df = partitioned_df = materialize(assign_range_partitions(df, order_by))
    for output_column, group_by in ranks.items():
        ranked_df = _with_running_total(
            ranked_df, partitioned_df, group_by, order_by, F.lit(1), output_column
        ).drop("_total")
    return ranked_df.drop(RANGE_PARTITION_COLUMN)


def compute_value_positions(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the row positions of each distinct value within its group, in ascending order.

    A value occupies ``copies`` of ``group_size`` positions, ending at the 1-based ``last_position``.
    """
    counts_df = df.groupBy(*group_by, value_column).agg(F.count("*").alias("copies"))
    partitioned_df = materialize(
        assign_range_partitions(counts_df, [*group_by, value_column])
    )
    positions_df = _with_running_total(
        partitioned_df,
        partitioned_df,
        group_by,
        [value_column],
        F.col("copies"),
        "last_position",
    )
    return positions_df.withColumnRenamed("_total", "group_size").drop(
        RANGE_PARTITION_COLUMN
    )


def with_version_history(
    df: DataFrame, key_columns: Sequence[str], order_by: str, value_column: str
) -> DataFrame:
    """Add version history, treating each key's rows as versions of the non-null ``value_column``.

    Adds a 1-based ``version_no`` and the key's ``first`` and ``previous`` values.
    """
    partitioned_df = materialize(assign_range_partitions(df, [*key_columns, order_by]))
    # Only the last key in a range partition can continue into the next partition.
    boundary_keys_df = (
        partitioned_df.groupBy(RANGE_PARTITION_COLUMN)
        .agg(F.max(F.struct(*key_columns)).alias("_key"))
        .select("_key.*")
    )
    preceding_window = _preceding_partitions_window(key_columns)
    preceding_stats_df = (
        null_safe_join(
            partitioned_df, F.broadcast(boundary_keys_df), key_columns, "left_semi"
        )
        .groupBy(RANGE_PARTITION_COLUMN, *key_columns)
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(value_column, order_by).alias("_first"),
            F.max_by(value_column, order_by).alias("_last"),
        )
        .select(
            RANGE_PARTITION_COLUMN,
            *key_columns,
            F.sum("_rows").over(preceding_window).alias("_rows"),
            F.first("_first").over(preceding_window).alias("_first"),
            F.last("_last").over(preceding_window).alias("_last"),
        )
    )
    local_window = Window.partitionBy(RANGE_PARTITION_COLUMN, *key_columns).orderBy(
        order_by
    )
    # Both broadcasts are bounded: one boundary key and at most two stats rows per partition.
    return null_safe_join(
        partitioned_df,
        F.broadcast(preceding_stats_df),
        [RANGE_PARTITION_COLUMN, *key_columns],
        "left",
    ).select(
        *df.columns,
        (F.row_number().over(local_window) + F.coalesce("_rows", F.lit(0))).alias(
            "version_no"
        ),
        F.coalesce(
            "_first",
            F.first(value_column).over(_cumulative_window(key_columns, [order_by])),
        ).alias("first"),
        F.coalesce(F.lag(value_column).over(local_window), "_last").alias("previous"),
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in column ``rank``.

    Spark limits each partition to ``k`` rows per group before the shuffle if ``k`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger values use range partitioning instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)
    ranked_df = number_rows(df, [*group_by, *order_by], **{rank: group_by}).filter(
        F.col(rank) <= k
    )
    return ranked_df.withColumn(rank, F.col(rank).cast("int"))


def paginate(
    df: DataFrame, order_by: SortOrder, size: int, offset: int, rank: str
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with the global row number in column ``rank``.

    Each partition contributes only its first ``offset + size`` rows, which avoids a full sort.
    """
    page_df = df.orderBy(*order_by).offset(offset).limit(size)
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return page_df.withColumn(rank, position)
