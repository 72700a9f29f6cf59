"""A day-partitioned, merge-on-read Parquet table whose update cost scales with the batch size.

Each micro-batch is appended to a journal, which readers merge into the requested days. A partition
is rewritten only once enough new rows accumulate, and sparse days never get their own partition.

The journal is compacted like a binary counter: batch n compacts the segments written after batch
``n & (n - 1)``. This leaves at most log n segments and rewrites each row at most log n times.

Files are immutable. Batch n writes to ``day=<day>/batch=<n>``, using a null day for its journal
segment, and is committed once its marker exists. Replays of a committed batch are ignored.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pacegrid.functions.days import Days, is_date_in_days
from pacegrid.operators.relational import create_empty_df, null_safe_join
from pacegrid.sources.day_table import day_partition_name, folder_day
from pacegrid.storage import (
    join_path,
    try_create_marker,
    glob_paths,
    install,
    list_names,
    replace_partitions,
    retire_result,
    staging,
)

# A day is rewritten once its new rows reach both this count and this fraction of its stored rows.
MIN_NEW_ROWS, MIN_NEW_SHARE = 20, 0.25

# Maximum number of day partitions rewritten per batch. Rows for other days stay in the journal.
DAYS_PER_BATCH = 64

# Data files store a row's day under a different name to distinguish it from the partition column.
_RECORD_DAY_FIELD = StructField("own_day", DateType())

PartitionKey = tuple[date | None, int]


@dataclass(frozen=True)
class JournaledTable:
    """A merge-on-read table at ``path``, partitioned by the date column ``day``.

    ``merge`` reduces rows with the same ``key``, which includes the day, to a single row. It must
    be associative. Without it, the table is append-only.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def next_batch(self) -> int:
        """Return the ID of the first micro-batch that has not been applied."""
        return max(self._last_number(), 0)

    def start(self, df: DataFrame) -> None:
        """Initialize the table with rows that need no merging. No-op if already initialized."""
        if self._last_number() < 0:
            eligible_days_df = (
                df.groupBy("day").count().filter(F.col("count") >= MIN_NEW_ROWS)
            )
            output_df = df.join(
                eligible_days_df.select("day", F.col("day").alias("filed")),
                "day",
                "left",
            )
            self._commit(0, output_df.hint("rebalance", "filed"), [])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. ``batch_df`` is evaluated multiple times."""
        if batch_id < self.next_batch():
            return
        number = batch_id + 1
        day_partitions, segments = self._folders()
        segments_to_compact = [
            segment for segment in segments if segment[1] > number & (number - 1)
        ]
        pending_df = self._scan(segments_to_compact).unionByName(
            batch_df.select(self.schema.names)
        )
        due_days = self._due_days(pending_df, day_partitions)
        partitions_to_rewrite = [
            day_partitions[day] for day in due_days if day in day_partitions
        ]
        unchanged_df, merged_df = (
            df.withColumn(
                "filed", F.when(is_date_in_days(F.col("day"), due_days), F.col("day"))
            )
            for df in self._overlay(partitions_to_rewrite, pending_df)
        )
        output_df = unchanged_df.union(merged_df.hint("rebalance", "filed"))
        self._commit(number, output_df, segments_to_compact + partitions_to_rewrite)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current rows for ``days``, or for all days. Other day partitions are pruned."""
        day_partitions, segments = self._folders()
        selected = {
            day: partition
            for day, partition in day_partitions.items()
            if days is None or day in days
        }
        if not segments:
            return self._scan(selected.values())
        journal_df = self._scan(segments)
        if days is not None:
            journal_df = journal_df.filter(is_date_in_days(F.col("day"), days))
        updated_days = (
            journal_df.agg(_collect_matching_days(selected)).first()[0]
            if selected and self.merge
            else []
        )
        unchanged_df, merged_df = self._overlay(
            [selected.pop(day) for day in updated_days], journal_df
        )
        return self._scan(selected.values()).union(unchanged_df).union(merged_df)

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], range_col: str
    ) -> DataFrame:
        """Return the current rows that match ``df`` on ``join_keys``, which must include the day.

        The scan is limited to the days in ``df`` and to its min/max range of ``range_col``.
        """
        day_partitions, segments = self._folders()
        if not day_partitions and not segments:
            return self._scan([])
        days, min_value, max_value = df.agg(
            _collect_matching_days(day_partitions), F.min(range_col), F.max(range_col)
        ).first()
        candidates_df = self._scan([*segments, *map(day_partitions.get, days)])
        in_range_df = candidates_df.filter(
            F.col(range_col).between(min_value, max_value)
        )
        matched_df = null_safe_join(
            in_range_df, _distinct_keys(df, join_keys), join_keys, "semi"
        )
        return self.merge(matched_df) if self.merge else matched_df

    def _overlay(
        self, partitions: list[PartitionKey], updates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge ``updates_df`` with ``partitions`` and return (unchanged rows, merged rows)."""
        existing_df = self._scan(partitions)
        if not self.merge:
            return existing_df, updates_df
        if partitions:
            keys_df = _distinct_keys(updates_df, self.key)
            updates_df = null_safe_join(
                existing_df, keys_df, self.key, "semi"
            ).unionByName(updates_df)
            existing_df = null_safe_join(existing_df, keys_df, self.key, "anti")
        return existing_df, self.merge(updates_df).select(self.schema.names)

    def _due_days(
        self, pending_df: DataFrame, day_partitions: dict[date, PartitionKey]
    ) -> list[date]:
        counts_df = (
            pending_df.groupBy("day")
            .count()
            .dropna()
            .filter(F.col("count") >= MIN_NEW_ROWS)
        )
        new_counts = dict(
            counts_df.orderBy(F.desc("count"), "day").limit(DAYS_PER_BATCH).collect()
        )
        partitions = [
            day_partitions[day] for day in new_counts if day in day_partitions
        ]
        existing_counts = (
            dict(self._scan(partitions).groupBy("day").count().collect())
            if partitions
            else {}
        )
        return [
            day
            for day, count in new_counts.items()
            if count >= existing_counts.get(day, 0) * MIN_NEW_SHARE
        ]

    def _location(self, folder: PartitionKey) -> str:
        return join_path(self.path, day_partition_name(folder[0]), f"batch={folder[1]}")

    def _marker(self, number: int) -> str:
        return join_path(self.path, "_applied", str(number))

    def _last_number(self) -> int:
        marker_names = list_names(self.spark, join_path(self.path, "_applied"))
        return max((int(name) for name in marker_names if name.isdigit()), default=-1)

    def _written(self, number: int | str = "*") -> list[PartitionKey]:
        path_parts = (
            path.split("/")
            for path in glob_paths(self.spark, self.path, f"day=*/batch={number}")
        )
        return [
            (folder_day(day), int(batch.removeprefix("batch=")))
            for day, batch in path_parts
        ]

    def _folders(self) -> tuple[dict[date, PartitionKey], list[PartitionKey]]:
        """Return the latest committed partition for each day and the active journal segments."""
        last_commit = self._last_number()
        committed = sorted(
            (p for p in self._written() if p[1] <= last_commit), key=lambda p: p[1]
        )
        active_batches = {
            last_commit >> bits << bits for bits in range(last_commit.bit_length() + 1)
        }
        day_partitions = {day: (day, number) for day, number in committed if day}
        return day_partitions, [
            (day, number)
            for day, number in committed
            if not day and number in active_batches
        ]

    def _scan(self, partitions: Collection[PartitionKey]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        file_fields = [
            _RECORD_DAY_FIELD if field.name == "day" else field for field in self.schema
        ]
        reader = self.spark.read.schema(StructType(file_fields))
        return reader.parquet(*map(self._location, partitions)).withColumnRenamed(
            _RECORD_DAY_FIELD.name, "day"
        )

    def _commit(
        self, number: int, df: DataFrame, superseded: list[PartitionKey]
    ) -> None:
        """Write ``df`` partitioned by ``filed``, commit the batch and clean up superseded files."""
        for uncommitted in self._written(number):
            retire_result(self.spark, self._location(uncommitted))
        output_df = df.withColumnRenamed(
            "day", _RECORD_DAY_FIELD.name
        ).withColumnRenamed("filed", "day")
        replace_partitions(output_df, self.path, "day", f"batch={number}")
        previous_commit = self._last_number()
        with staging(self.spark, self._marker(number)) as staged_marker:
            try_create_marker(self.spark, staged_marker)
            install(self.spark, staged_marker, self._marker(number))
        for partition in superseded:
            retire_result(self.spark, self._location(partition))
        if previous_commit >= 0:
            retire_result(self.spark, self._marker(previous_commit))


def _distinct_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.select(*key_cols).distinct()


def _collect_matching_days(days: Days) -> Column:
    """Aggregate the distinct ``day`` values, restricted to ``days`` to keep the result bounded."""
    return F.collect_set(F.when(is_date_in_days(F.col("day"), days), F.col("day")))
