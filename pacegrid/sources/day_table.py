"""Day-partitioned Parquet tables with partition-level reads and overwrites."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacegrid.functions.days import Days
from pacegrid.operators.relational import create_empty_df
from pacegrid.storage import (
    join_path,
    list_names,
    replace_folder,
    replace_partitions,
    retire_result,
)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition_name(day: date | None) -> str:
    """Return the partition directory name for a day."""
    return f"day={day or _NULL_PARTITION}"


def folder_day(name: str) -> date | None:
    """Parse the day from a partition directory name."""
    value = name.removeprefix("day=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def collect_distinct_days(
    df: DataFrame, day_col: Column | str = "day"
) -> set[date | None]:
    """Collect distinct days to the driver. Do not use on unbounded, sender-controlled dates."""
    return {value for (value,) in df.select(day_col).distinct().collect()}


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table at ``path`` that is partitioned by its date column ``day``."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def _folder(self, day: date | None) -> str:
        return join_path(self.path, day_partition_name(day))

    def days(self) -> set[date | None]:
        """Return the days that have a partition."""
        names = list_names(self.spark, self.path)
        return {folder_day(name) for name in names if name.startswith("day=")}

    def latest_day(self) -> date | None:
        """Return the latest day that has rows."""
        return max(self.days() - {None}, default=None)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read ``days``, or the whole table. Files in other partitions are not listed."""
        empty_df = create_empty_df(self.spark, self.schema)
        selected_days = self.days() if days is None else self.days() & set(days)
        if not selected_days:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, selected_days)).select(
            *empty_df.columns
        )

    def write(self, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the partitions for ``days``, or the whole table, with ``df``.

        Listed days with no rows in ``df`` are cleared. A failed job leaves the table unchanged.
        """
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rebalanced_df = df.hint("rebalance", "day")
        if days is None:
            replace_folder(
                self.spark, self.path, rebalanced_df.write.partitionBy("day").parquet
            )
            return
        written_days = map(
            folder_day, replace_partitions(rebalanced_df, self.path, "day")
        )
        for day in self.days() & set(days) - set(written_days):
            retire_result(self.spark, self._folder(day))
