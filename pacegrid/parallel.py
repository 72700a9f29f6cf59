"""Concurrency and repartitioning helpers that improve cluster utilization."""

from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pacegrid.storage import file_size

_MAX_FILES_TO_REPARTITION = 16

# A Parquet file below this size usually has a single row group, which only one task can read.
_SPLIT_BYTES = 128 * 2**20


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[Future]:
    """Run a Spark action in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
    future.result()


def repartition_small_scan(
    df: DataFrame, files: Sequence[str] | None = None
) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Larger inputs are returned unchanged. Pass ``files`` for streams, which cannot list their input.
    """
    spark, files = df.sparkSession, df.inputFiles() if files is None else files
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = 0 < len(files) < min(parallelism / 2, _MAX_FILES_TO_REPARTITION)
    if has_few_files and all(file_size(spark, file) < _SPLIT_BYTES for file in files):
        return df.repartition(parallelism)
    return df
