"""Read a log table as a stream and run a handler on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacegrid.parallel import repartition_small_scan
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.sources.tables import Tables
from pacegrid.storage import (
    join_path,
    is_complete,
    is_file,
    overwrite_table,
    total_size,
)

BatchHandler = Callable[[DataFrame, int], None]

_CENTURY_DAYS = 36_500


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and batch size settings. By default, a stream processes all available input and stops.

    A micro-batch contains whole files: at least one, and up to ``max_bytes`` in total. Remaining
    files go to later batches. ``batches`` lowers that limit to split a stored log into that many
    batches, if it has enough files. ``stop_after`` stops the run after that many batches, even if
    input remains.

    ``every`` sets a processing-time trigger interval, such as ``"5 minutes"``. The stream then runs
    until the ``keep_on`` callback, which receives the running query, returns. A checkpoint can be
    resumed with different settings.
    """

    batches: int = 1
    stop_after: int | None = None
    every: str | None = None
    max_bytes: int = 2**30
    keep_on: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination


def open_stream(
    tables: Tables, table_name: str, progress_folder: str, config: StreamConfig
) -> DataFrame:
    """Read ``table_name`` as a stream from the beginning, or return it as is if already streaming.

    A log supplied as a batch DataFrame is copied to ``progress_folder`` on the first run.
    """
    spark = tables.spark
    log = tables[table_name]
    path = tables.path(table_name)
    if log.isStreaming:
        return log
    if path is None:
        path = join_path(progress_folder, "given_rows")
        if not is_complete(spark, path):
            overwrite_table(log, path)

    max_batch_bytes = config.max_bytes
    if config.batches > 1 and not config.every:
        max_batch_bytes = min(
            max_batch_bytes, total_size(spark, path) // config.batches + 1
        )
    if is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    # By default, Spark skips files more than a week older than the newest one it has read.
    reader = spark.readStream.options(
        maxFileAge=f"{_CENTURY_DAYS}d", maxBytesPerTrigger=max_batch_bytes
    )
    return repartition_small_scan(
        reader.schema(TABLE_SCHEMAS[table_name]).parquet(path), log.inputFiles()
    )


def _run_one_batch(writer: DataStreamWriter) -> None:
    """Run the first micro-batch, which triggers immediately, and stop before the second."""
    query = writer.trigger(processingTime=f"{_CENTURY_DAYS} days").start()
    try:
        while not query.awaitTermination(0.05) and query.lastProgress is None:
            pass
    finally:
        query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for any in-progress micro-batch to commit. Raises if the query fails."""

    def get_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    initial_timestamp = get_progress_timestamp()
    while not query.awaitTermination(0.05) and query.status["isTriggerActive"]:
        if get_progress_timestamp() != initial_timestamp:
            return


def run_batches(
    stream: DataFrame, progress_folder: str, config: StreamConfig, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch, checkpointing under ``progress_folder``.

    A batch is committed when ``handler`` returns. After a crash, the uncommitted batch is replayed
    with the same batch ID, so ``handler`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(handler)
    writer.option("checkpointLocation", join_path(progress_folder, "checkpoint"))
    if config.stop_after is not None:
        for _ in range(config.stop_after):
            _run_one_batch(writer)
        return
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        if config.every:
            config.keep_on(query)
            _await_current_batch(query)
        else:
            query.awaitTermination()
    finally:
        query.stop()
