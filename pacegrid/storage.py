"""Utilities for the cluster's shared file system."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

Location = str | os.PathLike

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Storage path of each DataFrame returned by ``materialize``.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Paths created by ``materialize`` within the innermost ``releasing_steps`` block.
_scoped_materialized_paths: ContextVar[list[str]] = ContextVar("steps_in_scope")

# Results written by this run, which are therefore safe to delete once superseded.
_owned_result_paths: set[str] = set()


def join_path(folder: Location, *parts: str) -> str:
    """Append path segments to ``folder``, which may be a path or URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: Location):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: Location) -> bool:
    """Return whether ``location`` is a file."""
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).isFile()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _resolve(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def total_size(spark: SparkSession, location: Location) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def parquet_columns(df: DataFrame) -> list[str]:
    """Read column names from the first input file's Parquet footer, without running a Spark job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return df.columns
    _, path = _resolve(spark, unquote(files[0]))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path)
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def is_same_path(spark: SparkSession, first: Location, second: Location) -> bool:
    """Return whether two paths or URIs refer to the same file or folder."""
    (fs_a, path_a), (fs_b, path_b) = _resolve(spark, first), _resolve(spark, second)
    return fs_a.makeQualified(path_a).equals(fs_b.makeQualified(path_b))


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def glob_paths(spark: SparkSession, folder: Location, pattern: str) -> list[str]:
    """Return the paths matching a glob ``pattern``, relative to ``folder``."""
    escaped_folder = "".join(
        f"\\{c}" if c in "*?[]{}" else c for c in os.fspath(folder)
    )
    file_system, path = _resolve(spark, join_path(escaped_folder, pattern))
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )
    return ["/".join(name.split("/")[-pattern.count("/") - 1 :]) for name in matches]


def try_create_marker(spark: SparkSession, marker_path: Location) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    file_system, path = _resolve(spark, marker_path)
    return file_system.createNewFile(path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pacegrid-")
        file_system, temp_path = _resolve(spark, folder)
        file_system.deleteOnExit(temp_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: Location | None) -> str:
    """Return ``output``, defaulting to a unique path under the checkpoint directory."""
    if output is not None:
        return os.fspath(output)
    return join_path(get_checkpoint_dir(spark), f"pacegrid-run-{uuid.uuid4().hex}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a ``target`` that does not exist yet."""
    (file_system, src_path), (_, dst_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if not (
        file_system.mkdirs(dst_path.getParent())
        and file_system.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def _delete_owned_path(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def _sibling_path(result: str, *parts: str) -> str:
    return "/".join([*result.rstrip("/").split("/")[:-1], *parts])


@contextmanager
def staging(spark: SparkSession, result: str) -> Iterator[str]:
    """Yield a unique, hidden staging path next to ``result`` and clean it up on exit."""
    staged = _sibling_path(result, f"_staged-{uuid.uuid4().hex}")
    try:
        yield staged
    finally:
        _delete_owned_path(spark, staged)


@contextmanager
def _backup_with_rollback(spark: SparkSession, result: str) -> Iterator[None]:
    """Move any existing result to a backup path, and restore it if the block raises."""
    if not exists(spark, result):
        yield
        return
    is_owned = result in _owned_result_paths
    backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    name = result.rstrip("/").rpartition("/")[2]
    backup_path = (
        _sibling_path(result, f"_old-{backup_id}")
        if is_owned
        else _sibling_path(result, "_replaced", backup_id, name)
    )
    move(spark, result, backup_path)
    try:
        yield
    except Exception:
        move(spark, backup_path, result)
        raise
    if is_owned:
        _delete_owned_path(spark, backup_path)


def install(spark: SparkSession, staged: str, result: str) -> None:
    """Commit a staged file or folder by moving it to ``result``.

    An existing result is deleted if this run wrote it. Otherwise it is backed up to a sibling
    ``_replaced`` folder, which Spark readers ignore.
    """
    with _backup_with_rollback(spark, result):
        move(spark, staged, result)
    _owned_result_paths.add(result)


def retire_result(spark: SparkSession, result: str) -> None:
    """Delete or back up a superseded result, following the same rules as ``install``."""
    with _backup_with_rollback(spark, result):
        _owned_result_paths.discard(result)


def replace_folder(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging path, then ``install`` it. A failed write changes nothing."""
    with staging(spark, folder) as staged:
        write_fn(staged)
        try_create_marker(spark, join_path(staged, "_SUCCESS"))
        install(spark, staged, folder)


def replace_partitions(
    df: DataFrame, path: str, column: str, *subdirs: str
) -> list[str]:
    """Stage ``df`` partitioned by ``column``, ``install`` each partition, and return their names.

    If ``subdirs`` is given, only that subfolder of each partition folder is replaced.
    """
    spark = df.sparkSession
    with staging(spark, path) as staged:
        df.write.parquet(staged, partitionBy=column)
        partitions = [
            name for name in list_names(spark, staged) if name.startswith(f"{column}=")
        ]
        for name in partitions:
            install(spark, join_path(staged, name), join_path(path, name, *subdirs))
    return partitions


def is_complete(spark: SparkSession, path: Location) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker written by ``replace_folder``."""
    return exists(spark, join_path(path, "_SUCCESS"))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the checkpoint directory and read it back.

    The table survives executor loss and is deleted by ``release`` or when the application exits.
    Spark knows its actual size, so downstream joins broadcast it only if it is small, and
    otherwise split skewed partitions.
    """
    path = join_path(
        get_checkpoint_dir(df.sparkSession), f"pacegrid-step-{uuid.uuid4().hex}"
    )
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    file_system, hadoop_path = _resolve(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_materialized_paths.get([]).append(path)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the tables backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _delete_owned_path(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread materialized within the block.

    Long-running applications should wrap each job in this block and save its result before exiting.
    """
    token = _scoped_materialized_paths.set([])
    try:
        yield
    finally:
        for path in _scoped_materialized_paths.get():
            _delete_owned_path(spark, path)
        _scoped_materialized_paths.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint. Cheaper than ``materialize`` for repeated scans."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
