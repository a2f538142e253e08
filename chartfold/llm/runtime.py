"""Cluster runtime helpers for memory-bounded Python tasks and shared storage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chartfold.workspace import Folder, new_folder_path

Batches = Iterator[pa.RecordBatch]

# Keep batches small: intermediate arrays are tens of times larger than the input text.
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        folder = Folder(spark, new_folder_path(spark, "code"))
        folder.write("chartfold-workers.zip", _zip_library())
        spark.sparkContext.addPyFile(f"{folder.uri}/chartfold-workers.zip")
        _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, with this package available on workers."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused and would otherwise retain peak memory while idle or on lighter tasks.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply `func` to each Arrow batch, with this package available on workers."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in shared storage and read it back, so it survives executor loss.

    Shuffle cleanup is enabled during the write, since the shuffle files are not needed afterwards.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def is_mounted(uri: str) -> bool:
    """Return whether a fully qualified URI refers to a locally mounted file system."""
    return uri.startswith("file:")


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use in a task."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
