"""Shared storage for intermediate results, and file system helpers for jobs.

Everything is stored under `spark.checkpoint.dir`, which all executors can access, so that
intermediate results survive the loss of a node.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This codec compresses stored documents much better than Spark's default.
PARQUET_CODEC = "zstd"

_temp_tables: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="chartfold-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_root(spark)}/chartfold/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and truncate their lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint() if _temp_tables.get() is None else as_table(rows)


def as_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but backed by a Parquet table, for the state of iterative algorithms.

    A checkpoint inherits its plan's size estimate, which each self-join squares. After twenty
    iterations, the planner spends minutes multiplying them. A table reports its actual size.
    """
    path = new_folder_path(rows.sparkSession, "pass")
    if (temp_paths := _temp_tables.get()) is not None:
        temp_paths.append(path)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def leaving_no_trace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that this thread saved within the context."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_with_total(
    rows: DataFrame,
    value_col: Column | None = None,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and sum `value_col` (by default, count the rows) in a single pass."""
    observation = Observation()
    sum_expr = F.sum(lit(1) if value_col is None else value_col.cast("long"))
    checkpointed_df = save(rows.observe(observation, sum_expr.alias("total")))
    return checkpointed_df, observation.get.get("total") or 0


def repartition_across_cores(checkpointed_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition checkpointed rows by `keys` across all cores, before a step that fans them out.

    Spark sizes partitions by bytes, which is a poor estimate of the downstream work.
    """
    parallelism = checkpointed_df.sparkSession.sparkContext.defaultParallelism
    return checkpointed_df.repartition(
        max(parallelism, checkpointed_df.rdd.getNumPartitions()), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so that none waits for another's stragglers."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Folder:
    """A folder on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(self._path_of(path)).toString()

    def _child(self, relative_path: str):
        return self._path_of(f"{self.uri}/{relative_path}")

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the relative path."""
        return self._files.exists(self._child(relative_path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :] for status in statuses
        )

    def make(self, relative_path: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._files.mkdirs(self._child(relative_path))

    def write(self, relative_path: str, content: bytes) -> None:
        """Write a small file."""
        with closing(self._files.create(self._child(relative_path))) as file:
            file.write(content)

    def touch(self, relative_path: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._child(relative_path)).close()

    def move(self, source: str, destination: str) -> None:
        """Rename an entry within the folder."""
        if not self._files.rename(self._child(source), self._child(destination)):
            raise OSError(f"Could not move {source} to {destination} in {self.uri}.")
