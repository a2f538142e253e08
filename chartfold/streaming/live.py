"""A stored table together with the streaming queries that write to it."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from chartfold.sinks.batches import DELETED_COLUMN, KeyedTable

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark runs one listing task for each new file in a batch.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """Configured stream writers, and a function to `read` the table that they maintain.

    Each query has a checkpoint and an idempotent sink, so it can be stopped and restarted at
    any time.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def with_quarantine(self, rejected_df: DataFrame, folder: str) -> "LiveTable":
        """Return a copy with an extra writer that appends rejected rows to the quarantine table."""
        return replace(
            self,
            writers=[
                *self.writers,
                create_append_writer(rejected_df, folder, "quarantine"),
            ],
        )

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with a trigger such as `processingTime="1 minute"`."""
        with _temporary_defaults(self.spark, _ROCKSDB_STATE_CONFIG):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Start the queries, process all available data, and stop."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with _temporary_defaults(
            self.spark, {_LISTING_PARALLELISM_SETTING: parallelism}
        ):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that, unlike Spark's default, does not skip files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def _create_stream_writer(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoints/{name}")


def create_append_writer(df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Create a writer that appends each row exactly once to the Parquet table `name`."""
    return (
        _create_stream_writer(df, folder, name)
        .format("parquet")
        .option("path", f"{folder}/{name}")
    )


def create_foreach_batch_writer(
    df: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls `process_batch(batch_id, batch_df)`, which must be idempotent."""
    return _create_stream_writer(df, folder, name).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    )


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> LiveTable:
    """Upsert a streaming aggregate into the keyed table `name`."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(
        spark,
        f"{folder}/{name}",
        aggregated_df.drop(DELETED_COLUMN).schema.toDDL(),
        keys,
    )
    writer = create_foreach_batch_writer(
        aggregated_df, folder, name, table.merge
    ).outputMode("update")
    return LiveTable(spark, [writer], table.read)
