"""Incrementally updated Parquet tables whose update cost scales with the batch size.

Each batch is written to a folder named after its ID and becomes visible only once committed with a
success marker. Rewriting a batch overwrites it, so replaying the last batch after a restart neither
loses nor duplicates rows. Concurrent writers are not supported.

Within a batch, rows are hash-bucketed and sorted by key, so a key lookup reads only the relevant
buckets. A bucket that has accumulated many batches is compacted into a snapshot by the next batch
that writes to it. Its older folders may be archived once a later batch is committed.

Batches are shuffled by bucket before writing to limit the file count. A table with at most
`files_per_task` buckets skips this shuffle, and each task writes its own file to each bucket.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from chartfold.functions.ranking import greatest
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import (
    BROADCAST_BYTES,
    BloomFilter,
    checkpoint_with_size,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from chartfold.workspace import PARQUET_CODEC, Folder, new_folder_path

# Tombstone flag: a change row with this column set to true deletes its key from a keyed table.
DELETED_COLUMN = "_deleted"

# Config key for a new table's bucket count. Defaults to the core count and is fixed at creation.
BUCKETS_SETTING = "spark.chartfold.buckets"


class BatchPartition(NamedTuple):
    """A partition identified by batch ID and bucket number."""

    batch: int
    bucket: int


def _parse_partition_values(path: str) -> list[int]:
    return [
        int(segment.partition("=")[2]) for segment in path.split("/") if "=" in segment
    ]


class BatchLog:
    """A folder of Parquet batches that share a schema, given as a DDL string."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_expr: Column,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = StructType.fromDDL(schema).fieldNames()
        self._stored_schema = f"{schema}, batch bigint, bucket int"
        self._keys = keys
        self._bucket = bucket_expr
        self._gather = rebalance

    def batch_ids(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in ascending order, optionally only those less than `before`."""
        ids = (
            _parse_partition_values(marker)[0]
            for marker in self._folder.find("batch=*/_SUCCESS")
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def parts(
        self, before: int | None, buckets: Collection[int] | None
    ) -> list[BatchPartition]:
        """List committed partitions oldest first, optionally filtered by `before` and `buckets`."""
        committed_ids = set(self.batch_ids(before))
        if not committed_ids or (buckets is not None and not buckets):
            return []
        bucket_glob = (
            "*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}"
        )
        partitions = (
            BatchPartition(*_parse_partition_values(path))
            for path in self._folder.find(f"batch=*/bucket={bucket_glob}")
        )
        return sorted(part for part in partitions if part.batch in committed_ids)

    def write(
        self, batch_id: int, rows: DataFrame, required_buckets: Iterable[int] = ()
    ) -> None:
        """Write a batch, overwriting any prior attempt. Create `required_buckets` even if empty."""
        rows = rows.select(*self._columns, self._bucket.alias("bucket"))
        if self._gather:
            rows = rows.hint("rebalance", "bucket")
        (
            rows.sortWithinPartitions("bucket", *self._keys)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .option("partitionOverwriteMode", "static")
            .option("compression", PARQUET_CODEC)
            .parquet(
                f"{self._folder.uri}/batch={batch_id}",
                "overwrite",
                partitionBy="bucket",
            )
        )
        for bucket in required_buckets:
            self._folder.make(f"batch={batch_id}/bucket={bucket}")
        self._folder.touch(f"batch={batch_id}/_SUCCESS")

    def read(self, partitions: Iterable[BatchPartition]) -> DataFrame:
        """Read the given partitions, with each row's batch ID in the `batch` column."""
        reader = self._spark.read.schema(self._stored_schema)
        paths = [
            f"{self._folder.uri}/batch={batch}/bucket={bucket}"
            for batch, bucket in partitions
        ]
        if paths:
            reader = reader.option("basePath", self._folder.uri)
        return reader.parquet(*paths).drop("bucket")


class _BucketedTable:
    """Base class for tables that store each bucket as a snapshot plus subsequent deltas."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        change_schema: str,
        keys: Sequence[str],
        snapshot_every: int,
        files_per_task: int,
    ):
        folder = Folder(spark, path)
        if not folder.find("_buckets=*"):
            cores = spark.sparkContext.defaultParallelism
            folder.touch(
                f"_buckets={int(spark.conf.get(BUCKETS_SETTING, None) or cores)}"
            )
        (num_buckets,) = _parse_partition_values(folder.find("_buckets=*")[0])
        self._keys = keys
        self._bucket = pmod(xxhash64(*keys), lit(num_buckets))
        bucketing_args = keys, self._bucket, num_buckets > files_per_task
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema, *bucketing_args)
        self._changes = BatchLog(
            spark, f"{path}/changes", change_schema, *bucketing_args
        )
        self._snapshot_every = snapshot_every

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID (less than `before`, if given), or None."""
        ids = self._snapshots.batch_ids(before) + self._changes.batch_ids(before)
        return max(ids, default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch `before`."""
        return self._rows(*self._layers(before, None))

    def matching(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose key is in `lookup_keys`, reading only the relevant buckets.

        `lookup_keys` is evaluated twice.
        """
        keys = lookup_keys.select(*self._keys)
        return lookup(self._in_buckets_of(keys, before), keys, self._keys, "left_semi")

    def covering(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of `matching`, using a Bloom filter to avoid shuffling the rows.

        False-positive keys are returned with all of their rows.
        """
        return BloomFilter(lookup_keys, self._keys).narrowed(
            self._in_buckets_of(lookup_keys, before)
        )

    def _in_buckets_of(self, lookup_keys: DataFrame, before: int | None) -> DataFrame:
        buckets = lookup_keys.agg(collect_set(self._bucket)).first()[0]
        return self._rows(*self._layers(before, buckets))

    def _rows(
        self, snapshots: list[BatchPartition], deltas: list[BatchPartition]
    ) -> DataFrame:
        raise NotImplementedError

    def _layers(
        self, before: int | None, buckets: Collection[int] | None
    ) -> tuple[list[BatchPartition], list[BatchPartition]]:
        """Return each bucket's latest snapshot, if any, and the deltas written after it."""
        latest_snapshots = {
            part.bucket: part for part in self._snapshots.parts(before, buckets)
        }
        changes = self._changes.parts(before, buckets)
        deltas = [
            part
            for part in changes
            if part > latest_snapshots.get(part.bucket, BatchPartition(-1, -1))
        ]
        return list(latest_snapshots.values()), deltas

    def _write(
        self, batch_id: int, rows: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> list[BatchPartition]:
        """Write a batch, compact any of its buckets that are due, and return its partitions."""
        self._changes.write(batch_id, rows)
        new_deltas = [
            part for part in self._changes.parts(None, None) if part.batch == batch_id
        ]
        _, existing_deltas = self._layers(
            batch_id, [part.bucket for part in new_deltas]
        )
        delta_counts = Counter(part.bucket for part in existing_deltas + new_deltas)
        buckets_to_compact = {
            bucket
            for bucket, count in delta_counts.items()
            if count >= self._snapshot_every
        }
        if buckets_to_compact or batch_id in self._snapshots.batch_ids():
            snapshots, deltas = self._layers(batch_id, buckets_to_compact)
            deltas += [part for part in new_deltas if part.bucket in buckets_to_compact]
            self._snapshots.write(
                batch_id, compact(self._rows(snapshots, deltas)), buckets_to_compact
            )
        return new_deltas


class AppendTable(_BucketedTable):
    """An append-only table. `compact` is applied to the rows whenever a snapshot is written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        snapshot_every: int = 64,
        files_per_task: int = 0,
    ):
        super().__init__(
            spark, path, schema, schema, keys, snapshot_every, files_per_task
        )
        self._condense = compact

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch and return its rows, read back from storage."""
        return self._rows([], self._write(batch_id, rows, self._condense))

    def _rows(
        self, snapshots: list[BatchPartition], deltas: list[BatchPartition]
    ) -> DataFrame:
        rows = self._changes.read(deltas)
        if snapshots:
            rows = rows.unionByName(self._snapshots.read(snapshots))
        return rows.drop("batch")


class KeyedTable(_BucketedTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Between snapshots, a batch writes only its changes, which readers apply to the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        files_per_task: int = 0,
    ):
        change_schema = f"{schema}, {DELETED_COLUMN} boolean"
        super().__init__(
            spark, path, schema, change_schema, keys, snapshot_every, files_per_task
        )

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply upserts and deletes (`DELETED_COLUMN` is true). Expects at most one row per key."""
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        if self.last_batch(before=batch_id) is None:
            self._snapshots.write(batch_id, changes.filter(~col(DELETED_COLUMN)))
        else:
            self._write(batch_id, changes, lambda rows: rows)

    def _rows(
        self, snapshots: list[BatchPartition], deltas: list[BatchPartition]
    ) -> DataFrame:
        rows = self._snapshots.read(snapshots).drop("batch")
        if not deltas:
            return rows
        *earlier_ids, latest_id = sorted({part.batch for part in deltas})
        changes = self._changes.read(
            [part for part in deltas if part.batch == latest_id]
        )
        if earlier_ids:
            # Rows in the latest batch are never superseded, so only older changes are shuffled.
            older_changes = self._changes.read(
                [part for part in deltas if part.batch != latest_id]
            )
            if len(earlier_ids) > 1:
                older_changes = pick_first(
                    older_changes, self._keys, [greatest("batch")]
                )
            changes = changes.unionByName(self._untouched(older_changes, changes))
        unchanged = self._untouched(rows, self._changes.read(deltas))
        return unchanged.unionByName(
            changes.filter(~col(DELETED_COLUMN)).select(*rows.columns)
        )

    def _untouched(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return BloomFilter(changes.select(*self._keys), self._keys).lookup(
            rows, "left_anti"
        )


def fixed_table(
    rows: DataFrame, keys: Sequence[str], max_bytes: int = BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Prepare a static table for repeated joins and return a per-batch lookup function.

    The whole table is broadcast if its measured size is at most `max_bytes`. Otherwise it is
    stored in buckets, and the function returns only the rows matching the batch's join keys.
    """
    checkpointed, size_bytes = checkpoint_with_size(rows)
    if size_bytes <= max_bytes:
        return lambda batch: broadcast(checkpointed)
    spark = rows.sparkSession
    table = AppendTable(
        spark, new_folder_path(spark, "fixed"), checkpointed.schema.toDDL(), keys
    )
    table.append(0, checkpointed)
    return lambda batch: checkpoint_and_broadcast_if_small(
        table.matching(
            checkpoint_and_broadcast_if_small(batch.select(*keys).distinct())
        )
    )
