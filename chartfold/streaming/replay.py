"""Replay stored tables into watched folders to backfill a live table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from chartfold.layouts import TABLE_SCHEMAS
from chartfold.sources.delivered_files import land_files
from chartfold.sources.tables import read_table
from chartfold.streaming.live import LiveTable, create_stream_reader
from chartfold.workspace import PARQUET_CODEC, Folder, new_folder_path, run_concurrently


class Replay:
    """Replays tables as streams in chunks (`instalments`), with no guaranteed row order.

    The chunks are persisted in the live table's `folder`, so a restarted replay resumes where
    it stopped and never sends a row twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        folder: str | None = None,
        instalments: int = 3,
    ):
        self.folder = folder or new_folder_path(spark, "live")
        self.landing_dir = f"{self.folder}/replay/landing"
        self._spark = spark
        self._tables_dir = tables_dir
        self._instalments = instalments
        self._files = Folder(spark, f"{self.folder}/replay")
        self._tables: list[str] = []

    def stream(self, table: str) -> DataFrame:
        """Return the table as a stream with its declared schema. It is empty until `feed` runs."""
        self._tables.append(table)
        self._files.make(f"watched/{table}")
        reader = create_stream_reader(self._spark).schema(TABLE_SCHEMAS[table])
        return reader.parquet(
            f"{self._files.uri}/watched/{table}", recursiveFileLookup=True
        )

    def feed(self, live_table: LiveTable) -> DataFrame:
        """Publish each chunk and restart the queries to process it. Return the final table."""
        unsplit_tables = [
            name
            for name in self._tables
            if not self._files.holds(f"held/{name}/_SPLIT")
        ]
        run_concurrently(
            self._spark, [partial(self._split, table) for table in unsplit_tables]
        )
        for chunk_index in range(self._instalments):
            for table in self._tables:
                staged_path = f"held/{table}/instalment={chunk_index}"
                if self._files.holds(staged_path):
                    self._files.move(staged_path, f"watched/{table}/{chunk_index}")
            live_table.catch_up()
        return live_table.read()

    def feed_files(self, live_table: LiveTable) -> DataFrame:
        """Like `feed`, but write the delivered files to `landing_dir` in order of receipt."""
        files_df = pending_df = read_table(
            self._spark, self._tables_dir, "extract_files"
        )
        epoch_seconds = (
            col("received_at") - lit("1970-01-01").cast("timestamp_ntz")
        ).cast("long")
        percentiles = [
            (chunk_index + 1) / self._instalments
            for chunk_index in range(self._instalments)
        ]
        for cutoff in files_df.agg(
            percentile_approx(epoch_seconds, percentiles)
        ).first()[0] or [0]:
            land_files(pending_df.filter(epoch_seconds <= cutoff), self.landing_dir)
            live_table.catch_up()
            pending_df = files_df.filter(epoch_seconds > cutoff)
        return live_table.read()

    def _split(self, table: str) -> None:
        """Stage the table in chunks, assigning rows round-robin."""
        df = read_table(self._spark, self._tables_dir, table)
        chunk_index = monotonically_increasing_id() % self._instalments
        df.withColumn("instalment", chunk_index).write.parquet(
            f"{self._files.uri}/held/{table}",
            mode="overwrite",
            partitionBy="instalment",
            compression=PARQUET_CODEC,
        )
        self._files.touch(f"held/{table}/_SPLIT")
