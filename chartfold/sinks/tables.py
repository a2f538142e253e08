"""Writers for Parquet tables that are fully overwritten on each write."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from chartfold.workspace import PARQUET_CODEC, Folder

ACCEPTED_PARTITION = "verdict=accepted"
QUARANTINE_PARTITION = "verdict=quarantine"


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_quarantine(
    rows: DataFrame, is_invalid: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to either the accepted or the quarantine table, and return both tables.

    The tables are partitions of a single write, so the input is computed once and both always
    come from the same run.
    """
    spark = rows.sparkSession
    (
        rows.withColumn("verdict", when(is_invalid, "quarantine").otherwise("accepted"))
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="verdict")
    )

    def read_partition(partition: str) -> DataFrame:
        Folder(spark, path).make(partition)
        return spark.read.schema(rows.schema).parquet(f"{path}/{partition}")

    return read_partition(ACCEPTED_PARTITION), read_partition(QUARANTINE_PARTITION)


class OverwriteTable:
    """A Parquet table at `folder/name` for data that requires hard deletes.

    New data is fully staged and then copied over the table, so no previous version is retained.
    An interrupted copy is completed the next time the table is opened.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._name = name
        self._stage = f"_staged/{name}"
        if self._folder.holds(f"{self._stage}/_PENDING"):
            self._copy_staged()

    def read(self) -> DataFrame:
        """Read the table. The returned DataFrame is valid only until the table is next replaced."""
        return self._spark.read.parquet(f"{self._folder.uri}/{self._name}")

    def started_with(self, get_initial_rows: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from `get_initial_rows` if it does not exist yet."""
        if not self._folder.holds(f"{self._name}/_WHOLE"):
            self._write(get_initial_rows())
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. `rows` may be derived from the table itself."""
        self._overwrite(self._stage, rows)
        self._folder.touch(f"{self._stage}/_PENDING")
        self._copy_staged()
        return self.read()

    def _copy_staged(self) -> None:
        self._write(self._spark.read.parquet(f"{self._folder.uri}/{self._stage}"))
        self._folder.move(f"{self._stage}/_PENDING", f"{self._stage}/_COPIED")

    def _write(self, rows: DataFrame) -> None:
        self._overwrite(self._name, rows)
        self._folder.touch(f"{self._name}/_WHOLE")

    def _overwrite(self, name: str, rows: DataFrame) -> None:
        rows.write.parquet(
            f"{self._folder.uri}/{name}", "overwrite", compression=PARQUET_CODEC
        )
