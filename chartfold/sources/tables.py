"""Readers for a folder of Parquet tables, each stored as `<name>.parquet`."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from chartfold.layouts import TABLE_SCHEMAS
from chartfold.sources.extracts import Extracts
from chartfold.sources.spreading import repartition_small_scan


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, col("_metadata.row_index"))


def read_extracts(spark: SparkSession, tables_dir: str) -> Extracts:
    """Read the four extracts from `tables_dir`."""
    return Extracts(lambda name: read_table(spark, tables_dir, name))


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.fieldNames(), row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
