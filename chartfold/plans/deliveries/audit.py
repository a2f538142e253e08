"""Structural validation of delivered files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    count_if,
    lit,
    map_from_arrays,
    nullif,
    sha2,
    size,
    when,
    zeroifnull,
)

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.operators.joins import lookup
from chartfold.sources.delivered_files import (
    explode_records,
    filter_known_files,
    split_files,
)
from chartfold.workspace import checkpoint


def find_ragged_records(files: DataFrame) -> DataFrame:
    """Return the records with fewer (`short`) or more (`long`) cells than their file's header."""
    parsed_files = split_files(filter_known_files(files)).select(
        "file_id", "extract_name", size("header").alias("header_cells"), "records"
    )
    cell_count_diff = size("cells") - col("header_cells")
    fault = when(cell_count_diff < 0, "short").otherwise("long").alias("fault")
    ragged_records = explode_records(parsed_files).filter(cell_count_diff != 0)
    return ragged_records.select(
        "file_id", "extract_name", "record_no", fault, "record"
    )


def audit_delivered_files(files: DataFrame, ragged_records: DataFrame) -> DataFrame:
    """Report each file's total and ragged record counts, header errors and any file it duplicates.

    Files are compared by digest, so their text is never shuffled.
    """
    files = filter_known_files(files).withColumn("digest", sha2("csv_text", 256))
    content_keys = ["extract_name", "digest"]
    record_count = size("records").cast("long").alias("record_count")
    file_metadata = checkpoint(
        split_files(files).select("file_id", *content_keys, "header", record_count)
    )
    originals = file_metadata.groupBy(*content_keys).agg(
        F.min("file_id").alias("original")
    )
    fault_counts = ragged_records.groupBy("file_id").agg(
        count_if(col("fault") == "short").alias("short_records"),
        count_if(col("fault") == "long").alias("long_records"),
    )
    layouts = [list(columns) for columns in EXTRACT_COLUMNS.values()]
    expected_columns = map_from_arrays(lit(list(EXTRACT_COLUMNS)), lit(layouts))[
        col("extract_name")
    ]
    unknown_columns = F.filter(
        "header", lambda name: ~array_contains(expected_columns, name)
    )
    return (
        lookup(file_metadata, originals, content_keys)
        .join(fault_counts, "file_id", "left")
        .select(
            "file_id",
            "extract_name",
            "record_count",
            zeroifnull("short_records").alias("short_records"),
            zeroifnull("long_records").alias("long_records"),
            array_join(array_except(expected_columns, "header"), ",").alias(
                "missing_columns"
            ),
            array_join(unknown_columns, ",").alias("unknown_columns"),
            nullif("original", "file_id").alias("copy_of"),
        )
    )
