"""Corpus loading and training data sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    substring,
    xxhash64,
)

from chartfold.sources.spreading import repartition_small_scan

_SAMPLE_BUCKETS = 2**40


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str, key: str
) -> DataFrame:
    """Read `<name>.parquet`, repartitioning by `key` if the scan would leave most cores idle."""
    return repartition_small_scan(
        spark.read.parquet(f"{tables_dir}/{name}.parquet"), col(key)
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(df: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized, non-null `text` to avoid column name collisions."""
    return df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Wrap all columns in a `row` struct so they cannot collide with intermediate columns."""
    return df.select(struct("*").alias("row"))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash in hex, as a short collision-resistant key."""
    return substring(sha2(text, 256), 1, 32)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in `fold`, by CRC-32 of its `doc_id` string. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hash, independently of row order and partitioning.

    Rows are prefiltered to about twice the sample size to keep the sort small.
    """
    bucket = pmod(xxhash64(*df.columns), lit(_SAMPLE_BUCKETS))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(bucket < fraction * _SAMPLE_BUCKETS).orderBy(bucket).limit(max_rows)
    )


def labelled_sample(
    documents_df: DataFrame, labels_df: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to `max_labels` labels and return `text` and `label` for the matching documents.

    `labels_df` has `doc_id` and `label`. Duplicates and labels other than 0 or 1 are dropped.
    """
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    pairs_df = valid_df.select(col("doc_id").cast("long"), col("label").cast("int"))
    sample_df = bounded_sample(pairs_df, max_labels).distinct()
    return (
        select_texts(documents_df)
        .join(broadcast(sample_df), "doc_id")
        .select("text", "label")
    )
