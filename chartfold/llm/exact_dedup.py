"""Sort-based exact deduplication, using only DataFrame functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent within a range, and each is compared in full with the previous row, so equality never
depends on a hash. The text is shuffled once.

A boundary key consists of a text prefix, a hash of the full text and a hash of its `doc_id`. It is
compact and can split texts with a common prefix, or a large duplicate group, across many tasks.
Groups that span a boundary are merged using the first row of each part.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    lit,
    regexp_replace,
    row_number,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from chartfold.llm.corpus import wrap_in_struct, sanitize_text, select_texts
from chartfold.llm.runtime import materialize
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_PREFIX_BYTES = 16
_SAMPLE_PER_RANGE = 100
_MAX_SAMPLE = 1_000_000


def mark_duplicates(documents: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    Exactly one row per group is kept, even if entire rows repeat: the one with the smallest id,
    nulls last. `num_ranges` defaults to the number of shuffle partitions.
    """
    marked = _with_duplicate_groups(
        select_texts(documents), num_ranges, carry_rows=False
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, with all columns and the original text."""
    return (
        _with_duplicate_groups(documents, num_ranges, carry_rows=True)
        .filter("kept")
        .select("row.*")
    )


def _with_duplicate_groups(
    documents: DataFrame, num_ranges: int | None, carry_rows: bool
) -> DataFrame:
    num_ranges = num_ranges or int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    runs = _assign_run_ids(_partition_by_range(wrap_in_struct(documents), num_ranges))
    runs = materialize(runs if carry_rows else runs.drop("row"), "sorted-texts")
    return lookup(
        runs,
        checkpoint_and_broadcast_if_small(_merge_boundary_groups(runs)),
        ["range", "run"],
    ).withColumns(
        {
            "keep_id": coalesce("whole.keep_id", "keep_id"),
            "group_size": coalesce("whole.group_size", "group_size"),
            "kept": col("first") & coalesce("whole.leads", lit(True)),
        }
    )


def _normalized_content() -> Column:
    return regexp_replace(sanitize_text("row.text"), _IRREGULAR_WHITESPACE, " ").cast(
        "binary"
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    """Add `text_key`, shared by equal texts, and `key`, which salts it with a `doc_id` hash."""
    prefix = F.hex(substring("content", 1, _PREFIX_BYTES))
    text_key = concat(prefix, lit(" "), F.hex(xxhash64("content")), lit(" "))
    keyed = with_columns_evaluated_once(
        df.withColumn("content", _normalized_content()), text_key=text_key
    )
    return keyed.withColumn("key", concat("text_key", F.hex(xxhash64("row.doc_id"))))


def _sample_range_boundaries(df: DataFrame, num_ranges: int) -> list[str]:
    """Return keys that split a bounded sample into equal ranges, starting with the empty key."""
    sample_size = min(_SAMPLE_PER_RANGE * num_ranges, _MAX_SAMPLE)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    keys = sorted(row.key for row in _with_sort_keys(sample).select("key").collect())
    return sorted(
        {"", *(keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys)}
    )


def _partition_by_range(df: DataFrame, num_ranges: int) -> DataFrame:
    """Partition rows by `range`, setting `cut` where a duplicate group may span a boundary."""
    boundaries = _sample_range_boundaries(df, num_ranges)
    boundary_array = split(lit(",".join(boundaries)), ",")

    def binary_search_step(index: Column, stride: Column) -> Column:
        can_advance = get(boundary_array, index + stride) <= col("key")
        return when(can_advance, index + stride).otherwise(index)

    def matches_boundary_text(index: Column) -> Column:
        return get(boundary_array, index).startswith(col("text_key"))

    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    with_range = _with_sort_keys(df).withColumn(
        "range", aggregate(strides, lit(0), binary_search_step)
    )
    on_boundary = matches_boundary_text(col("range")) | matches_boundary_text(
        col("range") + 1
    )
    return with_range.select("row", "range", on_boundary.alias("cut")).repartitionById(
        len(boundaries), "range"
    )


def _assign_run_ids(partitioned: DataFrame) -> DataFrame:
    """Sort each range and number its runs of equal texts. Only a run's first row keeps its text."""
    normalized = partitioned.withColumns(
        {"content": _normalized_content(), "doc_id": col("row.doc_id")}
    )
    content_window = Window.partitionBy("range").orderBy(
        "content", col("doc_id").asc_nulls_last(), xxhash64("row.text")
    )
    with_run_starts = normalized.withColumns(
        {
            "place": row_number().over(content_window),
            "first": ~lag("content").over(content_window).eqNullSafe(col("content")),
        }
    ).select(
        "range",
        "place",
        "first",
        "doc_id",
        sha2("content", 256).alias("text_sha256"),
        when(col("first"), col("row")).alias("row"),
        when(col("first") & col("cut"), col("content")).alias("cut_content"),
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    return with_run_starts.withColumn(
        "run", count_if("first").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.min("doc_id").over(run_window),
            "group_size": count("*").over(run_window),
        }
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """For each run on a range boundary, summarise its full duplicate group as `whole`."""
    group_window = Window.partitionBy("cut_content")
    rank_window = group_window.orderBy(col("keep_id").asc_nulls_last(), "range")
    merged_group = struct(
        F.min("keep_id").over(group_window).alias("keep_id"),
        F.sum("group_size").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("leads"),
    )
    return runs.filter(isnotnull("cut_content")).select(
        "range", "run", merged_group.alias("whole")
    )
