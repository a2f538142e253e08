"""Skew-resistant row numbering and lag/lead values for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from chartfold.functions.ranking import Ranking, sort_key, sort_order
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.workspace import checkpoint

# Groups with more rows than this are split across tasks.
HOT_KEY_THRESHOLD = 20_000


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    ranking: Ranking,
    carry: Sequence[str] = (),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Order each group by `ranking`, which must have no ties, and add four sequence columns.

    `position` runs from 1 to `group_size`. `previous` and `following` are structs of the
    `carry` columns of the adjacent rows, and are null at the group boundaries.

    A plain window would sort an entire group in one task. Instead, hot keys are range-partitioned
    by the ranking, numbered per partition, and then adjusted across partition boundaries.
    """
    df = checkpoint(df).withColumn("_carried", struct(*(carry or keys)))
    hot_keys = checkpoint_and_broadcast_if_small(
        df.groupBy(*keys).count().filter(col("count") > hot_key_threshold).drop("count")
    )
    if hot_keys.isEmpty():
        return _number_rows(df, keys, ranking)
    cold_df = lookup(df, hot_keys, keys, "left_anti")
    hot_df = lookup(df, hot_keys, keys, "left_semi")
    return _number_rows(cold_df, keys, ranking).unionByName(
        _number_rows_in_slices(hot_df, keys, ranking)
    )


def _number_rows(df: DataFrame, keys: Sequence[str], ranking: Ranking) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_order(ranking))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "group_size": count("*").over(unbounded_window),
            "previous": lag("_carried").over(window),
            "following": lead("_carried").over(window),
        }
    ).drop("_carried")


def _number_rows_in_slices(
    df: DataFrame, keys: Sequence[str], ranking: Ranking
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both downstream plans the same slices.
    partitioned_df = df.repartitionByRange(*keys, *sort_order(ranking))
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_boundaries = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            count("*").alias("size"),
            min_by("_carried", sort_key(ranking)).alias("first"),
            max_by("_carried", sort_key(ranking)).alias("last"),
        )
        .select(
            *slice_keys,
            struct(
                (F.sum("size").over(slice_window) - col("size")).alias("rows_before"),
                F.sum("size").over(Window.partitionBy(*keys)).alias("group_size"),
                lag("last").over(slice_window).alias("previous"),
                lead("first").over(slice_window).alias("following"),
            ).alias("_seam"),
        )
    )
    joined_df = lookup(
        _number_rows(sliced_df, slice_keys, ranking),
        checkpoint_and_broadcast_if_small(slice_boundaries),
        slice_keys,
    )
    return joined_df.withColumns(
        {
            "position": col("position") + col("_seam.rows_before"),
            "group_size": col("_seam.group_size"),
            "previous": coalesce("previous", "_seam.previous"),
            "following": coalesce("following", "_seam.following"),
        }
    ).drop("_slice", "_seam")
