"""Per-group operators: top-N selection, deduplication, sorted lists and subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, when

from chartfold.functions.ranking import Ranking, collect_sorted_list, sort_order
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.operators.sequences import HOT_KEY_THRESHOLD


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], ranking: Ranking, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies small row-number limits before the shuffle, so each task emits at most `n`
    rows per key regardless of skew. Null keys form one group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_order(ranking))
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def pick_first(df: DataFrame, keys: Sequence[str], ranking: Ranking) -> DataFrame:
    """Return the top-ranked row of each group. Deterministic if only identical rows tie."""
    return top_n_per_group(df, keys, ranking, 1, "_place").drop("_place")


def pick_first_by_owner(
    df: DataFrame,
    owner_keys: Sequence[str],
    keys: Sequence[str],
    ranking: Ranking,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply `pick_first` per `owner_keys` and `keys`, partitioning the result by `owner_keys`.

    Rows are counted first to detect skew. Only owners with more than `hot_key_threshold` rows need
    an extra shuffle, which deduplicates their rows across tasks before they land in one partition.
    """
    hot_keys_df = checkpoint_and_broadcast_if_small(
        df.groupBy(*owner_keys)
        .count()
        .filter(col("count") > hot_key_threshold)
        .drop("count")
    )
    if not hot_keys_df.isEmpty():
        deduplicated_df = pick_first(
            lookup(df, hot_keys_df, owner_keys, "left_semi"),
            [*owner_keys, *keys],
            ranking,
        )
        df = lookup(df, hot_keys_df, owner_keys, "left_anti").unionByName(
            deduplicated_df
        )
    return pick_first(df.repartition(*owner_keys), [*owner_keys, *keys], ranking)


def collect_by_group(
    df: DataFrame,
    keys: Sequence[str],
    ranking: Ranking,
    element: Column,
    output_col: str,
    partitioned: bool = False,
) -> DataFrame:
    """Return one row per group, with `element` collected into a list sorted by `ranking`.

    Each list must fit in one task's memory, so use this only when the list is the required output,
    and deduplicate first. Set `partitioned` to skip the shuffle if `df` is partitioned by `keys`.
    """
    # Partial aggregation into lists would not reduce the shuffle size, so shuffle the raw rows.
    partitioned_df = df if partitioned else df.repartition(*keys)
    return partitioned_df.groupBy(*keys).agg(
        collect_sorted_list(element, ranking).alias(output_col)
    )


def with_totals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by each grouping set and add a grand total. Rolled-up columns contain `all`.

    The first set must list every grouping column, and all must be non-null strings. A row of nulls
    is added so that the grand total appears even for empty input; the measures must ignore it.
    """
    columns = grouping_sets[0]
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    labels = [when(grouping(name) == 0, col(name)).otherwise("all") for name in columns]
    return (
        df.unionByName(null_row_df, allowMissingColumns=True)
        .groupingSets([*grouping_sets, []], *columns)
        .agg(
            *(label.alias(f"_{name}") for name, label in zip(columns, labels)),
            *measures,
        )
        .drop(*columns)
        .withColumnsRenamed({f"_{name}": name for name in columns})
        .dropna(subset=columns)
    )
