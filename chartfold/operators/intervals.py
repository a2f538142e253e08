"""Operators on date intervals with inclusive start and end dates.

Every running aggregate here operates on rows pre-aggregated to one per key and day, so the window
size is bounded by the number of calendar days, regardless of how many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from chartfold.functions.ranking import Ranking, prefer, smallest, sort_key
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import SparseTable, lookup
from chartfold.workspace import checkpoint


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Intervals must not be open-ended or reversed.

    Returns the keys, `first_day`, `last_day`, `interval_count` and `gap_days` (the number of
    uncovered days since the previous period).
    """
    by_start = df.groupBy(*keys, start).agg(
        F.max(end).alias(end), count("*").alias("_count")
    )
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff(start, max_previous_end) - 1
    return (
        by_start.withColumn("_gap", when(gap > 0, gap))
        .withColumn("_period", count("_gap").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min(start).alias("first_day"),
            F.max(end).alias("last_day"),
            F.sum("_count").alias("interval_count"),
            F.max("_gap").alias("gap_days"),
        )
        .drop("_period")
    )


def _day_number(day: Column | str) -> Column:
    """Convert a date to its ordinal day number, which is never negative."""
    return unix_date(day) + date(1970, 1, 1).toordinal()


def _block_and_depth() -> list[Column]:
    """Return the level, the block of 2^`_level` days containing day `_number`, and the day's depth.

    Blocks form even/odd pairs, and depth increases towards the boundary between the two blocks.
    """
    block = expr("shiftright(_number, _level)")
    depth = when(block.bitwiseAND(1) == 0, col("_number")).otherwise(-col("_number"))
    return [col("_level"), block.alias("_block"), depth.alias("_depth")]


def find_best_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    start: str,
    end: str,
    ranking: Ranking,
    take: Sequence[str],
    hot_key_threshold: int = 16,
) -> DataFrame:
    """Return the `take` columns of the top-ranked covering interval per distinct key and `day`.

    A null `end` is open-ended, and an interval with a null `start` never matches. The `take`
    columns are null when no interval covers the day.

    Keys with at most `hot_key_threshold` distinct days use a range join, which shuffles each
    interval once. Hot keys use the block-based algorithm instead.
    """
    points = checkpoint(points.select(*keys, day).distinct())
    day_counts = points.groupBy(*keys).agg(count("*").alias("_days"))
    hot_keys = SparseTable(
        day_counts.filter(col("_days") > hot_key_threshold).select(*keys), keys
    )
    cold_points, cold_intervals = (
        hot_keys.lookup(df, "left_anti") for df in (points, intervals)
    )

    query_aliases = {name: f"_asked_{name}" for name in (*keys, day)}
    key_conditions = [col(query_aliases[key]).eqNullSafe(col(key)) for key in keys]
    covers_day = col(query_aliases[day]).between(
        col(start), coalesce(end, lit(date.max))
    )
    query_points = cold_points.withColumnsRenamed(query_aliases)
    # An inner join allows skew splitting on either side. The union preserves unmatched points.
    candidates = cold_intervals.join(
        query_points, [*key_conditions, covers_day]
    ).unionByName(query_points, allowMissingColumns=True)
    order = [prefer(isnotnull(start)), *ranking, smallest(struct(*take))]
    best_matches = pick_first(candidates, list(query_aliases.values()), order)
    cold_results = best_matches.select(*query_aliases.values(), *take).toDF(
        *query_aliases, *take
    )
    if hot_keys.rows.isEmpty():
        return cold_results
    hot_inputs = (hot_keys.lookup(df, "left_semi") for df in (points, intervals))
    return cold_results.unionByName(
        _find_covering_by_blocks(*hot_inputs, keys, day, start, end, ranking, take)
    )


def _find_covering_by_blocks(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    day: str,
    start: str,
    end: str,
    ranking: Ranking,
    take: Sequence[str],
) -> DataFrame:
    """Compute `find_best_covering_interval` for distinct points, scaling to keys of any size.

    Points are never joined to intervals. At the level of the highest bit in which its endpoints
    differ, an interval spans the boundary between two blocks of days. In each block it covers
    exactly the days at least as deep as its endpoint there (the fork node of Kriegel, Pötke and
    Seidl's relational interval tree). A running minimum per block therefore resolves all points,
    using two rows per interval and one row per point and level in use.
    """
    closed_end = coalesce(end, lit(date.max))
    ordinal_intervals = with_columns_evaluated_once(
        intervals, _first=_day_number(start), _last=_day_number(closed_end)
    )
    intervals_with_level = ordinal_intervals.filter("_first <= _last").select(
        *keys,
        expr("length(bin(_first ^ _last)) - 1").alias("_level"),
        array("_first", "_last").alias("_ends"),
        struct(sort_key(ranking).alias("place"), struct(*take).alias("taken")).alias(
            "_offer"
        ),
    )
    candidates = (
        intervals_with_level.withColumn("_number", explode("_ends"))
        .groupBy(*keys, *_block_and_depth())
        .agg(F.min("_offer").alias("_offer"))
    )
    levels = intervals_with_level.groupBy(*keys).agg(
        collect_set("_level").alias("_levels")
    )
    query_points = (
        lookup(points, levels, keys)
        .withColumn("_level", explode_outer("_levels"))
        .withColumn("_number", _day_number(day))
        .select(*keys, day, *_block_and_depth(), lit(True).alias("_asks"))
    )
    depth_window = Window.partitionBy(*keys, "_level", "_block").orderBy("_depth")
    return (
        candidates.unionByName(query_points, allowMissingColumns=True)
        .withColumn("_offer", F.min("_offer").over(depth_window))
        .filter("_asks")
        .groupBy(*keys, day)
        .agg(F.min("_offer")["taken"].alias("_taken"))
        .select(*keys, day, "_taken.*")
    )
