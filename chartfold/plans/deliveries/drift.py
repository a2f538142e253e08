"""Format drift detection: compare the value patterns of delivered and already loaded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_replace,
    translate,
    when,
    zeroifnull,
)

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.sources.extracts import Extracts
from chartfold.workspace import checkpoint

_COLUMN_KEYS = ["extract_name", "column_name"]


def shape(text: Column) -> Column:
    """Return a value's pattern: 9 per ASCII digit, A per run of letters, and empty for null."""
    letters_masked = regexp_replace(coalesce(text, lit("")), r"[\p{L}\p{M}]+", "A")
    return translate(letters_masked, "012345678", "9" * 9)


def _count_value_patterns(stacked_rows: DataFrame, *group_cols: str) -> DataFrame:
    def build_cell_map(extract: str) -> Column:
        columns = list(EXTRACT_COLUMNS[extract])
        values_by_column = map_from_arrays(lit(columns), array(*columns))
        return when(col("extract_name") == extract, values_by_column)

    cell_map = coalesce(*map(build_cell_map, EXTRACT_COLUMNS))
    unpivoted = stacked_rows.select(
        "extract_name", *group_cols, explode(cell_map).alias("column_name", "text")
    )
    return checkpoint(
        unpivoted.groupBy(
            *_COLUMN_KEYS, *group_cols, shape(col("text")).alias("shape")
        ).count()
    )


def _with_total(counts: DataFrame, keys: list[str]) -> DataFrame:
    return lookup(
        counts,
        checkpoint_and_broadcast_if_small(
            counts.groupBy(*keys).agg(F.sum("count").alias("total"))
        ),
        keys,
    )


def compute_format_drift(delivered: DataFrame, baseline: Extracts) -> DataFrame:
    """Measure the pattern drift of stacked rows per extract, `received_day` and column.

    `distance` is the total variation distance, computed as one minus the overlap of the two
    distributions, which needs only the patterns seen that day. The overlap is summed as integers,
    so it does not depend on row order. The distance is null where the baseline is empty.
    """
    daily_keys = ["extract_name", "received_day", "column_name"]
    delivered_counts = _with_total(
        _count_value_patterns(delivered, "received_day"), daily_keys
    )
    baseline_counts = _count_value_patterns(baseline.stacked()).withColumnRenamed(
        "count", "usual"
    )
    baseline_sizes = checkpoint_and_broadcast_if_small(
        baseline_counts.groupBy(*_COLUMN_KEYS).agg(F.sum("usual").alias("usual_total"))
    )
    total, baseline_total = (
        col(name).cast("decimal(18,0)") for name in ("total", "usual_total")
    )
    overlap = F.sum(least(col("count") * baseline_total, zeroifnull("usual") * total))
    denominator = F.max(total * baseline_total)
    return (
        lookup(
            lookup(delivered_counts, baseline_counts, [*_COLUMN_KEYS, "shape"]),
            baseline_sizes,
            _COLUMN_KEYS,
        )
        .groupBy(*daily_keys)
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(when(isnull("usual"), col("count")).otherwise(0)).alias(
                "unseen_count"
            ),
            ((denominator - overlap).cast("double") / denominator.cast("double")).alias(
                "distance"
            ),
        )
    )
