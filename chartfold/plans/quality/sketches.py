"""Approximate profiles. Every row is read once, and only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    zeroifnull,
)

from chartfold.functions.dates import iso_text
from chartfold.functions.places import area
from chartfold.functions.text import folded, trimmed
from chartfold.layouts import ADDRESSES, EXTRACT_COLUMNS, PATIENTS
from chartfold.operators.grouping import with_totals
from chartfold.plans.deliveries.messages import delay_seconds
from chartfold.plans.quality.profiles import (
    COLUMN_KEYS,
    list_extract_columns,
    unpivot_extracts,
)
from chartfold.sources.extracts import Extracts

# 2^14 registers give distinct counts a standard error of 0.8%, using at most 16 kB per sketch.
_HLL_PRECISION = 14

# Tracking this many values bounds the frequency error to 0.03% of the column's total count.
_MAX_TRACKED_VALUES = 10_000

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_PLACEHOLDER_COLUMNS = {
    ADDRESSES: ["ipp", "code_postal"],
    PATIENTS: ["nom_naissance", "date_naissance"],
}


def estimate_distinct_counts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the exact count and approximate distinct count of trimmed values per column."""
    value = trimmed("raw_text")
    sketch = hll_sketch_agg(value, _HLL_PRECISION)
    return (
        unpivot_extracts(extracts, EXTRACT_COLUMNS)
        .unionByName(list_extract_columns(spark), allowMissingColumns=True)
        .groupBy(*COLUMN_KEYS)
        .agg(
            count(value).alias("value_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(extracts: Extracts, min_share: float) -> DataFrame:
    """Find normalised values estimated to make up at least `min_share` of a placeholder-prone column."""
    k = lit(math.ceil(2 / min_share))
    top_values = call_function(
        "approx_top_k", col("value"), k, lit(_MAX_TRACKED_VALUES)
    )
    return (
        unpivot_extracts(extracts, _PLACEHOLDER_COLUMNS)
        .filter(trimmed("raw_text").isNotNull())
        .withColumn("value", folded("raw_text"))
        .groupBy("column_name")
        .agg(top_values.alias("leaders"), count("*").alias("total_count"))
        .select(
            "column_name",
            inline("leaders").alias("frequent_value", "count_estimate"),
            "total_count",
        )
        .filter(col("count_estimate") >= min_share * col("total_count"))
    )


def build_resident_sketches(stays_df: DataFrame, home_country: str) -> DataFrame:
    """Count stays and build a mergeable HLL sketch of `persons` per area and move-in year."""
    start_year = coalesce(substring(iso_text("period_start"), 1, 4), lit("unknown"))
    return stays_df.groupBy(
        area("postal_code", "country", home_country).alias("area"),
        start_year.alias("start_year"),
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("canonical_ipp", _HLL_PRECISION).alias("persons"),
    )


def estimate_resident_totals(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct persons by area and year, with subtotals and a total."""
    return with_totals(
        sketches_df,
        [["area", "start_year"], ["area"], ["start_year"]],
        [
            zeroifnull(F.sum("row_count")).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("person_estimate"),
        ],
    )


def estimate_delay_quantiles(
    messages_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given `percentiles` of message sending delay for each site."""
    fractions = [percentile / 100 for percentile in percentiles]
    delays_df = messages_df.select(
        "update_id", "site", delay_seconds().alias("delay")
    ).distinct()
    return (
        delays_df.groupBy("site")
        .agg(
            count("*").alias("message_count"),
            percentile_approx("delay", fractions, _QUANTILE_ACCURACY).alias("delays"),
        )
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "delays")))
        .withColumnsRenamed({"key": "percent", "value": "delay_seconds"})
        .select("site", "percent", "message_count", "delay_seconds")
    )
