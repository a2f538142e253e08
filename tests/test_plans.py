"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from chartfold.operators.graph import follow_links
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.plans.core.consolidation import Consolidation
from chartfold.plans.identity.jobs import patient_identifier_lists, record_conflicts
from chartfold.plans.quality.jobs import repeated_keys_report
from chartfold.settings import SNAPSHOT_SETTINGS
from chartfold.sources.tables import read_extracts
from tests.support import assert_same_rows, get_final_plan, make_df, collect_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, and a lookup table for some keys."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(key, xxhash64("id").alias("load"))
    return df, spark.range(1000).select(col("id").alias("key"), lit(1).alias("value"))


def test_job_prunes_unused_columns(spark, tables_dir):
    plan = get_final_plan(patient_identifier_lists(spark, tables_dir))
    assert "ReadSchema: struct<ipp:string>" in plan


def test_narrowed_consolidation_filters_rows_before_cleaning(spark, tables_dir):
    persons_df = make_df(
        spark, [("99999999999",), ("7",), ("150",)], "canonical_ipp string"
    )
    raw = read_extracts(spark, tables_dir)
    plan = get_final_plan(
        Consolidation.of_extracts(raw, SNAPSHOT_SETTINGS)
        .narrowed_to(persons_df, raw)
        .records
    )
    above_join, below_join = plan.split("LeftSemi")
    assert "regexp_replace" in above_join and "regexp_replace" not in below_join


def test_size_estimates_do_not_grow_across_iterations(spark, capsys):
    follow_links(spark.range(40).selectExpr("id AS node", "id + 1 AS target")).explain(
        "cost"
    )
    sizes = re.findall(r"sizeInBytes=(\S+ \w+)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[0-9.]+ (B|KiB)", size) for size in sizes)


def test_lookup_uses_skew_join_even_between_aggregations(skewed, configure):
    configure(NO_BROADCAST)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000"})
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    df, lookup_df = skewed
    joined_df = lookup(df, lookup_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
    )


@pytest.mark.parametrize("max_bytes, broadcast", [(100_000, True), (10_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    skewed, configure, max_bytes, broadcast
):
    configure(NO_BROADCAST)
    df, lookup_df = skewed
    joined_df = lookup(
        df, checkpoint_and_broadcast_if_small(lookup_df, max_bytes), ["key"]
    )
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", "left"))
    )


def test_repeated_keys_report_shuffles_rows_only_for_top_keys(
    spark, tables_dir, configure
):
    configure(NO_BROADCAST)
    above_join, below_join = get_final_plan(
        repeated_keys_report(spark, tables_dir)
    ).split("BroadcastHashJoin")
    assert re.search("Exchange hashpartitioning.*cells", above_join)
    assert not re.search("Exchange hashpartitioning.*cells", below_join)


def test_records_are_expanded_only_for_persons_with_conflicts(
    spark, tables_dir, configure
):
    configure(NO_BROADCAST)
    above_join, below_join = get_final_plan(record_conflicts(spark, tables_dir)).split(
        "LeftSemi"
    )
    assert "Expand" in above_join and "Expand" not in below_join
