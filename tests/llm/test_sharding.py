"""Test shard assignment: load balancing, group co-location and contiguous slots."""

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, lit

from chartfold.llm.sharding import _remaining_capacity, assign_shards
from tests.llm.samples import documents, edge_case_rows
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def generate_varied_texts(count):
    """Generate (doc_id, text) rows, varying word length and word count independently."""
    rng = random.Random(7)
    words = ("x" * rng.randint(1, 20) + " " for _ in range(count))
    return [
        (n, f"{n} " + word * int(rng.lognormvariate(3, 1)))
        for n, word in enumerate(words)
    ]


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in collect_dicts(assigned_df):
        shards[row["shard"]].append(row)
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return shards


def compute_shard_loads(shards):
    return np.array(
        [np.sum([(r["size"], r["tokens"], 1) for r in rows], 0) for rows in shards]
    )


def test_balances_bytes_tokens_and_rows_with_multiple_partitions(spark):
    shards = group_by_shard(
        assign_shards(
            documents(spark, generate_varied_texts(6000)), 8, lane_groups=1000
        )
    )
    loads = compute_shard_loads(shards.values())
    assert sorted(shards) == list(range(8))
    assert (np.ptp(loads, axis=0) / loads.mean(axis=0) < [0.005, 0.02, 0.03]).all()


def test_colocates_large_duplicate_group_and_balances_other_shards(spark):
    rows = generate_varied_texts(2000) + [(9000 + n, "copy " * 60) for n in range(1000)]
    *other_shards, largest_shard = sorted(
        group_by_shard(assign_shards(documents(spark, rows), 8)).values(), key=len
    )
    assert {row["doc_id"] for row in largest_shard} == set(range(9000, 10_000))
    assert (
        np.ptp(compute_shard_loads(other_shards)[:, 0])
        < 0.005 * compute_shard_loads(other_shards)[:, 0].mean()
    )


def test_assignment_is_independent_of_row_order_and_partitioning(spark):
    first_df = assign_shards(
        documents(spark, generate_varied_texts(500), 2), 5, lane_groups=100
    )
    second_df = assign_shards(
        documents(spark, generate_varied_texts(500)[::-1], 7), 5, lane_groups=100
    )
    assert_same_rows(collect_tuples(first_df), collect_tuples(second_df))


def test_accepts_custom_group_and_token_expressions(spark):
    docs_df = documents(spark, generate_varied_texts(200))
    assigned_df = assign_shards(docs_df, 4, group=col("doc_id") % 20, tokens=lit(None))
    assert (
        len({(row["doc_id"] % 20, row["shard"]) for row in collect_dicts(assigned_df)})
        == 20
    )


def test_assigns_every_edge_case_row(spark):
    shards = group_by_shard(assign_shards(documents(spark, edge_case_rows()), 40))
    actual = [
        (r["doc_id"], r["size"], r["text_crc32"])
        for rows in shards.values()
        for r in rows
    ]
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(
        actual, [(n, len(text) + 16, zlib.crc32(text)) for n, text in encoded_rows]
    )
    assert collect_tuples(assign_shards(documents(spark, []), 40)) == []


def test_remaining_capacity_balances_least_loaded_shards():
    assert _remaining_capacity(np.array([10.0, 1.0, 0.0]), 18).tolist() == [0, 3, 4]
