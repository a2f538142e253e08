"""Tests for incremental tables, overwrites and quarantine writes."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartfold.sinks.batches import (
    BUCKETS_SETTING,
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    fixed_table,
)
from chartfold.sinks.tables import OverwriteTable, write_with_quarantine
from tests.support import (
    assert_same_rows,
    make_df,
    read_parquet_rows_recursive,
    collect_tuples,
)

ROW_SCHEMA = "key string, value int"


def test_batch_is_read_once_and_only_when_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    assert collect_tuples(table.read()) == []
    for batch_id, value in [(0, 1), (10, 2), (10, 3), (11, 4)]:
        table.append(batch_id, make_df(spark, [("a", value)], ROW_SCHEMA))
    Path(tmp_path, "changes", "batch=11", "_SUCCESS").unlink()
    assert table.last_batch() == 10
    assert_same_rows(collect_tuples(table.read()), [("a", 1), ("a", 3)])
    assert collect_tuples(table.read(before=10)) == [("a", 1)]


def test_append_table_reads_from_compacted_snapshot(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], DataFrame.distinct, snapshot_every=2
    )
    for batch_id, value in [(0, 1), (1, 1), (2, 1), (3, 9), (3, 2), (4, 3)]:
        table.append(batch_id, make_df(spark, [("a", value)], ROW_SCHEMA))
    assert_same_rows(
        collect_tuples(table.read().select("key", "value")),
        [("a", 1), ("a", 2), ("a", 3)],
    )
    assert_same_rows(
        collect_tuples(table.read(before=4).select("key", "value")),
        [("a", 1), ("a", 2)],
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("buckets", [1, 5])
def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, configure, buckets
):
    configure({BUCKETS_SETTING: buckets})
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], snapshot_every=3)
    expected_states = [{}]
    for batch_id in range(6):
        keys = rng.sample([None, "", *"abcde"], 4)
        changes = [(key, batch_id, rng.random() < 0.3) for key in keys]
        for _ in range(1 + batch_id % 2):
            table.merge(
                batch_id,
                make_df(spark, changes, f"{ROW_SCHEMA}, {DELETED_COLUMN} boolean"),
            )
        unchanged = {
            key: value for key, value in expected_states[-1].items() if key not in keys
        }
        expected_states.append(
            unchanged | {key: value for key, value, deleted in changes if not deleted}
        )
    for batch_id, state in enumerate(expected_states):
        assert_same_rows(collect_tuples(table.read(before=batch_id)), state.items())
    snapshots_per_bucket = Counter(
        path.name for path in tmp_path.glob("snapshots/batch=*/bucket=*")
    )
    assert max(snapshots_per_bucket.values()) == 2


def test_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], snapshot_every=2)
    table.merge(0, make_df(spark, [(str(i), 0) for i in range(100)], ROW_SCHEMA))
    configure({BUCKETS_SETTING: 3})
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], snapshot_every=2)
    for batch_id in (1, 2):
        table.merge(batch_id, make_df(spark, [("7", batch_id)], ROW_SCHEMA))
    matched_df = table.matching(make_df(spark, [("7",)], ROW_SCHEMA))
    assert (collect_tuples(matched_df), len(matched_df.inputFiles())) == ([("7", 2)], 1)
    assert len(list(tmp_path.glob("snapshots/batch=2/bucket=*"))) == 1
    assert (table.read().count(), len(table.read().inputFiles())) == (100, 8)


def test_fully_deleted_bucket_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], snapshot_every=1)
    table.merge(0, make_df(spark, [("a", 1)], ROW_SCHEMA))
    table.merge(
        1, make_df(spark, [("a", 1, True)], f"{ROW_SCHEMA}, {DELETED_COLUMN} boolean")
    )
    assert collect_tuples(table.read()) == []


def test_static_table_too_large_to_broadcast_is_filtered_to_batch_keys(spark):
    static_df = make_df(spark, [(str(i), i) for i in range(100)], ROW_SCHEMA)
    batch_df = make_df(spark, [("7",), ("7",), ("x",), (None,)], ROW_SCHEMA)
    assert collect_tuples(fixed_table(static_df, ["key"], max_bytes=100)(batch_df)) == [
        ("7", 7)
    ]
    assert fixed_table(static_df, ["key"])(batch_df).count() == 100


def test_interrupted_overwrite_recovers_without_stale_rows(
    spark, tmp_path, monkeypatch
):
    def truncate_and_fail(_, df):
        df.limit(0).write.parquet(f"{tmp_path}/rows", mode="overwrite")
        raise OSError("machine lost")

    table = OverwriteTable(spark, str(tmp_path), "rows")
    stored_df = table.started_with(
        lambda: make_df(spark, [("a", 1), ("b", 2)], ROW_SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(OverwriteTable, "_write", truncate_and_fail)
        table.replace(stored_df.filter("key = 'b'"))
    reopened = OverwriteTable(spark, str(tmp_path), "rows")
    assert collect_tuples(
        reopened.started_with(lambda: make_df(spark, [("a", 1)], ROW_SCHEMA))
    ) == [("b", 2)]
    assert {row["key"] for row in read_parquet_rows_recursive(tmp_path)} == {"b"}


def test_rerun_clears_previous_quarantine(spark, tmp_path):
    df = make_df(spark, [("a", 1), ("b", -1), ("c", None)], ROW_SCHEMA)
    _, quarantined_df = write_with_quarantine(df, col("value") < 0, str(tmp_path))
    assert collect_tuples(quarantined_df) == [("b", -1)]
    accepted_df, quarantined_df = write_with_quarantine(
        df, col("value") > 5, str(tmp_path)
    )
    assert (len(collect_tuples(accepted_df)), collect_tuples(quarantined_df)) == (3, [])
