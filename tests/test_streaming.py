"""Streaming tests for late data, duplicates and failure recovery. All patient data is synthetic."""

import os
import uuid
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from chartfold.layouts import TABLE_SCHEMAS
from chartfold.settings import SNAPSHOT_SETTINGS
from chartfold.sinks.batches import BUCKETS_SETTING, BatchLog, fixed_table
from chartfold.streaming import extracts, feed, jobs
from tests.support import (
    assert_same_rows,
    parse_delivered_records,
    make_df,
    collect_tuples,
    write_rows,
    write_tables,
)

REDIRECT_SCHEMA = "ipp string, canonical_ipp string"
MESSAGES_TABLE = "patient_updates"
NOON = datetime(2026, 1, 5, 12)


class StreamInputs:
    """File stream sources that tests can write rows to, with one directory per table."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir

    def stream(self, table):
        source_dir = self._folder / table
        source_dir.mkdir(parents=True)
        return self._spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            str(source_dir)
        )

    def send(self, table, *rows):
        staging_path = self._folder / f"{uuid.uuid4()}.parquet"
        write_rows(staging_path, table, rows)
        staging_path.rename(self._folder / table / staging_path.name)


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamInputs(spark, tmp_path / "inbox")


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails a live table after its next write, before the batch commits."""
    original_write = BatchLog.write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("machine lost")

    def run_with_failure(live_table):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(BatchLog, "write", write_and_fail)
            live_table.catch_up()

    return run_with_failure


@pytest.fixture(params=["broadcast", "bucketed"])
def fixed_tables(request, monkeypatch):
    """Run a test with static join tables broadcast, then as if they were too large to broadcast."""
    if request.param == "bucketed":
        for module in (extracts, feed):
            monkeypatch.setattr(
                module, "fixed_table", partial(fixed_table, max_bytes=0)
            )


def make_message(update_id, ipp, family_name=None, birth=None, kind="upsert", delay=0):
    """Build a change message with an event time `update_id` minutes after noon."""
    changed_at = NOON + timedelta(minutes=update_id)
    sent_at = changed_at + timedelta(seconds=delay)
    return (
        update_id,
        changed_at,
        sent_at,
        "nord",
        kind,
        ipp,
        family_name,
        None,
        '["Ana"]',
        birth,
    )


@pytest.mark.usefixtures("fixed_tables")
def test_older_response_does_not_override_objection(spark, inbox, crash, tmp_path):
    table = "opposition_recherche"
    redirects_df = make_df(spark, [("2", "1")], REDIRECT_SCHEMA)
    live_table = extracts.build_opposition_register(
        inbox.stream(table), redirects_df, str(tmp_path)
    )
    inbox.send(table, ("2", "oui", "2024-01-01"), (" ", "oui"))
    live_table.catch_up()
    assert collect_tuples(live_table.read()) == [("1", True, date(2024, 1, 1), 1)]
    inbox.send(
        table, ("1", "non", "2010-01-01"), ("1", "?", "2025-01-01"), (None, "non")
    )
    crash(live_table)
    live_table.catch_up()
    assert collect_tuples(live_table.read()) == [("1", True, date(2024, 1, 1), 3)]
    quarantined = collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert_same_rows(quarantined, [(" ", "oui", None), (None, "non", None)])


def test_every_address_row_is_counted_or_quarantined(spark, tables, inbox, tmp_path):
    redirects_df = make_df(spark, [], REDIRECT_SCHEMA)
    live_table = extracts.build_address_table(
        inbox.stream("adresses"), redirects_df, str(tmp_path)
    )
    for _ in range(2):
        inbox.send("adresses", *tables["adresses"])
        live_table.catch_up()
    accepted_count = sum(row[-1] for row in collect_tuples(live_table.read()))
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert accepted_count + quarantined_count == 2 * len(tables["adresses"])


def test_only_newer_upsert_restores_deleted_record(inbox, tmp_path):
    live_table = feed.track_latest_records(inbox.stream(MESSAGES_TABLE), str(tmp_path))
    for message, expected in [
        (make_message(1, "7", "Aune"), [("7", "AUNE")]),
        (make_message(3, " 7", kind="delete"), []),
        (make_message(2, "7", "Brel"), []),
        (make_message(4, "7", "Cyr"), [("7", "CYR")]),
    ]:
        inbox.send(MESSAGES_TABLE, message)
        live_table.catch_up()
        assert (
            collect_tuples(live_table.read().select("ipp", "family_name")) == expected
        )


def test_messages_are_deduplicated_regardless_of_lateness(inbox, crash, tmp_path):
    live_table = feed.track_hourly_quality(inbox.stream(MESSAGES_TABLE), str(tmp_path))
    first = make_message(1, None, delay=3601)
    year_later = make_message(365 * 24 * 60, "7", delay=3600)
    inbox.send(MESSAGES_TABLE, first, year_later)
    crash(live_table)
    inbox.send(MESSAGES_TABLE, first, make_message(59, "7", birth="hier"))
    live_table.catch_up()
    expected = [(NOON, "nord", 2, 1, 1, 1), (NOON + timedelta(365), "nord", 1, 0, 0, 0)]
    assert_same_rows(collect_tuples(live_table.read()), expected)


@pytest.mark.usefixtures("fixed_tables")
def test_duplicate_patient_alert_is_raised_once(spark, inbox, crash, tmp_path):
    known_patients_df = make_df(
        spark,
        [(ipp, "AUNE", "ANA", date(1980, 1, 1)) for ipp in "123"],
        "canonical_ipp string, family_name string, first_given string, birth_date date",
    )
    redirects_df = make_df(spark, [("8", "1")], REDIRECT_SCHEMA)
    live_table = feed.build_duplicate_alerts(
        inbox.stream(MESSAGES_TABLE),
        known_patients_df,
        redirects_df,
        SNAPSHOT_SETTINGS,
        str(tmp_path),
    )
    new_ipp_message, redirected_message = (
        make_message(n, str(n), "Aune", "1980-01-01") for n in (7, 8)
    )
    inbox.send(MESSAGES_TABLE, new_ipp_message, new_ipp_message)
    live_table.catch_up()
    inbox.send(MESSAGES_TABLE, new_ipp_message, redirected_message)
    crash(live_table)
    live_table.catch_up()
    assert_same_rows(
        collect_tuples(live_table.read()), [(7, "7", 3, "1"), (8, "1", 2, "2")]
    )


def test_late_update_retracts_overwrite_alert(inbox, crash, tmp_path):
    live_table = feed.build_overwrite_alerts(
        inbox.stream(MESSAGES_TABLE), str(tmp_path)
    )
    inbox.send(MESSAGES_TABLE, make_message(1, "7", "Aune", "1980-01-01"))
    inbox.send(MESSAGES_TABLE, make_message(5, "7", "Brel", "1990-01-01"))
    live_table.catch_up()
    assert collect_tuples(
        live_table.read().select("update_id", "previous_update_id")
    ) == [(5, 1)]
    inbox.send(MESSAGES_TABLE, make_message(3, "7", "Brel", "1970-01-01"))
    crash(live_table)
    live_table.catch_up()
    assert collect_tuples(
        live_table.read().select("update_id", "previous_update_id")
    ) == [(3, 1)]


def test_long_running_stream_preserves_state_across_snapshots(
    spark, inbox, tmp_path, configure
):
    configure({BUCKETS_SETTING: 1})
    table = "opposition_recherche"
    redirects_df = make_df(spark, [], REDIRECT_SCHEMA)
    live_table = extracts.build_opposition_register(
        inbox.stream(table), redirects_df, str(tmp_path)
    )
    register_query, quarantine_query = live_table.start(processingTime="0 seconds")
    quarantine_query.stop()
    try:
        for i in range(18):
            inbox.send(table, (str(i % 2), "O"))
            register_query.processAllAvailable()
    finally:
        register_query.stop()
    assert_same_rows(
        collect_tuples(live_table.read()), [("0", True, None, 9), ("1", True, None, 9)]
    )
    assert len(list(tmp_path.glob("register/snapshots/batch=*"))) == 2


def test_replay_is_idempotent(spark, tmp_path):
    input_dir = write_tables(tmp_path, opposition_recherche=[("1", "O")] * 4)
    for _ in range(2):
        register_df = jobs.stream_latest_opposition(
            spark, input_dir, f"{tmp_path}/live"
        )
        assert collect_tuples(register_df) == [("1", True, None, 4)]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    live_table = extracts.ingest_landed_files(
        spark, f"{tmp_path}/landing", f"{tmp_path}/live"
    )
    for i, modified_at in enumerate([NOON, NOON - timedelta(400)]):
        path = tmp_path / "landing" / "patients" / f"{i}.csv"
        path.write_text(f"ipp\n{i}\n")
        os.utime(path, (modified_at.timestamp(),) * 2)
        live_table.catch_up()
    assert_same_rows(collect_tuples(live_table.read().select("ipp")), [("0",), ("1",)])


def test_landed_files_are_loaded_exactly_once(spark, tables, tables_dir, tmp_path):
    received_dates = {
        file_id: received_at.date()
        for file_id, _, received_at, _ in tables["extract_files"]
    }
    records = list(parse_delivered_records(tables["extract_files"]))
    daily_loads = defaultdict(list)
    for file_id, extract, cells in records:
        daily_loads[extract, received_dates[file_id]].append(
            (file_id, (cells[0] or "").strip(" "))
        )
    expected = []
    for key, rows in daily_loads.items():
        file_ids, ipps = map(set, zip(*rows))
        expected.append((*key, len(file_ids), len(rows), len(ipps - {""})))
    assert_same_rows(
        collect_tuples(jobs.stream_extract_files(spark, tables_dir, str(tmp_path))),
        expected,
    )
    stored_records = [
        (file_id, extract, cells)
        for extract in {extract for extract, _ in daily_loads}
        for file_id, _, *cells in collect_tuples(
            spark.read.parquet(f"{tmp_path}/{extract}")
        )
    ]
    assert_same_rows(stored_records, records)
