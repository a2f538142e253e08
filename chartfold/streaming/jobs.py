"""Jobs that populate a live table by replaying stored tables, and return its final rows.

The input is replayed in chunks, and the queries are stopped and restarted from their checkpoints
between chunks. To consume a real source instead, pass its stream to the functions in
`streaming.extracts` and `streaming.feed`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, to_date

from chartfold.functions.text import trimmed
from chartfold.layouts import ADDRESSES, ANSWERS
from chartfold.plans.core.consolidation import Consolidation
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sources.extracts import Extracts
from chartfold.streaming import extracts, feed
from chartfold.streaming.replay import Replay

_MESSAGES_TABLE = "patient_updates"


def stream_patient_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Incrementally update the patient documents from the four extract streams."""
    replay = Replay(spark, tables_dir, output_dir)
    return replay.feed(
        extracts.documents(spark, Extracts(replay.stream), settings, replay.folder)
    )


def stream_extract_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each landed CSV file exactly once, and return load counts per extract and day."""
    replay = Replay(spark, tables_dir, output_dir)
    records = replay.feed_files(
        extracts.ingest_landed_files(spark, replay.landing_dir, replay.folder)
    )
    return records.groupBy(
        "extract_name", to_date("received_at").alias("received_day")
    ).agg(
        count_distinct("file_id").alias("file_count"),
        count("*").alias("record_count"),
        count_distinct(trimmed("ipp")).alias("number_count"),
    )


def stream_latest_opposition(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the opposition register, so that a new opt-out applies from the next batch."""
    replay = Replay(spark, tables_dir, output_dir)
    redirects = Consolidation.of_tables(spark, tables_dir).redirects
    live_table = extracts.build_opposition_register(
        replay.stream(ANSWERS), redirects, replay.folder
    )
    return replay.feed(live_table)


def stream_address_intake(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of cleaned, deduplicated addresses, and quarantine invalid rows."""
    replay = Replay(spark, tables_dir, output_dir)
    redirects = Consolidation.of_tables(spark, tables_dir).redirects
    return replay.feed(
        extracts.build_address_table(replay.stream(ADDRESSES), redirects, replay.folder)
    )


def stream_patient_updates(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest record per patient number, despite duplicate and out-of-order messages."""
    replay = Replay(spark, tables_dir, output_dir)
    return replay.feed(
        feed.track_latest_records(replay.stream(_MESSAGES_TABLE), replay.folder)
    )


def stream_feed_quality(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count change messages per site and hour: total, late, no patient number and invalid date."""
    replay = Replay(spark, tables_dir, output_dir)
    return replay.feed(
        feed.track_hourly_quality(replay.stream(_MESSAGES_TABLE), replay.folder)
    )


def stream_duplicate_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Emit an alert when a message registers an existing patient under another number."""
    replay = Replay(spark, tables_dir, output_dir)
    consolidation = Consolidation.of_tables(spark, tables_dir, settings)
    live_table = feed.build_duplicate_alerts(
        replay.stream(_MESSAGES_TABLE),
        consolidation.keyed_patients,
        consolidation.redirects,
        settings,
        replay.folder,
    )
    return replay.feed(live_table)


def stream_overwrite_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an update appears to overwrite a record with another person's identity."""
    replay = Replay(spark, tables_dir, output_dir)
    return replay.feed(
        feed.build_overwrite_alerts(replay.stream(_MESSAGES_TABLE), replay.folder)
    )
