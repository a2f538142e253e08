"""Live tables built from the stream of change messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    nullif,
    struct,
    when,
    window,
    zeroifnull,
)

from chartfold.functions.dates import parsed_date
from chartfold.functions.ranking import smallest
from chartfold.functions.text import trimmed
from chartfold.operators.grouping import top_n_per_group
from chartfold.operators.joins import lookup, checkpoint_and_broadcast_if_small
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.consolidation import PERSON_KEY
from chartfold.plans.core.records import MATCH_KEY, clean_records, with_match_key
from chartfold.plans.core.register import with_canonical
from chartfold.plans.deliveries.messages import (
    EDIT_ORDER,
    delay_seconds,
    has_record_number,
    is_delete,
    get_latest_messages,
    oldest_first,
)
from chartfold.settings import Settings
from chartfold.sinks.batches import DELETED_COLUMN, AppendTable, KeyedTable, fixed_table
from chartfold.streaming.live import (
    LiveTable,
    create_foreach_batch_writer,
    upsert_stream,
)
from chartfold.workspace import checkpoint

_DUPLICATE_ALERT_SCHEMA = (
    "update_id bigint, canonical_ipp string, match_count bigint, first_match string"
)
_OVERWRITE_ALERT_SCHEMA = """
    update_id bigint, ipp string, changed_at timestamp_ntz, family_name string,
    previous_update_id bigint, previous_family_name string
"""


def track_latest_records(messages: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest cleaned record for each record number.

    Deletes stay in the query state as tombstones, so a late, older upsert cannot restore a record.
    """
    is_deleted = is_delete().alias(DELETED_COLUMN)
    latest_records = clean_records(
        get_latest_messages(messages), "update_id", "changed_at", is_deleted
    )
    live_table = upsert_stream(latest_records, ["ipp"], folder, "records")
    return live_table.with_quarantine(messages.filter(~has_record_number()), folder)


def track_hourly_quality(
    messages: DataFrame, folder: str, late_after_seconds: int = 3600
) -> LiveTable:
    """Maintain data quality metrics per site and hour of `changed_at`.

    Counts total messages, late messages, missing record numbers and unparseable birth dates.
    """
    has_invalid_birth_date = (
        trimmed("date_naissance").isNotNull() & parsed_date("date_naissance").isNull()
    )
    quality_flags = {
        "late_count": delay_seconds() > late_after_seconds,
        "no_number_count": ~has_record_number(),
        "bad_birth_count": has_invalid_birth_date,
    }
    hourly_counts = (
        messages.withColumns(quality_flags)
        .select("update_id", "changed_at", "site", *quality_flags)
        .dropDuplicates(["update_id"])
        .groupBy(window("changed_at", "1 hour")["start"].alias("hour_start"), "site")
        .agg(
            count("*").alias("message_count"),
            *(count_if(name).alias(name) for name in quality_flags),
        )
    )
    return upsert_stream(hourly_counts, ["hour_start", "site"], folder, "hourly_counts")


def _clean_upserts(messages: DataFrame) -> DataFrame:
    return clean_records(
        messages.filter(has_record_number() & ~is_delete()), *EDIT_ORDER
    )


def find_duplicate_matches(updates: DataFrame, keyed_patients: DataFrame) -> DataFrame:
    """Find updates that share a match key with patients under other record numbers.

    Adds the count of matching patients and their lowest record number. Patients are aggregated to
    one row per match key before the join, so a hot key does not cause join fan-out.
    """
    matched_patients = checkpoint(
        lookup(keyed_patients, updates, MATCH_KEY, "left_semi")
    )
    first_two = top_n_per_group(
        matched_patients, MATCH_KEY, [smallest("canonical_ipp")], 2, "place"
    )
    key_summaries = (
        first_two.groupBy(*MATCH_KEY)
        .agg(
            F.min("canonical_ipp").alias("first"),
            F.max("canonical_ipp").alias("second"),
        )
        .join(matched_patients.groupBy(*MATCH_KEY).count(), list(MATCH_KEY))
    )
    self_match_flags = matched_patients.withColumn("own", lit(1))
    return (
        lookup(
            lookup(updates, key_summaries, MATCH_KEY, "inner"),
            self_match_flags,
            [*PERSON_KEY, *MATCH_KEY],
        )
        .withColumns(
            {
                "match_count": col("count") - zeroifnull("own"),
                "first_match": coalesce(nullif("first", "canonical_ipp"), "second"),
            }
        )
        .filter("match_count > 0")
    )


def build_duplicate_alerts(
    messages: DataFrame,
    keyed_patients: DataFrame,
    redirects: DataFrame,
    settings: Settings,
    folder: str,
) -> LiveTable:
    """Build a live table with one alert per message that has another known patient's match key."""
    spark = messages.sparkSession
    alerts = AppendTable(
        spark, f"{folder}/alerts", _DUPLICATE_ALERT_SCHEMA, ["update_id"]
    )
    lookup_redirects = fixed_table(redirects, ["ipp"])
    lookup_patients = fixed_table(keyed_patients, MATCH_KEY)

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        updates = checkpoint_and_broadcast_if_small(
            with_canonical(batch.distinct(), lookup_redirects(batch))
        )
        matches = find_duplicate_matches(updates, lookup_patients(updates))
        existing_alerts = alerts.matching(updates, before=batch_id)
        alerts.append(batch_id, matches.join(existing_alerts, "update_id", "anti"))

    keyed_upserts = with_match_key(
        _clean_upserts(messages), settings.unknown_birth_date
    )
    writer = create_foreach_batch_writer(
        keyed_upserts.select("update_id", "ipp", *MATCH_KEY),
        folder,
        "alerts",
        process_batch,
    )
    return LiveTable(spark, [writer], alerts.read)


def compute_overwrite_alert_changes(
    existing_edits: DataFrame, new_edits: DataFrame
) -> DataFrame:
    """Return upserts for the alerts `new_edits` trigger and deletes for any they may invalidate.

    Only a new edit, or one that directly follows a new edit, can change alert status. Of the edits
    preceding a record number's earliest new edit, all but the last are dropped before any shuffle.
    """
    edit_order = struct(*EDIT_ORDER)
    earliest_new_edits = checkpoint_and_broadcast_if_small(
        new_edits.groupBy("ipp").agg(F.min(edit_order).alias("first_arrival"))
    )
    relevant_history = (
        lookup(existing_edits, earliest_new_edits, ["ipp"], "inner")
        .groupBy("ipp", when(edit_order >= col("first_arrival"), col("update_id")))
        .agg(max_by(struct(*existing_edits.columns), edit_order).alias("edit"))
        .select("edit.*")
    )
    edits = (
        relevant_history.withColumn("new", lit(False))
        .unionByName(new_edits.withColumn("new", lit(True)))
        .groupBy(*existing_edits.columns)
        .agg(bool_and("new").alias("new"))
    )
    lag_columns = ["update_id", "family_name", "birth_date", "new"]
    is_overwrite = expr(
        "family_name <> previous.family_name AND birth_date <> previous.birth_date"
    )
    return (
        with_sequence_columns(edits, ["ipp"], oldest_first(), carry=lag_columns)
        .filter(when(col("new"), is_overwrite).otherwise(col("previous.new")))
        .withColumns(
            {
                "previous_update_id": col("previous.update_id"),
                "previous_family_name": col("previous.family_name"),
                DELETED_COLUMN: ~is_overwrite.eqNullSafe(True),
            }
        )
    )


def build_overwrite_alerts(messages: DataFrame, folder: str) -> LiveTable:
    """Build a live table with one alert per edit that changes both family name and birth date.

    A late edit can fall between any two others, so the full edit history is retained. It is stored
    in a table because, in per-key state, a catch-all number's edits would all skew to one task.
    """
    spark = messages.sparkSession
    upserts = _clean_upserts(messages).select(
        "ipp", *EDIT_ORDER, "family_name", "birth_date"
    )
    edit_history = AppendTable(
        spark, f"{folder}/edits", upserts.schema.toDDL(), ["ipp"]
    )
    alerts = KeyedTable(
        spark, f"{folder}/alerts", _OVERWRITE_ALERT_SCHEMA, ["update_id"]
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        new_edits = checkpoint_and_broadcast_if_small(batch)
        edit_history.append(batch_id, new_edits)
        alerts.merge(
            batch_id,
            compute_overwrite_alert_changes(
                edit_history.matching(new_edits, before=batch_id), new_edits
            ),
        )

    return LiveTable(
        spark,
        [create_foreach_batch_writer(upserts, folder, "alerts", process_batch)],
        alerts.read,
    )
