"""The change data capture (CDC) feed: each message replaces or deletes the record of one IPP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from chartfold.functions.ranking import Ranking, smallest
from chartfold.functions.text import trimmed
from chartfold.layouts import EXTRACT_COLUMNS, PATIENTS, TABLE_SCHEMAS
from chartfold.operators.joins import lookup
from chartfold.operators.sequences import with_sequence_columns
from chartfold.plans.core.records import clean_records

# Ordering columns: the message with the greater values is the later edit.
EDIT_ORDER = ("changed_at", "update_id")

# A stored record is a raw patient row plus the metadata of its source message, if any.
_LAST_EDIT_COLUMNS = (*EDIT_ORDER, "change_type")
STORED_RECORD_SCHEMA = StructType(
    [
        TABLE_SCHEMAS["patient_updates"][name]
        for name in (*EXTRACT_COLUMNS[PATIENTS], *_LAST_EDIT_COLUMNS)
    ]
)

_TRACKED_COLUMNS = ("family_name", "birth_date", "gender")


def is_delete() -> Column:
    """Check whether a message is a delete. All other change types carry the full new record."""
    return col("change_type") == "delete"


def has_record_number() -> Column:
    """Check whether a raw row has a non-blank `ipp`."""
    return trimmed("ipp").isNotNull()


def delay_seconds() -> Column:
    """Return the seconds from `changed_at` to `sent_at`. Clock skew can make this negative."""
    return (col("sent_at") - col("changed_at")).cast("decimal(20,6)").cast("double")


def oldest_first() -> Ranking:
    """Return the ranking that sorts edits chronologically."""
    return [smallest(name) for name in EDIT_ORDER]


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each trimmed `ipp`, from a batch or streaming DataFrame."""
    payload_cols = [
        name for name in messages.columns if name not in ("ipp", *EDIT_ORDER)
    ]
    return (
        messages.filter(has_record_number())
        .groupBy(trimmed("ipp").alias("ipp"))
        .agg(F.max(struct(*EDIT_ORDER, *payload_cols)).alias("last"))
        .select("ipp", "last.*")
    )


def to_stored_records(patients: DataFrame) -> DataFrame:
    """Convert raw patient rows to `STORED_RECORD_SCHEMA`, with null message metadata."""
    null_metadata = {
        name: lit(None).cast(STORED_RECORD_SCHEMA[name].dataType)
        for name in _LAST_EDIT_COLUMNS
    }
    return patients.withColumns(null_metadata)


def apply_messages(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert messages, which may arrive out of order, into a `STORED_RECORD_SCHEMA` table.

    An IPP with any messages keeps exactly one row: its latest message, even if that is a delete.
    """
    from_update = isnotnull("update_id")
    latest_messages = get_latest_messages(
        stored.filter(from_update).unionByName(messages.select(*stored.columns))
    )
    changed_ipps = latest_messages.select(col("ipp").alias("number"))
    snapshot_rows = stored.filter(~from_update).withColumn("number", trimmed("ipp"))
    return (
        lookup(snapshot_rows, changed_ipps, ["number"], "left_anti")
        .drop("number")
        .unionByName(latest_messages)
    )


def get_current_records(stored: DataFrame) -> DataFrame:
    """Return the non-deleted stored records as raw patient rows with a `from_update` flag."""
    from_update = isnotnull("update_id")
    return stored.filter(~(from_update & is_delete())).select(
        *EXTRACT_COLUMNS[PATIENTS], from_update.alias("from_update")
    )


def build_identity_versions(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per IPP, collapsing consecutive messages with the same state."""
    edits = clean_records(
        messages.filter(has_record_number()), *EDIT_ORDER, is_delete().alias("deleted")
    )
    state = struct(
        "deleted",
        *(when(~col("deleted"), col(name)).alias(name) for name in _TRACKED_COLUMNS)
    )
    states = edits.select("ipp", *EDIT_ORDER, state.alias("state")).distinct()
    state_changes = (
        with_sequence_columns(states, ["ipp"], oldest_first(), carry=["state"])
        .filter("NOT state <=> previous.state")
        .select(
            "ipp",
            "state",
            "changed_at",
            col("position").alias("message_no"),
            (col("group_size") + 1).alias("end_no"),
        )
    )
    versions = with_sequence_columns(
        state_changes,
        ["ipp"],
        [smallest("message_no")],
        carry=["changed_at", "message_no"],
    )
    return versions.select(
        "ipp",
        col("position").cast("int").alias("version_no"),
        "state.*",
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        (coalesce("following.message_no", "end_no") - col("message_no")).alias(
            "message_count"
        ),
    )
