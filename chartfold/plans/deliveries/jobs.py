"""Jobs that validate, load and merge delivered files and change messages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, to_date

from chartfold.layouts import EXTRACT_COLUMNS, PATIENTS
from chartfold.operators.grouping import pick_first
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation
from chartfold.plans.core.records import RECORD_FIELDS, clean_records, record_ranking
from chartfold.plans.core.register import with_canonical
from chartfold.plans.deliveries.audit import audit_delivered_files, find_ragged_records
from chartfold.plans.deliveries.drift import compute_format_drift
from chartfold.plans.deliveries.incremental import (
    DocumentStore,
    compute_document_changes,
)
from chartfold.plans.deliveries.messages import (
    apply_messages,
    get_current_records,
    has_record_number,
    build_identity_versions,
    to_stored_records,
)
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sinks.publication import Publication
from chartfold.sinks.tables import OverwriteTable, store_table
from chartfold.sources.delivered_files import (
    parse_delivered_rows,
    land_files,
    read_landed_extracts,
    read_landed_records,
)
from chartfold.sources.extracts import Extracts
from chartfold.sources.published import read_json_lines
from chartfold.sources.tables import read_table, read_extracts
from chartfold.workspace import new_folder_path, run_concurrently


def _populate_landing_dir(spark: SparkSession, tables_dir: str) -> str:
    landing_dir = new_folder_path(spark, "landing")
    land_files(read_table(spark, tables_dir, "extract_files"), landing_dir)
    return landing_dir


def read_extract_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into one table per extract, using each file's own header.

    Returns every loaded record with its file ID and its `cells` in the extract's column order.
    """
    output_dir = output_dir or new_folder_path(spark, "loaded")
    landing_dir = _populate_landing_dir(spark, tables_dir)

    def load_extract(name: str) -> DataFrame:
        return store_table(
            read_landed_records(spark.read, landing_dir, name), f"{output_dir}/{name}"
        )

    tables = Extracts(load_extract).opened(spark)
    return tables.union_of(
        lambda name, df: df.select(
            "file_id",
            lit(name).alias("extract_name"),
            array(*EXTRACT_COLUMNS[name]).alias("cells"),
        )
    )


def audit_extract_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing and unknown columns, ragged records and duplicate deliveries per file.

    The ragged records themselves are written to a quarantine table.
    """
    output_dir = output_dir or new_folder_path(spark, "audit")
    files = read_table(spark, tables_dir, "extract_files")
    return audit_delivered_files(
        files, store_table(find_ragged_records(files), f"{output_dir}/quarantine")
    )


def delivery_drift_report(
    spark: SparkSession,
    tables_dir: str,
    max_distance: float = 0.2,
    min_records: int = 100,
) -> DataFrame:
    """Compare each day's deliveries with the loaded extracts to detect format drift."""
    received_day = to_date("received_at").alias("received_day")
    delivered = parse_delivered_rows(
        read_table(spark, tables_dir, "extract_files"), keep=[received_day]
    )
    has_drifted = (col("distance") > max_distance) & (
        col("record_count") >= min_records
    )
    report = compute_format_drift(delivered, read_extracts(spark, tables_dir))
    return report.withColumn("drifted", has_drifted.eqNullSafe(True))


def consolidate_extract_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Run the full consolidation from landed files only, with multiple files per extract."""
    consolidation = Consolidation.of_extracts(
        read_landed_extracts(spark, _populate_landing_dir(spark, tables_dir)), settings
    )
    output_dir = output_dir or new_folder_path(spark, "published")
    publication = Publication(spark, output_dir, settings.sample_size)
    publication.publish(lambda: consolidation.with_measured_redirects().documents)
    return publication.documents().drop("patient")


def merge_deliveries(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
    batch_cutoffs: Sequence[date] = (date(2026, 1, 10), date(2026, 1, 20)),
) -> DataFrame:
    """Store the snapshot's documents, then merge the delivered files into them batch by batch.

    Each date in `batch_cutoffs` batches the files received before it, and a final batch takes the
    rest. A rerun on the same `output_dir` merges only the files not yet applied.
    """
    store = DocumentStore(
        spark, output_dir or new_folder_path(spark, "documents"), settings
    )
    store.start(read_extracts(spark, tables_dir))
    files = read_table(spark, tables_dir, "extract_files")
    for cutoff in batch_cutoffs:
        store.deliver(files.filter(col("received_at") < cutoff))
    store.deliver(files)
    return store.documents()


def document_changes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = SNAPSHOT_SETTINGS,
) -> DataFrame:
    """Publish, as JSON Lines, the documents that the delivered files add, remove or change."""
    path = f"{output_dir or new_folder_path(spark, 'changes')}/changes_jsonl"
    files = read_table(spark, tables_dir, "extract_files")
    changes = compute_document_changes(
        read_extracts(spark, tables_dir), files, settings
    )
    changes.write.json(path, mode="overwrite")
    return read_json_lines(spark, path, changes.schema)


def upsert_patient_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge change messages into the stored records and reselect each patient's best record.

    The first run on an `output_dir` stores the patients extract, and every run merges into that
    table. Deletes are kept as tombstones, so an older message in a later batch cannot restore a
    record. Messages without an IPP are added to a quarantine table unless already present.
    """
    output_dir = output_dir or new_folder_path(spark, "records")
    consolidation = Consolidation.of_tables(spark, tables_dir)
    messages = read_table(spark, tables_dir, "patient_updates")

    def merge_messages() -> DataFrame:
        table = OverwriteTable(spark, output_dir, PATIENTS)
        stored = table.started_with(
            lambda: to_stored_records(read_table(spark, tables_dir, PATIENTS))
        )
        return get_current_records(table.replace(apply_messages(stored, messages)))

    def quarantine_invalid_messages() -> None:
        quarantine = OverwriteTable(spark, output_dir, "quarantine")
        existing_invalid = quarantine.started_with(lambda: messages.limit(0))
        new_invalid = messages.filter(~has_record_number()).join(
            existing_invalid, "update_id", "anti"
        )
        quarantine.replace(existing_invalid.unionByName(new_invalid))

    merged, _ = run_concurrently(spark, [merge_messages, quarantine_invalid_messages])
    records = with_canonical(
        clean_records(merged, "from_update"), consolidation.redirects
    )
    best_records = pick_first(records, PERSON_KEY, record_ranking())
    return best_records.select("ipp", *PERSON_KEY, *RECORD_FIELDS, "from_update")


def patient_identity_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each IPP's identity versions with their validity periods (SCD Type 2)."""
    versions = build_identity_versions(read_table(spark, tables_dir, "patient_updates"))
    return store_table(
        versions, f"{output_dir or new_folder_path(spark, 'history')}/identity_history"
    )
