"""Incremental processing of deliveries: compute document changes and merge them into a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, when

from chartfold.functions.text import trimmed
from chartfold.layouts import DOCUMENT_SCHEMA, REGISTER
from chartfold.operators.joins import BloomFilter, lookup
from chartfold.plans.core.consolidation import PERSON_KEY, Consolidation, clean_extracts
from chartfold.plans.core.document import with_json
from chartfold.plans.core.register import clean_entries, filter_retirements
from chartfold.plans.deliveries.rebuilding import (
    CLEAN_ROW_SCHEMA,
    clean_stacked_rows,
    contenders,
    rebuild_documents,
    get_rebuild_scope,
)
from chartfold.settings import Settings
from chartfold.sinks.batches import DELETED_COLUMN, AppendTable, KeyedTable
from chartfold.sources.delivered_files import parse_delivered_rows
from chartfold.sources.extracts import Extracts
from chartfold.workspace import checkpoint, checkpoint_with_total

_DOCUMENT_SCHEMA = "canonical_ipp string, patient_json string"
_RETIREMENT_SCHEMA = "ipp string, successor string"

# Rows and documents are written right after a shuffle, by tasks large enough to fill this many files.
_FILES_PER_TASK = 32


def compare_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` document, with any changed fields."""
    before = old.select(
        col("canonical_ipp").alias("old_ipp"), col("patient").alias("before")
    )
    joined = new.join(before, col("canonical_ipp").eqNullSafe(col("old_ipp")), "full")
    changed_fields = [
        when(~col("patient")[field].eqNullSafe(col("before")[field]), field)
        for field in DOCUMENT_SCHEMA.fieldNames()
    ]
    change_kind = (
        when(isnull("before"), "added")
        .when(isnull("patient"), "removed")
        .otherwise("changed")
    )
    return with_json(joined.filter("NOT patient <=> before")).select(
        coalesce("canonical_ipp", "old_ipp").alias("canonical_ipp"),
        change_kind.alias("change_kind"),
        when(change_kind == "changed", concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        "patient_json",
    )


def compute_document_changes(
    snapshot: Extracts, files: DataFrame, settings: Settings
) -> DataFrame:
    """Compute how delivered files change the snapshot's documents, building only affected ones.

    Rows are filtered and deduplicated with `contenders` before any shuffle by IPP, so the many
    rows of a catch-all IPP never skew a single task.
    """
    new_rows = checkpoint(contenders(clean_stacked_rows(parse_delivered_rows(files))))
    entries = clean_entries(snapshot[REGISTER])
    retirements = filter_retirements(entries.union(new_rows.select(*entries.columns)))
    scope = get_rebuild_scope(
        new_rows, lambda keys: lookup(retirements, keys, keys.columns, "left_semi")
    )
    snapshot_rows = snapshot.stacked().withColumn("ipp", trimmed("ipp"))
    before = checkpoint(
        contenders(
            clean_stacked_rows(BloomFilter(scope, ["ipp"]).narrowed(snapshot_rows))
        )
    )
    after = before.unionByName(new_rows)
    return compare_documents(
        rebuild_documents(scope, before, settings),
        rebuild_documents(scope, after, settings),
    )


class DocumentStore:
    """An incrementally updated document store that matches a full rebuild after every batch.

    Each batch's deduplicated rows are stored too, since a retirement can reassign a row of any age.
    Every row is therefore cleaned only once, on ingestion. Rows are bucketed by IPP, and
    retirements also by their principal, so a batch reads only the relevant buckets.
    Unaffected documents are never recomputed, so a store must always be opened with the same
    settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings,
        snapshot_every: int = 32,
    ):
        self._settings = settings
        self._rows = AppendTable(
            spark,
            f"{path}/rows",
            CLEAN_ROW_SCHEMA,
            ["ipp"],
            contenders,
            snapshot_every,
            _FILES_PER_TASK,
        )
        self._feeders = AppendTable(
            spark, f"{path}/feeders", _RETIREMENT_SCHEMA, ["successor"]
        )
        self._files = AppendTable(
            spark, f"{path}/applied_files", "file_id bigint", ["file_id"]
        )
        self._documents = KeyedTable(
            spark,
            f"{path}/documents",
            _DOCUMENT_SCHEMA,
            PERSON_KEY,
            snapshot_every,
            _FILES_PER_TASK,
        )

    def documents(self) -> DataFrame:
        """Return the current `canonical_ipp` and `patient_json` of every patient."""
        return self._documents.read()

    def applied_files(self) -> DataFrame:
        """Return the `file_id` of every file that `deliver` has merged."""
        return self._files.read()

    def apply(self, batch_id: int, stacked_rows: DataFrame) -> None:
        """Append a batch of cleaned rows, then upsert or delete the affected documents."""
        new_rows = self._rows.append(batch_id, contenders(stacked_rows))
        self._feeders.append(batch_id, filter_retirements(new_rows))
        if self._documents.last_batch(before=batch_id) is None:
            full_build = Consolidation(Extracts.unstacked(new_rows), self._settings)
            self._documents.merge(
                batch_id, full_build.with_measured_redirects().documents
            )
            return

        def lookup_retirements(keys: DataFrame) -> DataFrame:
            table = self._rows if "ipp" in keys.columns else self._feeders
            return filter_retirements(table.matching(keys, before=batch_id + 1))

        scope = get_rebuild_scope(new_rows, lookup_retirements)
        rows = self._rows.covering(scope, before=batch_id + 1)
        changes = with_json(rebuild_documents(scope, rows, self._settings))
        self._documents.merge(
            batch_id, changes.withColumn(DELETED_COLUMN, isnull("patient"))
        )

    def start(self, snapshot: Extracts) -> None:
        """Initialize the store from raw extracts. Does nothing if it is already initialized."""
        if self._files.last_batch() is None:
            self.apply(0, clean_extracts(snapshot).stacked())
            self._files.append(0, self.applied_files())

    def deliver(self, files: DataFrame) -> int:
        """Merge the files not yet applied as one batch, and return their count.

        Files are marked as applied last, so an interrupted batch is reprocessed on the next run.
        """
        pending_files, file_count = checkpoint_with_total(
            files.join(self.applied_files(), "file_id", "anti")
        )
        if file_count:
            last_batch_id = self._files.last_batch()
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
            self.apply(
                batch_id, clean_stacked_rows(parse_delivered_rows(pending_files))
            )
            self._files.append(batch_id, pending_files)
        return file_count
