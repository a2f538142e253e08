"""Check that accepted and quarantined rows reconcile with each job's input."""

from hashlib import sha256

from chartfold.layouts import EXTRACT_COLUMNS
from chartfold.plans.partners.jobs import read_partner_documents
from chartfold.plans.quality.jobs import (
    quarantine_lost_values,
    validate_patient_documents,
)
from chartfold.plans.research.cohort import compute_cohort_changes
from chartfold.plans.research.jobs import research_store_withdrawals
from chartfold.sinks.tables import ACCEPTED_PARTITION, QUARANTINE_PARTITION
from tests.support import (
    assert_same_rows,
    read_parquet_rows,
    collect_tuples,
)


def test_every_row_is_accepted_or_quarantined(spark, tables, tables_dir, tmp_path):
    quarantine_lost_values(spark, tables_dir, str(tmp_path))
    for table, columns in EXTRACT_COLUMNS.items():
        accepted, quarantined = (
            read_parquet_rows(tmp_path / table / partition)
            for partition in (ACCEPTED_PARTITION, QUARANTINE_PARTITION)
        )
        assert all(row["faults"] for row in quarantined) and not any(
            row["faults"] for row in accepted
        )
        assert_same_rows(
            [[row[name] for name in columns] for row in accepted + quarantined],
            tables[table],
        )


def test_invalid_partner_lines_are_quarantined_unchanged(
    spark, tables, tables_dir, tmp_path
):
    lines_df = read_partner_documents(spark, tables_dir, str(tmp_path))
    valid_lines = dict(
        collect_tuples(lines_df.filter("status = 'ok'").select("line_id", "doc_id"))
    )
    output_dir = tmp_path / "partner_documents"
    accepted = read_parquet_rows(output_dir / ACCEPTED_PARTITION)
    quarantined = read_parquet_rows(output_dir / QUARANTINE_PARTITION)
    assert {row["line_id"]: row["document"]["id"] for row in accepted} == valid_lines
    assert_same_rows(
        [(row["line_id"], row["json_text"]) for row in quarantined],
        [
            (line_id, text)
            for line_id, *_, text in tables["partner_documents"]
            if line_id not in valid_lines
        ],
    )
