"""Tests for research objections, cohort storage and release. All patient data is synthetic."""

import hashlib
from collections import Counter
from datetime import date, datetime

import pytest

from chartfold.plans.research import cohort, jobs
from tests.support import (
    assert_same_rows,
    read_parquet_rows_recursive,
    read_parquet_rows,
    collect_tuples,
    write_tables,
)

CATCH_ALL_IPP = "99999999999"


def pseudonym(ipp):
    return hashlib.sha256(f"study-1:{ipp}".encode()).hexdigest()


def test_response_from_another_patient_does_not_clear_warning(spark, tmp_path):
    redirects = [("1", "2"), ("2", "3"), ("5", "6"), ("6", "7"), ("8", CATCH_ALL_IPP)]
    input_dir = write_tables(
        tmp_path,
        patients=[("1", "Aune"), ("5", "Brel"), ("9", "Cyr")],
        identifiants_ipp=[
            *(
                (ipp, "DEPRECIE", principal_ipp, "2020-01-01")
                for ipp, principal_ipp in redirects
            ),
            ("1", "DEPRECIE", CATCH_ALL_IPP, "2010-01-01"),
            ("8", "DEPRECIE", "9", "2010-01-01"),
        ],
        opposition_recherche=[
            ("3", "O", "2021-01-01"),
            ("8", "N", "2025-01-01"),
            ("7", "O", "2021-01-01"),
            ("5", "N", "2022-01-01"),
        ],
    )
    objection = "3", date(2021, 1, 1), 6
    expected = [("2", *objection, "chain"), ("9", *objection, "cluster")]
    assert_same_rows(
        collect_tuples(jobs.objections_at_risk(spark, input_dir)), expected
    )


def test_withdrawal_persists_across_deliveries_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    def process_delivery(*records):
        csv_text = "\n".join(["ipp,opposition,date_recueil", *records])
        input_dir = write_tables(
            tmp_path / "tables",
            patients=[(ipp, "Aune") for ipp in "1234"],
            opposition_recherche=[("4", "O", "2020-01-01")],
            extract_files=[(1, "opposition_recherche", datetime(2026, 1, 9), csv_text)],
        )
        changes = collect_tuples(
            jobs.research_store_withdrawals(spark, input_dir, f"{tmp_path}/store")
        )
        return {change[:2] for change in changes}

    def raise_storage_error(*_):
        raise OSError("storage lost")

    assert process_delivery("1,O,2026-01-05") == {(pseudonym(1), "withdrawn")}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="storage lost"):
        patch.setattr(cohort, "after_changes", raise_storage_error)
        process_delivery("2,O,2026-01-06")
    late_records = "1,N,2026-01-04", "4,N,2026-01-07"
    assert process_delivery(*late_records) == {
        (pseudonym(2), "withdrawn"),
        (pseudonym(4), "admitted"),
    }
    assert process_delivery(*late_records) == set()
    stored_pseudonyms = {
        row.get("pseudonym") for row in read_parquet_rows_recursive(tmp_path / "store")
    }
    assert stored_pseudonyms == {None, pseudonym(3), pseudonym(4)}


def test_each_patient_is_released_at_finest_k_anonymous_level(spark, tmp_path):
    cases = [
        ("F", 1980, "01", (0, "female", False, 1980, 1980, "01")),
        ("F", 1980, "01", (0, "female", False, 1980, 1980, "01")),
        ("F", 1991, "01", (1, "female", False, 1990, 1999, "01")),
        ("F", 1999, "01", (1, "female", False, 1990, 1999, "01")),
        ("F", 1985, "01", (2, "female", False, 1980, 1989, "all")),
        ("F", 1986, "02", (2, "female", False, 1980, 1989, "all")),
        ("F", 1950, "01", (3, "female", False, None, None, "all")),
        ("F", None, "01", (3, "female", False, None, None, "all")),
        ("?", None, "x", (0, "unknown", False, None, None, "unknown")),
        ("?", None, "y", (0, "unknown", False, None, None, "unknown")),
        ("M", 1980, "01", (None,) * 6),
    ]
    keyed_cases = [(str(index), *case) for index, case in enumerate(cases)]
    input_dir = write_tables(
        tmp_path,
        patients=[
            (ipp, "A", None, None, f"{year}-06-01", sex)
            for ipp, sex, year, _, _ in keyed_cases
        ],
        adresses=[
            (ipp, "1 rue Haute", f"{area}100") for ipp, _, _, area, _ in keyed_cases
        ],
    )
    result_df = jobs.anonymise_research_cohort(
        spark, input_dir, str(tmp_path), least_group=2
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(pseudonym(ipp), *expected) for ipp, *_, expected in keyed_cases],
    )
    released = [tuple(row.values()) for row in read_parquet_rows(tmp_path / "released")]
    assert_same_rows(released, [expected for *_, expected in cases[:-1]])
    report = {
        row["release_level"]: row["count"]
        for row in read_parquet_rows(tmp_path / "report")
    }
    assert report == Counter(expected[0] for *_, expected in cases)
