"""Tests for applying review verdicts, purging and exporting. All patient data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from chartfold.plans.identity.jobs import apply_review_verdicts, purge_expired_patients
from tests.support import (
    assert_same_rows,
    read_parquet_rows,
    collect_tuples,
    write_tables,
)


def test_review_verdicts_deprecate_ipps_unless_conflicting(spark, tmp_path):
    verdicts = [
        (" 1", "4", True),
        ("5", "4", True),
        ("1", "3", False),
        ("4", "20", False),
        ("5", "6", None),
        ("5", "7", True),
        ("5", " ", True),
        ("20", "21", True),
        ("21", "100", True),
        ("100", "20", False),
    ]
    redirects = [("1", "2"), ("2", "3"), ("7", "99999999999")]
    input_dir = write_tables(
        tmp_path,
        reviewed_pairs=[
            (pair_id, *verdict) for pair_id, verdict in enumerate(verdicts)
        ],
        identifiants_ipp=[
            (ipp, "DEPRECIE", principal_ipp) for ipp, principal_ipp in redirects
        ],
        patients=[("1", "Aune", None, None, "1980-01-01"), ("5", "Aune")],
    )
    expected = [("3", "3", "keep"), ("4", "3", "retire"), ("5", "3", "retire")]
    expected += [(ipp, "100", "hold") for ipp in ("20", "21", "100")]
    assert_same_rows(
        collect_tuples(apply_review_verdicts(spark, input_dir, str(tmp_path))), expected
    )
    register_rows = [
        tuple(row.values()) for row in read_parquet_rows(tmp_path / "new_register_rows")
    ]
    assert_same_rows(
        register_rows, [(ipp, "DEPRECIE", "3", "2026-01-01") for ipp in "45"]
    )
    assert sorted(
        row["pair_id"] for row in read_parquet_rows(tmp_path / "held_groups")
    ) == [7, 8, 9]
