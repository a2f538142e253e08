"""Check sketch estimates against exact results, within their documented error bounds."""

import math
import re
from collections import Counter, defaultdict

import pytest

from chartfold.plans.quality import jobs
from tests.brute_force import fold_text
from tests.support import run_reference_sql, read_table_rows, collect_tuples


@pytest.fixture(params=["awkward", "large"])
def folder(request, tables_dir, data_dir):
    """Return the path to small edge-case tables, or to tables that exceed sketch capacity."""
    return tables_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    approx_stats = {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.approx_distinct_values(spark, folder))
    }
    exact_stats = run_reference_sql("column_quality_report", folder)
    assert len(approx_stats) == len(exact_stats) == 23
    for column in exact_stats:
        value_count, estimate = approx_stats[
            column["table_name"], column["column_name"]
        ]
        assert (
            value_count
            == column["row_count"] - column["null_count"] - column["blank_count"]
        )
        assert estimate == pytest.approx(column["distinct_count"], rel=0.05, abs=2)


def test_reports_frequent_values_and_excludes_rare_values(spark, folder):
    actual = collect_tuples(jobs.approx_frequent_values(spark, folder))
    addresses, patients = (
        read_table_rows(folder, name) for name in ("adresses", "patients")
    )
    for column, rows, index in [
        ("ipp", addresses, 0),
        ("code_postal", addresses, 2),
        ("nom_naissance", patients, 1),
        ("date_naissance", patients, 4),
    ]:
        counts = Counter(filter(None, (fold_text(row[index]) for row in rows)))
        total = counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        assert {
            value for value in counts if counts[value] >= 0.005 * total
        } <= reported.keys()
        for value, stats in reported.items():
            assert counts[value] >= 0.0025 * total
            assert stats == (pytest.approx(counts[value], abs=0.001 * total), total)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, tables, tables_dir):
    delays_by_site = defaultdict(list)
    for _, changed_at, sent_at, site in {row[:4] for row in tables["patient_updates"]}:
        delays_by_site[site].append((sent_at - changed_at).total_seconds())
    actual = collect_tuples(jobs.approx_feed_delay_quantiles(spark, tables_dir))
    assert len(actual) == 3 * len(delays_by_site)
    for site, percentile, count, delay in actual:
        min_rank = max(math.floor(count * (percentile - 0.5) / 100), 1)
        max_rank = math.ceil(count * (percentile + 0.5) / 100)
        assert count == len(delays_by_site[site])
        assert delay in sorted(delays_by_site[site])[min_rank - 1 : max_rank]
