"""Compare identity jobs that have no plain SQL reference against brute-force results."""

from itertools import combinations

from chartfold.plans.identity import jobs
from tests.brute_force import trigram_similarity
from tests.support import (
    run_reference_sql,
    collect_tuples,
)


def test_approx_similar_patients_has_high_recall(spark, tables_dir):
    text_by_ipp = {
        row[
            "canonical_ipp"
        ]: f"{row['family_name']} {row['first_given']} {row['birth_date']}"
        for row in run_reference_sql("keyed_patients", tables_dir)
    }
    ipp_pairs = combinations(sorted(text_by_ipp), 2)
    scored_pairs = [
        (a, b, trigram_similarity(text_by_ipp[a], text_by_ipp[b])) for a, b in ipp_pairs
    ]
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}
    actual = collect_tuples(jobs.approx_similar_patients(spark, tables_dir))
    assert {pair for pair in expected if pair[2] == 1} < set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)
