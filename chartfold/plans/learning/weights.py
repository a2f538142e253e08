"""Fellegi-Sunter match weights, estimated from unlabelled pairs by expectation-maximisation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartfold.functions.codes import nullify_unknown_gender
from chartfold.plans.core.records import first_given
from chartfold.plans.learning.matching import with_both
from chartfold.sources.tables import create_constant_table

COMPARISON_FIELDS = ("family_name", "first_given", "birth_date", "gender")

_START_SHARE, _START_M, _START_U = 0.5, 0.9, 0.1
_PROBABILITY_BOUNDS = (0.000001, 0.999999)


def count_agreement_patterns(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Count pairs by agreement pattern over `COMPARISON_FIELDS`, skipping any missing a record."""
    values = records.withColumns(
        {"first_given": first_given(), "gender": nullify_unknown_gender("gender")}
    )
    agreements = [
        (col(f"{f}_a") == col(f"{f}_b")).eqNullSafe(True).alias(f)
        for f in COMPARISON_FIELDS
    ]
    return (
        with_both(pairs, values.select("id", *COMPARISON_FIELDS), "inner")
        .groupBy(*agreements)
        .count()
    )


def estimate_match_weights(patterns: DataFrame, iterations: int) -> DataFrame:
    """Estimate each field's agreement rate among matches (`m_agree`) and non-matches (`u_agree`).

    The sixteen pattern counts are sufficient statistics, so the data is read only once,
    regardless of the number of iterations.
    """
    table = np.array(patterns.collect(), dtype=float).reshape(
        -1, len(COMPARISON_FIELDS) + 1
    )
    agreements, counts = table[:, :-1], table[:, -1]
    prior, m, u = (
        _START_SHARE,
        np.full(len(COMPARISON_FIELDS), _START_M),
        np.full(len(COMPARISON_FIELDS), _START_U),
    )
    for _ in range(iterations if counts.size else 0):
        p_match = prior * np.where(agreements, m, 1 - m).prod(axis=1)
        p_non_match = (1 - prior) * np.where(agreements, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        prior = np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS)
        m, u = (
            np.clip(n @ agreements / n.sum(), *_PROBABILITY_BOUNDS)
            for n in (matches, non_matches)
        )
    return create_constant_table(
        patterns.sparkSession,
        [(*row, prior) for row in zip(COMPARISON_FIELDS, m, u)],
        "field_name string, m_agree double, u_agree double, match_share double",
    )
