"""Test the document quality rules. All low-quality samples are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from chartfold.llm.logistic import Feature, fit_logistic, sigmoid
from chartfold.llm.quality import (
    drop_low_quality,
    learn_quality_rules,
    score_quality,
    with_statistics,
)
from chartfold.llm.rules import Condition, RuleEnsemble, fit_rule_ensemble, holds
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_typical_rows,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_final_plan,
    make_df,
    collect_tuples,
)

TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join([words[0]] * len(words)),
]
HAS_WORDS = RuleEnsemble(-2.0, {(Condition("words", True, 0.5),): 4.0})


def test_statistics_match_hand_computed_values(spark):
    df = make_df(spark, [("Go go go.\n#12 ab\n#12 ab",), ("",)], "text string")
    sample_stats, empty_stats = (
        row["statistics"] for row in collect_dicts(with_statistics(df, col("text")))
    )
    assert sample_stats == pytest.approx(
        {
            "words": 7,
            "characters_per_word": 23 / 7,
            "words_per_line": 7 / 3,
            "distinct_words": 5 / 7,
            "distinct_lines": 2 / 3,
            "short_words": 1,
            "stuttered_words": 0,
            "capitals": 1 / 23,
            "digits": 4 / 23,
            "stops": 1 / 23,
            "symbols": 2 / 23,
        }
    )
    assert set(empty_stats.values()) == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(500, 6))
    labels = (rng.random(500) < sigmoid(2 * values[:, 0] - values[:, 1])).astype(float)
    features = [Feature(np.arange(500), column) for column in values.T]
    bias, weights = fit_logistic(features, labels, np.ones(500), lasso=25.0)
    gradient = values.T @ (labels - sigmoid(bias + values @ weights))
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert gradient[:2] == pytest.approx([25, -25], abs=0.5)
    assert np.abs(gradient[2:]).max() <= 25


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    statistics = dict(zip("abc", np.random.default_rng(0).random((3, 1500))))
    labels = ((statistics["a"] > 0.5) & (statistics["b"] <= 0.4)).astype(int)
    model = fit_rule_ensemble(
        {name: x[:1000] for name, x in statistics.items()}, labels[:1000]
    )
    scores = sigmoid(
        model.bias + sum(w * holds(r, statistics) for r, w in model.weights.items())
    )
    assert len(model.weights) <= 25
    assert ((scores > 0.5) == labels)[1000:].mean() > 0.98
    assert " and " in str(model)

    df = make_df(spark, zip(*statistics.values()), "a double, b double, c double")
    spark_scores = collect_tuples(df.select(model.probability(struct("*"))))
    assert [score for (score,) in spark_scores] == pytest.approx(scores)


def test_learned_rules_classify_held_out_documents(spark):
    rng = random.Random(3)
    rows, labels = [], {}
    for doc_id, text in generate_typical_rows(600):
        labels[doc_id] = int(rng.random() < 0.8)
        format_line = " ".join if labels[doc_id] else rng.choice(TEXT_CORRUPTIONS)
        rows.append(
            (doc_id, "\n".join(format_line(line.split()) for line in text.splitlines()))
        )
    train_labels = [*list(labels.items())[:400], (None, 0), (1, None)]
    docs_df = documents(spark, rows + edge_case_rows())
    rules = learn_quality_rules(
        docs_df, make_df(spark, train_labels, "doc_id long, label int"), 300
    )

    scores = dict(collect_tuples(score_quality(docs_df, rules)))
    correct = [
        (scores[doc_id] >= 0.3) == label for doc_id, label in list(labels.items())[400:]
    ]
    assert sum(correct) >= 0.99 * len(correct)
    assert all(0 <= score <= 1 for score in scores.values())


def test_filter_returns_passing_rows_unchanged(spark):
    filtered_df = drop_low_quality(documents(spark, edge_case_rows()), HAS_WORDS)
    assert_same_rows(
        collect_tuples(filtered_df),
        with_colliding_columns(r for r in edge_case_rows() if (r[1] or "").strip()),
    )


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark):
    docs_df = make_df(spark, generate_typical_rows(3), "doc_id long, text string")
    plan = get_final_plan(score_quality(docs_df, HAS_WORDS))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize(
    ("labels", "least"), [([], 0.5), ([(1000, 1), (1001, 1)], 0.9)]
)
def test_keeps_all_documents_without_negative_labels(spark, labels, least):
    docs_df = documents(spark, generate_typical_rows(3))
    rules = learn_quality_rules(
        docs_df, make_df(spark, labels, "doc_id long, label int")
    )
    assert all(
        score >= least for _, score in collect_tuples(score_quality(docs_df, rules))
    )
    assert collect_tuples(score_quality(documents(spark, []), rules)) == []
