"""Tests for the Kneser-Ney model against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from chartfold import plain_sql
from chartfold.llm.corpus import in_fold
from chartfold.llm.language_model import (
    read_language_model,
    score_language,
    train_language_model,
)
from tests.llm.samples import documents, edge_case_rows, generate_typical_rows
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def n_grams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.freed = Counter()
        counts = Counter(ngram for text in texts for ngram in n_grams(text, order))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: word_counts.total()
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel([text for _, text in generate_typical_rows(30)], 3)
    words = [*model.followers[()], b"unknown"]
    for context in [
        ("start", "start"),
        (b"ka", b"mo"),
        (b"never", b"ri"),
        (b"not", b"seen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 1 << 30), (3, 40_000), (4, 1 << 30)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    train_rows = generate_typical_rows(60) + edge_case_rows()
    held_out_rows = [*generate_typical_rows(10, seed=9, first_id=50), (70, "new")]
    model = train_language_model(
        documents(spark, train_rows), order=order, shard_bytes=shard_bytes
    )
    scores_df = score_language(documents(spark, train_rows + held_out_rows), model)
    reference_model = ReferenceLanguageModel([text for _, text in train_rows], order)
    expected = [
        sum(
            math.log10(reference_model.probability(ngram))
            for ngram in n_grams(text, order)
        )
        for _, text in train_rows + held_out_rows
    ]
    assert sorted(row["score"] for row in collect_dicts(scores_df)) == pytest.approx(
        sorted(expected), rel=1e-9
    )


def test_unigram_metrics_match_sql_and_saved_model_round_trips(spark, tmp_path):
    docs = documents(spark, generate_typical_rows(40) + edge_case_rows()).withColumn(
        "held_out", in_fold(7, 2)
    )
    trained_model = train_language_model(
        docs.filter("NOT held_out"), str(tmp_path / "a model"), order=2
    )
    loaded_model = read_language_model(spark, str(tmp_path / "a model"))
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text", "held_out").toArrow())
        expected = (
            conn.sql(plain_sql.build_statement("unigram_scores"))
            .to_arrow_table()
            .to_pylist()
        )

    def extract_metrics(rows):
        return [
            (r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4))
            for r in rows
        ]

    assert loaded_model == trained_model
    assert loaded_model[0].occurrences == expected[0]["train_tokens"]
    assert_same_rows(
        extract_metrics(collect_dicts(score_language(docs, loaded_model))),
        extract_metrics(expected),
    )


def test_shuffling_words_increases_perplexity(spark):
    words = generate_typical_rows(1)[0][1].split()
    shuffled = random.Random(0).sample(words, len(words))
    model = train_language_model(documents(spark, generate_typical_rows(20)))
    scores_df = score_language(
        documents(spark, enumerate(map(" ".join, [words, shuffled]))), model
    )
    perplexity = dict(collect_tuples(scores_df.select("doc_id", "perplexity")))
    assert 10 * perplexity[0] < perplexity[1]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    assert collect_tuples(score_language(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert collect_tuples(score_language(documents(spark, []), model)) == []
