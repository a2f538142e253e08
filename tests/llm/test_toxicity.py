"""Test the toxicity lexicon. All insults and their obfuscated variants are synthetic test data."""

import random

import pytest

from chartfold.llm.lexicon import Lexicon, LexiconMatcher, extract_normalized_words
from chartfold.llm.toxicity import (
    STARTER_LEXICON,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_typical_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

LEXICON = Lexicon(
    {"loser": 4.0, "scum": 4.0, "idiot*": 4.0, "go away": 4.0}, ("pond scum",)
)
INSULTS = ["grumpkin", "snarfle", "blorgh", "quibbex", "zarnöck"]


@pytest.mark.parametrize(
    "text",
    [
        "LOSER!",
        "l0s3r",
        "1oser",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo​ser",
        "lo$er",
        "loser$$$",
        "@loser",
    ],
)
def test_matches_obfuscated_terms(text):
    assert list(LexiconMatcher(LEXICON).evidence(f"what a {text}")) == ["loser"]


def test_normalization_preserves_numbers_and_accents():
    assert extract_normalized_words("Été 1337, b4d_day") == [
        "été",
        "1337",
        "bad",
        "day",
    ]


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("a closer look at scumbling", []),
        ("idiotic", ["idiot*"]),
        ("Go,\naway", ["go away"]),
        ("green p0nd scum", []),
        ("pond scum, scum", ["scum"]),
        ("", []),
    ],
)
def test_terms_match_whole_words_outside_allowlisted_phrases(text, terms):
    evidence = LexiconMatcher(LEXICON).evidence(text)
    assert list(evidence) == terms
    assert all(round(value) == 1 for value in evidence.values())


def test_term_at_end_of_long_text_is_detected_with_lower_score():
    score = LexiconMatcher(LEXICON).score
    filler = "word " * 50_000
    assert score("loser") > 0.5 > score(filler + "loser") > score(filler) == score("")


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher(Lexicon({})).evidence("loser") == {}


def test_learned_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(2)
    rows, labels = [], {}
    for doc_id, text in generate_typical_rows(900):
        labels[doc_id] = int(rng.random() < 0.15)
        rows.append(
            (doc_id, " ".join([text, *rng.choices(INSULTS, k=3 * labels[doc_id])]))
        )
    train_labels = [*list(labels.items())[:600], (None, 1), (1, None), (2, 7), (99, 1)]
    docs_df = documents(spark, rows + edge_case_rows())
    lexicon = learn_lexicon(
        docs_df, make_df(spark, train_labels, "doc_id long, label int")
    )

    scores = dict(collect_tuples(score_toxicity(docs_df, lexicon)))
    correct = [
        (scores[doc_id] >= 0.5) == label for doc_id, label in list(labels.items())[600:]
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_scores_edge_case_rows_and_returns_non_toxic_rows_unchanged(spark):
    docs_df = documents(spark, [*edge_case_rows(), (50, "you 1D10T")])
    scores = collect_tuples(score_toxicity(docs_df, LEXICON))
    assert len(scores) == len(edge_case_rows()) + 1
    assert all(0 < score < 1 for _, score in scores)
    assert_same_rows(
        collect_tuples(drop_toxic(docs_df, LEXICON)),
        with_colliding_columns(edge_case_rows()),
    )


def test_returns_starter_lexicon_without_labels(spark):
    empty_df = documents(spark, [])
    assert (
        learn_lexicon(empty_df, make_df(spark, [], "doc_id long, label int"))
        == STARTER_LEXICON
    )
    assert collect_tuples(score_toxicity(empty_df)) == []
