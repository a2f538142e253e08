"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

Scoring is a single pass with no shuffle. Training selects candidate terms from word counts in
Spark, then fits their weights jointly so that words that only co-occur with abuse get zero weight.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from chartfold.llm.corpus import labelled_sample, sanitize_text, select_texts
from chartfold.llm.lexicon import Lexicon, LexiconMatcher, extract_normalized_words
from chartfold.llm.logistic import Feature, fit_logistic
from chartfold.llm.runtime import (
    Batches,
    map_batches,
    map_partitions,
    prepare_workers,
    materialize,
)

# Default for when there are no labels: common English insults and benign phrases containing them.
STARTER_LEXICON = Lexicon(
    weights={
        "bastard*": 2.0,
        "cretin*": 2.0,
        "dumb": 1.0,
        "go to hell": 3.5,
        "idiot*": 2.0,
        "imbecile*": 2.0,
        "jerk": 1.5,
        "kill yourself": 5.0,
        "moron*": 2.0,
        "scum": 2.0,
        "shut up": 1.5,
        "stupid": 1.5,
    },
    exceptions=(
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "shut up shop",
        "soap scum",
    ),
)

_STEM_LENGTHS = range(4, 9)
_LASSO, _RIDGE = 0.1, 0.02


def _toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Column:
    prepare_workers(spark)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            yield pa.array(map(matcher.score, batch.to_pylist()), pa.float64())

    # Marking the UDF nondeterministic stops Spark from re-evaluating it for each reference or
    # pushing it below a repartition, where it would run in only a few tasks.
    return toxicity.asNondeterministic()(sanitize_text())


def score_toxicity(
    documents_df: DataFrame, lexicon: Lexicon = STARTER_LEXICON
) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1]. Empty texts and those with no match score lowest."""
    score = _toxicity_score(documents_df.sparkSession, lexicon)
    return select_texts(documents_df).select("doc_id", score.alias("score"))


def drop_toxic(
    documents_df: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return documents_df.filter(
        _toxicity_score(documents_df.sparkSession, lexicon) < threshold
    )


def learn_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend and reweight a lexicon using `labels_df`: `doc_id` and `label` (1 toxic, 0 clean).

    Trains on at most `max_examples` labelled documents and adds at most `max_terms` words and
    stems, in any language. The lexicon is unchanged if there are no usable labels.
    """
    examples_df = labelled_sample(documents_df, labels_df, max_examples)
    candidates = [
        term
        for term in _select_candidate_terms(examples_df, max_terms)
        if term not in base_lexicon.weights
    ]
    priors = {**base_lexicon.weights, **dict.fromkeys(candidates, 0.0)}
    rows = _collect_training_features(
        examples_df, Lexicon(priors, base_lexicon.exceptions), max_examples
    )

    inverted_index = defaultdict(dict)
    for row_index, row in enumerate(rows):
        for term, value in zip(row.terms, row.amounts):
            inverted_index[term][row_index] = value
    features = [
        Feature(
            np.fromiter(postings, int), np.fromiter(postings.values(), float), prior
        )
        for postings, prior in (
            (inverted_index[term], prior) for term, prior in priors.items()
        )
    ]
    targets = np.array([row.label for row in rows])
    bias, weights = fit_logistic(
        features,
        targets,
        np.ones(len(rows)),
        _LASSO,
        _RIDGE,
        lowest=0.0,
        prior_bias=base_lexicon.bias,
    )
    learned_weights = {
        term: float(weight) for term, weight in zip(priors, weights) if weight > 0
    }
    return Lexicon(learned_weights, base_lexicon.exceptions, bias)


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_counts, toxic_counts = Counter(), Counter()
    for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
        words = set(extract_normalized_words(text))
        doc_counts.update(words)
        toxic_counts.update(words if label else ())
    return pa.record_batch(
        {
            "word": pa.array(list(doc_counts), pa.string()),
            "holders": pa.array(list(doc_counts.values()), pa.int64()),
            "toxic": pa.array(
                [toxic_counts.get(word, 0) for word in doc_counts], pa.int64()
            ),
        }
    )


def _select_candidate_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems most associated with toxic documents, by log-likelihood ratio."""
    sum_exprs = F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    batch_counts_df = map_batches(
        examples_df,
        _count_document_frequencies,
        "word string, holders long, toxic long",
    )
    word_counts_df = materialize(
        batch_counts_df.groupBy("word").agg(*sum_exprs), "toxic-words"
    )
    totals = word_counts_df.agg(*sum_exprs).first()
    if not totals.toxic or totals.toxic == totals.holders:
        return []

    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms_df = word_counts_df.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    base_rate = totals.toxic / totals.holders
    toxic_rate = col("toxic") / col("holders")
    clean_component = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = col("holders") * (
        toxic_rate * log(toxic_rate / base_rate) + clean_component
    )
    top_terms_df = (
        terms_df.groupBy("term")
        .agg(*sum_exprs)
        .filter((col("toxic") >= 3) & (toxic_rate >= (1 + base_rate) / 2))
        .orderBy(log_likelihood_ratio.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms_df.collect()]


def _collect_training_features(
    examples_df: DataFrame, lexicon: Lexicon, max_examples: int
) -> list:
    """Collect `label`, `terms` and `amounts` for up to `max_examples` deduplicated examples."""

    def extract_features(batches: Batches) -> Batches:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            matches = [matcher.evidence(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "label": batch["label"],
                    "terms": pa.array(map(list, matches), pa.list_(pa.string())),
                    "amounts": pa.array(
                        [[*m.values()] for m in matches], pa.list_(pa.float64())
                    ),
                }
            )

    keyed_df = examples_df.withColumn("key", xxhash64("text"))
    schema = "key long, label int, terms array<string>, amounts array<double>"
    return (
        map_partitions(keyed_df, extract_features, schema)
        .distinct()
        .orderBy("key", "label")
        .limit(max_examples)
        .collect()
    )
