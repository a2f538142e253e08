"""Text quality filtering with a small set of interpretable rules over text statistics.

Statistics and rules are both Spark expressions, so scoring needs no Python UDFs and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from chartfold.llm.corpus import (
    wrap_in_struct,
    labelled_sample,
    sanitize_text,
    select_texts,
)
from chartfold.llm.rules import RuleEnsemble, fit_rule_ensemble
from chartfold.operators.columns import with_columns_evaluated_once


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def with_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add `statistics`, a struct of numeric features of the full text (all zero if it is empty)."""
    split_df = with_columns_evaluated_once(
        df,
        words=array_remove(split(text, r"\s+"), ""),
        lines=array_remove(split(text, "\n"), ""),
        characters=length(text),
    )
    num_words = size("words")
    num_lines = size("lines")
    num_chars = col("characters")

    def char_ratio_excluding(character_class: str) -> Column:
        return _ratio(
            length(regexp_replace(text, f"{character_class}+", "")), num_chars
        )

    def word_ratio_matching(predicate) -> Column:
        return _ratio(size(F.filter("words", predicate)), num_words)

    statistics = {
        "words": num_words,
        "characters_per_word": _ratio(num_chars, num_words),
        "words_per_line": _ratio(num_words, num_lines),
        "distinct_words": _ratio(size(array_distinct("words")), num_words),
        "distinct_lines": _ratio(size(array_distinct("lines")), num_lines),
        "short_words": word_ratio_matching(lambda word: octet_length(word) <= 3),
        "stuttered_words": word_ratio_matching(
            lambda word, i: word == get("words", i - 1)
        ),
        "capitals": char_ratio_excluding(r"\P{Lu}"),
        "digits": char_ratio_excluding("[^0-9]"),
        "stops": char_ratio_excluding("[^.,;:?]"),
        "symbols": char_ratio_excluding(r"[\p{L}\s.,;:?0-9\p{M}]"),
    }
    fields = (value.cast("double").alias(name) for name, value in statistics.items())
    return with_columns_evaluated_once(split_df, statistics=struct(*fields)).select(
        *df.columns, "statistics"
    )


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit rules to at most `max_examples` rows of `labels`: `doc_id` and `label` (1 good, 0 bad).

    Examples are deduplicated on label and statistics, so copies count once. Without usable labels,
    every document scores 0.5. Print the result to inspect the rules.
    """
    examples = with_statistics(
        labelled_sample(documents, labels, max_examples), col("text")
    )
    flattened = examples.select("label", "statistics.*").distinct()
    table = (
        flattened.orderBy(xxhash64(*flattened.columns)).limit(max_examples).toArrow()
    )
    statistics = {name: table[name].to_numpy() for name in table.column_names[1:]}
    return fit_rule_ensemble(statistics, table["label"].to_numpy())


def score_quality(documents: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1, where higher is better."""
    with_stats = with_statistics(select_texts(documents), col("text"))
    return with_stats.select(
        "doc_id", rules.probability(col("statistics")).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, rules: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score at least `threshold`, with all their columns."""
    with_stats = with_statistics(wrap_in_struct(documents), sanitize_text("row.text"))
    return with_stats.filter(rules.probability(col("statistics")) >= threshold).select(
        "row.*"
    )
