"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input tables folder. The two
filters are trained on that folder's labelled documents. All stages but the last preserve their
input schema; see each stage's operator for how it handles nulls, duplicates and ties.
"""

from pyspark.sql import DataFrame, SparkSession

from chartfold.llm.exact_dedup import drop_exact_duplicates
from chartfold.llm.jobs import (
    read_documents,
    build_sequence_layout,
    read_training_labels,
)
from chartfold.llm.near_dedup import drop_near_duplicates
from chartfold.llm.quality import drop_low_quality, learn_quality_rules
from chartfold.llm.runtime import materialize
from chartfold.llm.toxicity import drop_toxic, learn_lexicon


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned lexicon classifies as toxic."""
    labels = read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, learn_lexicon(read_documents(spark, sf_dir), labels))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned rules classify as low quality."""
    labels = read_training_labels(spark, sf_dir, "quality")
    return drop_low_quality(
        docs, learn_quality_rules(read_documents(spark, sf_dir), labels)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2048 tokens."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
