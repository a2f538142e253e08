"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end marker appended. Start markers
pad the initial contexts. Out-of-vocabulary words share one entry in the uniform distribution that
the unigrams are interpolated with, so the probabilities for any context sum to one.

Training takes one pass over the texts and one shuffle per order, from highest to lowest.
Kneser-Ney needs continuation counts (numbers of distinct longer n-grams). Each pass computes them
by memory-mapping the previous pass's table and weighting each occurrence of an n-gram seen `c`
times by `1 / c`.

Scoring needs no shuffle, but every worker must be able to memory-map the model, which at order 3
is up to 1.5 times the size of the training text. If the corpus is too large, train on a subset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from chartfold.llm import hash_arrays
from chartfold.llm.arrays import extend_hashes, mix_hash64, split_words
from chartfold.llm.corpus import select_texts
from chartfold.llm.hash_arrays import ShardedCountTable
from chartfold.llm.runtime import Batches, is_mounted, map_partitions, materialize
from chartfold.workspace import Folder, new_folder_path

_START, _END = mix_hash64(np.array([1, 2], np.uint64))

# Columns of an n-gram's count row: its Kneser-Ney count; as a context, the total count of its
# successors and how many have a count of 1, 2 and 3+; and its raw occurrence count. At the highest
# order the Kneser-Ney count equals the raw count and is the only column.
_COUNT = 0
_TOTAL = 1
_FOLLOWERS = slice(2, 5)
_OCCURRENCES = -1

# Discounts for counts of 1, 2 and 3+ when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NGramLevel:
    """The count table, totals and counts of counts (1 to 4) for the n-grams of one order."""

    table: ShardedCountTable
    distinct: int
    total: int
    occurrences: int
    with_count: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n):
            ratio = n[0] / (n[0] + 2 * n[1])
            estimates = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    def as_followers(self) -> np.ndarray:
        """Return the count row of a context that has all these n-grams as successors.

        For unigrams, this is the empty context.
        """
        n1, n2 = self.with_count[:2]
        return np.array([[0, self.total, n1, n2, self.distinct - n1 - n2, 0]])


LanguageModel = tuple[NGramLevel, ...]


def train_language_model(
    documents: DataFrame,
    path: str | None = None,
    order: int = 3,
    shard_bytes: int = 6 << 20,
) -> LanguageModel:
    """Count all n-grams and write the model to the new folder `path`, by default a shared one.

    Each task merges the n-grams of about `shard_bytes` of text. Empty input yields a model with an
    empty vocabulary, which assigns probability one to every text.
    """
    spark = documents.sparkSession
    texts = select_texts(documents).select("text")
    folder = Folder(spark, path or new_folder_path(spark, "language-model"))
    folder.make()
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    shard_bits = min(
        (total_bytes // shard_bytes).bit_length(), hash_arrays.MAX_SHARD_BITS
    )

    levels: list[NGramLevel] = []
    for length in range(order, 0, -1):
        count_fn = partial(
            _count_ngrams, length, levels[0].table if levels else None, shard_bits
        )
        packets = map_partitions(texts, count_fn, hash_arrays.PACKET_SCHEMA)
        shards = materialize(
            hash_arrays.write_shards(packets, folder.uri, _summarise_shard), "n-grams"
        )
        manifest = shards.withColumn("shard_bits", lit(shard_bits))
        manifest.write.parquet(f"{folder.uri}/order-{length}")
        levels.insert(0, _read_level(spark, folder, length, is_highest=length == order))
    return tuple(levels)


def read_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model that `train_language_model` wrote to `path`."""
    folder = Folder(spark, path)
    if not folder.holds("order-1/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished language model.")
    order = len(folder.find("order-*"))
    return tuple(
        _read_level(spark, folder, n, is_highest=n == order)
        for n in range(1, order + 1)
    )


def _read_level(
    spark: SparkSession, folder: Folder, length: int, is_highest: bool
) -> NGramLevel:
    shards = spark.read.parquet(f"{folder.uri}/order-{length}").collect()
    width = 1 if is_highest else 6
    if not shards:
        return NGramLevel(
            ShardedCountTable(folder.uri, 0, {}, width), 0, 0, 0, (0, 0, 0, 0)
        )
    if not is_mounted(folder.uri):
        for shard in shards:
            spark.sparkContext.addFile(f"{folder.uri}/{shard.file}")
    files = {shard.shard: shard.file for shard in shards}
    distinct, total, occurrences, *counts_of_counts = map(
        sum, zip(*(row.summary for row in shards))
    )
    table = ShardedCountTable(folder.uri, shards[0].shard_bits, files, width)
    return NGramLevel(table, distinct, total, occurrences, tuple(counts_of_counts))


def _summarise_shard(counts: np.ndarray) -> list[int]:
    """Compute one shard's `NGramLevel` statistics. Start markers are a context, not an n-gram."""
    kn_counts = counts[:, _COUNT]
    totals = np.count_nonzero(kn_counts), kn_counts.sum(), counts[:, _OCCURRENCES].sum()
    return [
        int(value)
        for value in (*totals, *((kn_counts == k).sum() for k in (1, 2, 3, 4)))
    ]


class _TokenStream:
    """A batch of texts as one flat token array: a start marker, words and end marker per text."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        markers = np.tile([_START, _END], len(texts))
        self._tokens = np.insert(
            words.hashes(), np.repeat(words.bounds, 2)[1:-1], markers
        )
        self.starts = words.bounds[:-1] + 2 * np.arange(len(texts))
        self.is_token = np.ones(len(self._tokens), bool)
        self.is_token[self.starts] = False

    def n_grams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for orders 1, 2 and so on."""
        hashes = self._tokens
        while True:
            yield hashes
            context_hashes = np.roll(hashes, 1)
            context_hashes[self.starts] = _START
            hashes = extend_hashes(context_hashes, self._tokens)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text, excluding start markers."""
        return np.add.reduceat(np.where(self.is_token, values, 0), self.starts)


def _count_ngrams(
    length: int, longer: ShardedCountTable | None, shard_bits: int, batches: Batches
) -> Batches:
    lookup_counts = longer.mapped() if longer else None
    for batch in batches:
        stream = _TokenStream(batch["text"])
        hashes, longer_hashes = islice(stream.n_grams(), length - 1, length + 1)
        columns = [stream.is_token]
        if lookup_counts:
            longer_counts = lookup_counts(longer_hashes)
            weight = stream.is_token / np.maximum(longer_counts[:, _OCCURRENCES], 1)
            next_weight, next_count = np.roll(weight, -1), np.roll(
                longer_counts[:, _COUNT], -1
            )
            successor_weights = [
                next_weight * (np.minimum(next_count, 3) == k) for k in (1, 2, 3)
            ]
            columns = [
                weight,
                next_weight * next_count,
                *successor_weights,
                stream.is_token,
            ]
        yield hash_arrays.build_shard_packets(hashes, columns, shard_bits)


def score_language(
    documents: DataFrame, model: LanguageModel, smoothing: float = 1.0
) -> DataFrame:
    """Compute each document's log10 probability, `score`, and its per-token `perplexity`.

    Also returns `doc_id`, `n_tokens` (including the end marker, so 1 for an empty text), `n_known`
    (tokens seen in training) and `base_score`, a unigram baseline with additive `smoothing`.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = map_partitions(
        select_texts(documents), partial(_score_batches, model, smoothing), schema
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _score_batches(model: LanguageModel, smoothing: float, batches: Batches) -> Batches:
    unigrams = model[0]
    lookups = [level.table.mapped() for level in model]
    smoothed_total = unigrams.occurrences + smoothing * (unigrams.distinct + 1)
    for batch in batches:
        stream = _TokenStream(batch["text"])
        probs = 1 / (unigrams.distinct + 1)
        context_counts = unigrams.as_followers()
        for level, lookup_counts, hashes in zip(model, lookups, stream.n_grams()):
            counts = lookup_counts(hashes)
            if level is unigrams:
                unigram_counts = counts[:, _OCCURRENCES].copy()
            probs = _interpolate_probabilities(
                counts[:, _COUNT], context_counts, level.discounts, probs
            )
            context_counts = np.roll(counts, 1, axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": stream.sums(1),
                "n_known": stream.sums(unigram_counts > 0),
                "base_score": stream.sums(
                    np.log10((unigram_counts + smoothing) / smoothed_total)
                ),
                "score": stream.sums(np.log10(probs)),
            }
        )


def _interpolate_probabilities(
    counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs,
):
    """Discount the counts and redistribute the removed mass by the lower-order probabilities."""
    totals = context_counts[:, _TOTAL]
    backoff_mass = sum(
        n * discount
        for n, discount in zip(context_counts[:, _FOLLOWERS].T, discounts[1:])
    )
    mass = counts - discounts[np.minimum(counts, 3)] + backoff_mass * lower_order_probs
    return np.where(totals > 0, mass / np.maximum(totals, 1), lower_order_probs)
