"""Near-duplicate clustering with ProbMinHash LSH and exact verification of every match.

Texts that agree on a band share a bucket. Buckets are never expanded into all pairs, and their
size is never capped:

1. Each member is verified against the bucket's most central member. This finds nearly all matches
   at a cost linear in the bucket size.
2. Buckets whose other members still span several clusters are resolved by prefix filtering, which
   provably finds every remaining match and skips texts that only share boilerplate.

Identical texts are deduplicated before comparison.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from chartfold.functions.ranking import first_by, greatest, smallest
from chartfold.llm.arrays import to_list_array
from chartfold.llm.corpus import (
    wrap_in_struct,
    text_digest,
    sanitize_text,
    select_texts,
)
from chartfold.llm.probminhash import (
    band_keys,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from chartfold.llm.runtime import map_batches, materialize
from chartfold.operators.graph import connected_components
from chartfold.operators.grouping import pick_first
from chartfold.operators.joins import (
    lookup,
    checkpoint_and_broadcast_if_small,
    add_column_suffix,
)

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9

_BITMAP_WORDS = 16

# Texts that share a shingle are distributed across tasks in blocks of this size.
_BLOCK_TEXTS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts of similarity `s` share no bucket with probability `(1 - s ** band_width) ** bands`:
    6 in 100,000 at the default threshold, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6


def mark_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each document.

    A cluster is a connected component of matching texts, and `class_id` is its smallest document
    id. Exactly one row per cluster is kept, one with that id, even if rows are duplicated; null ids
    sort last. Texts shorter than a shingle, including blank ones, match texts with the same words.
    """
    clustered = _with_cluster(select_texts(documents), likeness)
    numbered = clustered.select(
        "row.doc_id", "class", monotonically_increasing_id().alias("number")
    )
    numbered = materialize(numbered, "classes")
    clusters = numbered.groupBy("class").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        first_by("number", [smallest("doc_id"), smallest("number")]).alias("keeper"),
    )
    return lookup(numbered, clusters, ["class"], "inner").select(
        "doc_id",
        "class_id",
        "class_size",
        (col("number") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, with all their columns."""
    ranking = [smallest("row.doc_id"), smallest("digest")]
    return pick_first(_with_cluster(documents, likeness), ["class"], ranking).select(
        "row.*"
    )


def _with_cluster(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Wrap each document in a `row` struct and add its text `digest` and cluster key, `class`."""
    rows = wrap_in_struct(documents).withColumn(
        "digest", text_digest(sanitize_text("row.text"))
    )
    roots = _cluster_texts(
        rows.select("digest", sanitize_text("row.text").alias("text")), likeness
    )
    clustered = lookup(rows, checkpoint_and_broadcast_if_small(roots), ["digest"])
    return clustered.withColumn("class", coalesce(col("root").cast("string"), "digest"))


def _cluster_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the `digest` and cluster `root` of every text that shares an LSH bucket."""
    schema = "digest string, buckets array<long>"
    sketches = map_batches(texts, partial(_compute_lsh_buckets, likeness), schema)
    nodes = materialize(
        sketches.distinct().withColumn("node", monotonically_increasing_id()), "bands"
    )
    members = _bucket_members(nodes)
    candidate_nodes = lookup(
        nodes.select("digest", "node"), members.select("node"), ["node"], "left_semi"
    )
    candidates = lookup(
        texts, checkpoint_and_broadcast_if_small(candidate_nodes), ["digest"], "inner"
    ).dropDuplicates(["node"])
    candidates = materialize(candidates, "suspects")

    non_centres = members.filter("node <> centre")
    centre_pairs = non_centres.select("node", col("centre").alias("other")).distinct()
    initial_roots = connected_components(
        _verify_pairs(centre_pairs, candidates, likeness)
    )
    labels = materialize(
        _with_root(candidates.select("digest", "node"), initial_roots), "star-classes"
    )

    unresolved = lookup(
        candidates, _find_mixed_bucket_nodes(non_centres, labels), ["node"], "inner"
    )
    matches = _verify_pairs(
        _find_candidate_pairs(unresolved, likeness), candidates, likeness
    )
    final_roots = connected_components(matches.select("root", "other_root"))
    merged = _with_root(labels.select("digest", col("root").alias("node")), final_roots)
    return merged.select("digest", "root")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(df, roots, ["node"]).withColumn("root", coalesce("root", "node"))


def _compute_lsh_buckets(
    likeness: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    bags = build_shingle_bags(batch["text"], likeness.shingle_words)
    keys = band_keys(
        compute_signatures(bags, likeness.bands * likeness.band_width), likeness.bands
    )
    buckets = to_list_array(keys.ravel(), np.arange(len(batch) + 1) * likeness.bands)
    return pa.record_batch({"digest": batch["digest"], "buckets": buckets})


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each `node` of each shared `bucket`, and its `centre`: the node with most collisions."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((count("*") - 1).alias("mates"))
        .filter("mates > 0")
    )
    members = materialize(
        lookup(entries, shared_buckets, ["bucket"], "inner"), "buckets"
    )
    collision_counts = members.groupBy("node").agg(F.sum("mates").alias("all_mates"))
    centres = (
        lookup(members, collision_counts, ["node"], "inner")
        .groupBy("bucket")
        .agg(
            first_by("node", [greatest("all_mates"), smallest("node")]).alias("centre")
        )
    )
    return materialize(
        lookup(members.drop("mates"), centres, ["bucket"], "inner"), "stars"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose exact similarity meets the threshold."""
    columns = pairs.columns

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        bags = build_shingle_bags(encoded.dictionary, likeness.shingle_words)
        pair_indices = encoded.indices.to_numpy().reshape(2, -1).tolist()
        similarity = np.array(
            [probability_jaccard(bags[a], bags[b]) for a, b in zip(*pair_indices)]
        )
        return batch.select(columns).filter(
            similarity >= likeness.threshold - _TOLERANCE
        )

    # Join the centre's text last to avoid shuffling it once per pair.
    texts = candidates.select("node", "text")
    with_node_text = lookup(pairs, texts, ["node"], "inner")
    with_both_texts = lookup(
        with_node_text, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    return map_batches(
        with_both_texts, verify_batch, ", ".join(f"{name} long" for name in columns)
    )


def _find_mixed_bucket_nodes(non_centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `node` and `root` of texts that share a bucket with a text in another cluster."""
    labelled = lookup(non_centres, labels.select("node", "root"), ["node"], "inner")
    mixed_buckets = _find_cross_cluster_keys(labelled, "bucket")
    return (
        lookup(labelled, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_cross_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that span clusters, with their node count (`holders`) and node-set hash (`company`)."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("company"),
        (F.min("root") < F.max("root")).alias("several"),
    )
    return key_stats.filter("several").drop("several")


def _explode_shingle_weights(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    bags = build_shingle_bags(batch["text"], width)
    row_indices = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    return pa.record_batch(
        {
            "node": batch["node"].take(row_indices),
            "root": batch["root"].take(row_indices),
            "shingle": np.concatenate([bag.shingles for bag in bags]).view(np.int64),
            "share": np.concatenate([bag.weights / bag.weights.sum() for bag in bags]),
        }
    )


def _select_prefix_shingles(
    unresolved: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Select each text's rarest shared shingles for prefix filtering.

    A shingle is kept if `part`, the weight fraction of it and all more frequent shared shingles, is
    at least `min_similarity`. Shingles found in the same set of texts (`company`), such as those of
    one passage, are merged. Each row also has the text's shingle `bitmap` and its smallest shingle
    weight fraction (`lightest`).
    """
    schema = "node long, root long, shingle long, share double"
    weights = materialize(
        map_batches(unresolved, partial(_explode_shingle_weights, width), schema),
        "shingles",
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "company")
    prefixes = (
        lookup(
            weights, _find_cross_cluster_keys(weights, "shingle"), ["shingle"], "inner"
        )
        .groupBy("node", "root", "company", "holders")
        .agg(F.sum("share").alias("share"))
        .select(
            "company",
            "node",
            "root",
            F.sum("share").over(frequency_window).alias("part"),
        )
        .filter(col("part") >= min_similarity)
    )
    word_index = pmod(shiftright("shingle", 6), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap_words = (
        bit_or(when(word_index == index, bit_mask).otherwise(0))
        for index in range(_BITMAP_WORDS)
    )
    bitmaps = weights.groupBy("node").agg(
        array(*bitmap_words).alias("bitmap"), F.min("share").alias("lightest")
    )
    return materialize(prefixes.join(bitmaps, "node"), "prefixes")


def _overlap_upper_bound(suffix: str, other_suffix: str) -> Column:
    """Return an upper bound on the fraction of one side's weight shared with the other side.

    Each bit missing from the other side's bitmap implies at least one unshared shingle.
    """
    missing_bits = sum(
        expr(f"bit_count(bitmap{suffix}[{index}] & ~bitmap{other_suffix}[{index}])")
        for index in range(_BITMAP_WORDS)
    )
    return least(f"part{suffix}", 1 - missing_bits * col(f"lightest{suffix}"))


def _find_candidate_pairs(
    unresolved: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return a superset of the cross-cluster text pairs that meet the threshold.

    If two texts' shared shingles make up fractions `a` and `b` of their weights, their similarity
    is at most `1 / (1 / a + 1 / b - 1)`. Every shared shingle is at least as frequent as the rarest
    shared one, so that one must be in both prefixes, and only the prefixes need to be joined.
    """
    min_similarity = likeness.threshold - 2 * _TOLERANCE
    prefixes = _select_prefix_shingles(
        unresolved, likeness.shingle_words, min_similarity
    )
    group_stats = (
        prefixes.groupBy("company", "root")
        .count()
        .groupBy("company")
        .agg(
            first_by("root", [greatest("count"), smallest("root")]).alias("largest"),
            ceil(F.sum("count") / _BLOCK_TEXTS).alias("blocks"),
        )
    )
    with_stats = lookup(prefixes, group_stats, ["company"], "inner")

    # Every pair has a side outside the group's largest cluster, so that cluster needs no self-join.
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    left = with_stats.filter("root <> largest").withColumn("block", all_blocks)
    right = add_column_suffix(
        with_stats.withColumn("block", pmod(xxhash64("node"), "blocks")), "_b"
    )
    join_condition = expr("company = company_b AND block = block_b AND root <> root_b")
    a = _overlap_upper_bound("", "_b")
    b = _overlap_upper_bound("_b", "")
    may_match = try_divide(lit(1), a) + try_divide(lit(1), b) - 1 <= 1 / min_similarity
    return (
        left.join(right, join_condition & may_match)
        .selectExpr("node", "root", "node_b AS other", "root_b AS other_root")
        .distinct()
    )
