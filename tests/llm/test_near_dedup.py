"""Test near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chartfold.llm.near_dedup import (
    SimilarityConfig,
    _find_candidate_pairs,
    drop_near_duplicates,
    mark_near_duplicates,
)
from chartfold.llm.probminhash import (
    ShingleBag,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.llm.samples import (
    by_id,
    documents,
    edge_case_rows,
    generate_typical_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def generate_overlapping_texts():
    """Generate variants of one text, a chain of successive edits, and texts sharing only a long prefix."""
    rng = random.Random(4)
    original = generate_text(rng, 150)
    prefix = generate_text(rng, 80)
    chain = [generate_text(rng, 120)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    prefixed_texts = [
        f"{prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)
    ]
    return variants + chain + prefixed_texts


def brute_force_similar_pairs(texts):
    bags = build_shingle_bags(pa.array([text or "" for text in texts]), 5)
    pairs = combinations(range(len(bags)), 2)
    return [
        (a, b) for a, b in pairs if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]


def test_probability_jaccard_matches_definition():
    def shingle_weights(text):
        words = text.lower().split()
        counts = Counter(tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1)))
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("aAbcd", k=length))
        for length in (0, 1, 1, 2, 3, 9, 30, 60)
    ]
    for (a, bag_a), (b, bag_b) in combinations(
        zip(texts, build_shingle_bags(pa.array(texts), 2)), 2
    ):
        x, y = shingle_weights(a), shingle_weights(b)
        expected = sum(
            1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y
        )
        assert probability_jaccard(bag_a, bag_b) == pytest.approx(expected)


def test_signatures_estimate_weighted_similarity_regardless_of_batching():
    shingles = np.arange(1, 41, dtype=np.uint64) ** 9
    a = ShingleBag(shingles, np.arange(1.0, 41))
    b = ShingleBag(shingles[:30], np.arange(30.0, 0, -1))
    signatures = compute_signatures([a, b, ShingleBag(shingles[:1], np.ones(1))], 8192)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        probability_jaccard(a, b), abs=0.02
    )
    assert (compute_signatures([b], 8192)[0] == signatures[1]).all()
    assert set(signatures[2]) == {1}


def test_clusters_match_brute_force_connected_components(spark):
    rows = [
        *enumerate(generate_overlapping_texts(), 100),
        *generate_typical_rows(20),
        *edge_case_rows(),
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in brute_force_similar_pairs([text for _, text in rows]):
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    representatives = [
        min(sorted(members), key=lambda index: by_id(rows[index]))
        for members in clusters
    ]
    expected = [
        (
            rows[index][0],
            rows[representative][0],
            len(clusters[index]),
            index == representative,
        )
        for index, representative in enumerate(representatives)
    ]
    assert 25 < max(map(len, clusters)) < 120
    assert_same_rows(
        collect_tuples(mark_near_duplicates(documents(spark, rows))), expected
    )


def test_prefix_filtering_finds_all_similar_pairs_with_few_false_positives(spark):
    texts = generate_overlapping_texts()
    rows = [(node, node, text) for node, text in enumerate(texts)]
    candidates_df = _find_candidate_pairs(
        make_df(spark, rows, "node long, root long, text string"), SimilarityConfig()
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in collect_tuples(candidates_df.select("node", "other"))
    }
    similar_pairs = set(brute_force_similar_pairs(texts))
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 2 * len(similar_pairs)


def test_keeps_one_complete_row_per_cluster(spark):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    representatives = [
        (1, apply_random_edits(rng, text, 1)),
        (4, None),
        (6, "two words"),
        (8, "other words"),
    ]
    duplicates = [
        (2, text),
        (2, text),
        (None, text.upper()),
        (5, " "),
        (7, "Two\nwords"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicates + representatives)
    )
    assert_same_rows(
        collect_tuples(deduplicated_df), with_colliding_columns(representatives)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(mark_near_duplicates(documents(spark, []))) == []
