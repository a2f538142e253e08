"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from chartfold.llm.neighbours import build_index, recall_by_probes, search
from chartfold.llm.routing import _bisect_by_principal_axis, partition_graph
from tests.support import make_df, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, partition string, score string"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 1.0, 1.0],
]


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    return centres[rng.integers(30, size=count)] + 0.5 * rng.normal(size=(count, 16))


def pairwise_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(vectors))


@pytest.fixture(scope="module")
def table(spark):
    return make_df(spark, enumerate(generate_clustered_vectors(3000).tolist()), SCHEMA)


@pytest.fixture(scope="module")
def index(table):
    return build_index(table, sample_size=1500)


def test_refinement_reduces_edge_cut_and_keeps_partitions_balanced():
    vectors = generate_clustered_vectors(1000)
    nearest = np.argsort(-pairwise_cosine_similarities(vectors), axis=1)[:, :10]
    edges = np.column_stack([np.repeat(np.arange(1000), 10), nearest.ravel()])
    initial = _bisect_by_principal_axis(vectors, 10)
    refined = partition_graph(vectors, edges, 10)
    assert np.count_nonzero(np.diff(refined[edges])) < np.count_nonzero(
        np.diff(initial[edges])
    )
    assert 90 <= np.bincount(refined).min() <= np.bincount(refined).max() <= 111


def test_index_contains_all_vectors_and_has_high_recall_with_few_probes(table, index):
    recall = recall_by_probes(index, table, 5)
    assert index.vectors.count() == 3000
    assert len(recall) == 27 and recall[4] > 0.96 and recall[-1] == 1


def test_search_has_high_recall_and_exact_scores(table, index):
    results = collect_tuples(search(index, table, 5))
    exact = pairwise_cosine_similarities(generate_clustered_vectors(3000))
    kth_scores = np.sort(exact, axis=1)[:, -5]
    assert len(results) == 5 * 3000
    assert all(
        abs(score - exact[query, match]) < 1e-12 for query, _, match, score in results
    )
    assert (
        np.mean(
            [exact[query, match] >= kth_scores[query] for query, _, match, _ in results]
        )
        > 0.93
    )


def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_lowest_id(spark):
    vectors = np.concatenate(
        [
            np.tile(generate_clustered_vectors(1), (300, 1)),
            generate_clustered_vectors(300),
        ]
    )
    vectors_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id IN (1, 250)"),
        3,
        block_rows=40,
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (250, 1, 0), (250, 2, 1), (250, 3, 2)]
    assert sorted(row[:3] for row in collect_tuples(result_df)) == expected


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_EMBEDDINGS, 10)],
        SCHEMA,
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)"), 5
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, rows, SCHEMA)
    result_df = search(build_index(vectors_df), vectors_df, 5)
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_search_without_queries_returns_no_rows(table, index):
    assert collect_tuples(search(index, table.limit(0), 5)) == []
