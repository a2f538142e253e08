"""Test sequence packing against brute force, and check its reported counts and lower bounds."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from chartfold.llm.bin_packing import best_fit_decreasing, lower_bound
from chartfold.llm.packing import assemble_sequences, chunk_documents, pack
from tests.llm.samples import documents, edge_case_rows, generate_typical_rows
from tests.llm.test_token_store import TOKENIZER_PATH, encode_text
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples

PIECE_SCHEMA = "doc_id long, piece int, length long, item string, offset string"


def optimal_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets and total <= capacity
    return sequences


@settings(database=None, deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=9))
    )
    bins, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(bins, lengths)) == reference_best_fit(lengths, capacity)
    assert (
        lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([60, 45] * 6, 9)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_repacking_reduces_sequence_count_and_keeps_partition_stats_correct(spark):
    rng = random.Random(8)
    rows = [(n, 0, rng.randint(20, 70), "kept") for n in range(800)]
    sequence_counts = []
    for repack_rounds in (0, 3):
        packed = collect_dicts(
            pack(make_df(spark, rows, PIECE_SCHEMA), 100, 25, repack_rounds)
        )
        assert_same_rows(
            [(r["doc_id"], r["piece"], r["length"], r["item"]) for r in packed], rows
        )
        sequence_counts.append(len(validate_sequences(packed, 100)))
        for partition_id in {row["partition"] for row in packed}:
            partition_rows = [row for row in packed if row["partition"] == partition_id]
            bound = lower_bound(
                np.array([row["length"] for row in partition_rows]), 100
            )
            stats = {
                (row["partition_sequences"], row["partition_bound"])
                for row in partition_rows
            }
            assert stats == {
                (len({row["sequence_id"] for row in partition_rows}), bound)
            }
    assert sequence_counts[1] < sequence_counts[0]


@pytest.mark.parametrize(
    ("with_gap", "sequences"), [([5], 3), ([0, 7], 5), ([0, 5, 10], 7)]
)
def test_partitions_with_optimality_gaps_are_repacked_together_regardless_of_id(
    spark, with_gap, sequences
):
    def pack_lengths(lengths):
        rows = [(n, 0, length) for n, length in enumerate(lengths)]
        return collect_dicts(
            pack(make_df(spark, rows, PIECE_SCHEMA).coalesce(1), 100, 20).orderBy(
                "doc_id"
            )
        )

    # These lengths fit in two sequences, but best-fit decreasing uses three.
    adversarial_lengths = {
        partition_id: [40, 40, 30, 30, 30, 30] for partition_id in with_gap
    }
    lengths = [
        (adversarial_lengths.get(row["partition"]) or [100]).pop()
        for row in pack_lengths([100] * 240)
    ]
    assert not any(adversarial_lengths.values())
    packed = pack_lengths(lengths)
    assert [row["length"] for row in packed] == lengths
    assert len(validate_sequences(packed, 100)) == lengths.count(100) + sequences


def test_repacking_continues_while_sequence_count_decreases(spark):
    rng = random.Random(8)
    rows = [(n, 0, rng.randint(20, 70)) for n in range(3200)]
    chunks_df = make_df(spark, rows, PIECE_SCHEMA).coalesce(1)
    stopped_early = collect_dicts(pack(chunks_df, 100, 100, 2))
    packed = collect_dicts(pack(chunks_df, 100, 100))
    assert_same_rows(
        [(row["doc_id"], row["piece"], row["length"]) for row in packed], rows
    )
    assert len(validate_sequences(packed, 100)) < len(
        validate_sequences(stopped_early, 100)
    )


def test_sequences_contain_every_document_chunk(spark):
    rows = [
        *generate_typical_rows(30),
        *edge_case_rows(),
        (30, "a " * 255),
        (31, "a " * 256),
    ]
    packed_df = pack(
        chunk_documents(documents(spark, rows), TOKENIZER_PATH, 0, 256), 256
    )
    sequence_tokens = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in collect_tuples(assemble_sequences(packed_df))
    }
    actual = [
        (
            r["doc_id"],
            r["piece"],
            r["start"],
            sequence_tokens[sequence_id][r["offset"] :][: r["length"]].tolist(),
        )
        for sequence_id, chunks in validate_sequences(
            collect_dicts(packed_df), 256
        ).items()
        for r in chunks
    ]
    expected = [
        (doc_id, start // 256, start, doc_tokens[start : start + 256])
        for doc_id, doc_tokens in (
            (doc_id, encode_text(text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(doc_tokens), 256)
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_chunks(spark):
    assert (
        collect_tuples(
            pack(chunk_documents(documents(spark, []), TOKENIZER_PATH, 0, 256), 256)
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 101])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 100"):
        pack(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 100).collect()
