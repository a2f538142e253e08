"""Test tokenisation, Elias-Fano encoding and the binary token store with exact round trips."""

import io
import math
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartfold.llm.elias_fano import EliasFano
from chartfold.llm.jobs import WORD_TOKENIZER
from chartfold.llm.token_store import ShardReader, read_token_store, write_token_store
from chartfold.llm.tokenising import TextEncoder, resolve_vocabulary_path
from tests.llm.samples import by_id, documents, edge_case_rows, generate_typical_rows
from tests.support import assert_same_rows, collect_tuples

TOKENIZER_PATH = resolve_vocabulary_path(WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_text(text, end_id, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_vocabulary_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json, remembered_words=20), Tokenizer.from_str(
        tokenizer_json
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text("aB's1. \n\t́ \u0085"), min_size=1))
def test_encoder_matches_tokenizer_across_cache_hits_and_evictions(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts), 7)
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_text(text, 7, tokenizer) for text in texts]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 300))
def test_elias_fano_round_trips_sorted_values_with_random_access(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    encoded = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    indices = np.random.default_rng(0).permutation(len(values))
    assert (encoded.take(indices) == values[indices]).all()


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    min_bits_per_value = math.log2(math.e * values[-1] / len(values))
    assert (
        8 * len(EliasFano.of(values).to_bytes()) / len(values) < min_bits_per_value + 1
    )


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).take([2])


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (70_000, 4)])
def test_store_round_trips_all_documents_in_order(
    spark, configure, tmp_path, end_id, id_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = generate_typical_rows(80) + edge_case_rows()
    write_token_store(
        documents(spark, rows), str(tmp_path), TOKENIZER_PATH, end_id, shard_tokens=5000
    )
    stored_rows = sorted(
        collect_tuples(read_token_store(spark, str(tmp_path))), key=lambda row: row[1]
    )

    doc_tokens = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, _, _, ids in stored_rows
    ]
    assert_same_rows(
        doc_tokens, [(doc_id, encode_text(text, end_id)) for doc_id, text in rows]
    )
    assert stored_rows == sorted(stored_rows, key=by_id)
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows),
    ][:-1]
    files = sorted(tmp_path.glob("*.bin"))
    all_tokens = np.concatenate([np.fromfile(file, f"<u{id_bytes}") for file in files])
    assert len(files) > 3
    assert all_tokens.tolist() == [token for _, ids in doc_tokens for token in ids]


def test_store_ignores_failed_task_files_and_rejects_overwrite(spark, tmp_path):
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "0000000-00000-lost.bin").write_bytes(b"half")
    docs_df = documents(spark, [(5, "a b"), (6, "c")])
    write_token_store(docs_df, str(tmp_path), TOKENIZER_PATH, 1)
    assert sorted(
        row[:3] for row in collect_tuples(read_token_store(spark, str(tmp_path)))
    ) == [
        (5, 0, 3),
        (6, 3, 2),
    ]
    shard = ShardReader(f"file:{tmp_path}", max(tmp_path.glob("*.idx")).stem)
    assert shard.ids(len(shard) - 1, len(shard)).tolist() == encode_text("c", 1)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), TOKENIZER_PATH, 1)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 1)
    assert collect_tuples(read_token_store(spark, str(tmp_path))) == []
