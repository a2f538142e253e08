"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartfold.llm.byte_bpe import decode, encode
from chartfold.llm.jobs import BYTE_RANKS
from chartfold.llm.merges import merge_word, read_ranks
from chartfold.llm.pretokens import SPLIT_PATTERN, split_pre_tokens
from chartfold.llm.tokenising import resolve_vocabulary_path
from tests.llm.samples import documents, edge_case_rows, generate_typical_rows
from tests.support import assert_same_rows, get_final_plan, make_df, collect_tuples

RANKS = read_ranks(resolve_vocabulary_path(BYTE_RANKS))
WHOLE, SPLIT = (
    tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={})
    for pattern in (r"[\s\S]+", SPLIT_PATTERN)
)

# More distinct words than an outline can index with two bytes.
MANY_WORDS = (20, " ".join(map(str, range(20_000))))


@settings(database=None, deadline=None)
@given(st.text(min_size=1) | st.text("aeinst =", min_size=1, max_size=200))
def test_merge_word_matches_tiktoken(word):
    assert merge_word(word.encode(), RANKS) == WHOLE.encode_ordinary(word)


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.text() | st.text("'strevmldé1.  \n\x1f\u00a0\u3000"), min_size=1))
def test_pre_tokens_match_regex_findall(texts):
    pre_tokens = split_pre_tokens(pa.array(texts))
    decoded_words = [
        word.decode() for word in pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
    ]
    actual = [decoded_words[start:end] for start, end in pairwise(pre_tokens.bounds)]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("broadcast_words", [0, 300, 100_000])
def test_token_ids_match_tiktoken_for_any_broadcast_size(spark, broadcast_words):
    rows = [*edge_case_rows(), *generate_typical_rows(20), MANY_WORDS]
    encoded_df = encode(documents(spark, rows), RANKS, broadcast_words=broadcast_words)
    assert_same_rows(
        collect_tuples(encoded_df),
        [(doc_id, SPLIT.encode_ordinary(text or "")) for doc_id, text in rows],
    )


def test_round_trip_preserves_text(spark):
    decoded_df = decode(encode(documents(spark, edge_case_rows()), RANKS), RANKS)
    assert_same_rows(
        collect_tuples(decoded_df),
        [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()],
    )


def test_decode_uses_broadcast_join_and_returns_null_for_invalid_ids(spark):
    token_ids = {
        "ok": [RANKS[b"a"], RANKS[b"\xff"]],
        "no": None,
        "big": [1, 10**6],
        "gap": [None],
    }
    decoded_df = decode(
        make_df(spark, token_ids.items(), "position string, ids array<int>"), RANKS
    )
    assert dict(collect_tuples(decoded_df)) == {
        "ok": b"a\xff",
        "no": b"",
        "big": None,
        "gap": None,
    }
    plan = get_final_plan(decoded_df)
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(decode(encode(documents(spark, []), RANKS), RANKS)) == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_ranks(str(tmp_path / "ranks"))
