"""Batch encoding of text to token ids with the `tokenizers` library."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from chartfold.llm.arrays import to_list_array, lengths_to_offsets, split_words

# Token ids in a `binary` column are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# About 70 MB per worker.
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 256

# Covers words at both ends of the text and around every kind of ASCII whitespace.
_PROBE_TEXT = (
    " It's 42 degrees,  isn't\tit ?\n\nÉté\r\n'll \u0301x\x0b(the)\x0cend of the line. "
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes text to the same ids as the tokenizer with `add_special_tokens=False`.

    If the tokenizer discards whitespace and encodes words independently, results are cached per
    word, which is several times faster. Otherwise each text is tokenized in full.
    """

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids_of([_PROBE_TEXT])[0] == list(
            chain(*self._ids_of(_PROBE_TEXT.split()))
        )
        if self._by_word:
            # Words never contain newlines, so a newline token can delimit many words in one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the text offsets."""
        if self._by_word:
            words = split_words(texts)
            token_lists = self._recall(words.distinct.cast(pa.string())).take(
                words.codes
            )
            offsets = token_lists.offsets.to_numpy()[words.bounds]
        else:
            token_lists = pa.array(
                (self._ids_of([text])[0] for text in texts.to_pylist()),
                pa.list_(pa.uint32()),
            )
            offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.values.to_numpy().astype(ID_TYPE, copy=False),
            offsets[1:],
            eos_id,
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        chunks = (
            "\n".join(words[start : start + _WORDS_PER_CALL]) + "\n"
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(self._ids_of([chunk])[0] for chunk in chunks), np.uint32
        )
        word_mask = token_ids != self._tokenizer.token_to_id("\n")
        return to_list_array(
            token_ids[word_mask],
            np.concatenate([[0], lengths_to_offsets(word_mask)[1:][~word_mask]]),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        On overflow, the least frequently used entries are evicted until the cache is half full.
        """
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(misses.to_pylist())]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        token_ids = self._word_ids.take(cache_indices)
        if len(self._words) > self._capacity:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : self._capacity // 2
            ]
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices] // 2
        return token_ids


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return a cached encoder that is reused across tasks in the same Python worker."""
    return TextEncoder(definition)
