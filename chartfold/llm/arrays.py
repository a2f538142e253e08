"""NumPy and Arrow helpers for vectorized processing of text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one additional item."""
    return mix_hash64(hashes * GOLDEN_GAMMA + items)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each sorted value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array along its first axis and return each slice's bytes as a binary value."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offset_buffer = pa.array(offsets * row_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def from_binary_array(binaries: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Concatenate binary values and interpret the bytes as a NumPy array of `dtype`."""
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    single_list = to_list_array(
        binaries.cast(pa.binary()), np.array([0, len(binaries)])
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_buffer(), dtype)


class WordBatch(NamedTuple):
    """Dictionary-encoded words. Text `i` is `distinct[codes[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self.codes]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on runs of ASCII whitespace. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
    return WordBatch(words.dictionary, words.indices.to_numpy(), offsets)
