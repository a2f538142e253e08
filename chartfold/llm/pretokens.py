"""Vectorised pre-tokenisation of text batches using the GPT-2 split pattern.

Whether a match starts at a position depends only on a few surrounding characters. Finding these
boundaries with array operations is much faster than iterating over regular expression matches.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from chartfold.llm.arrays import (
    WordBatch,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
)

# Contractions; then letters, digits or symbols with an optional leading space; then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _NUMBER, _WHITE = range(4)


@cache
def _code_point_categories() -> np.ndarray:
    """Return a lookup table from Unicode code point to character category."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    categories = np.full(len(code_points), _SIGN, np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            categories[match.start() : match.end()] = category
    return categories


def split_pre_tokens(texts: pa.Array) -> WordBatch:
    """Split texts into `SPLIT_PATTERN` matches, as UTF-8 bytes. Texts must not be null."""
    utf8_bytes = from_binary_array(texts, np.uint8)
    code_points = np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] = True

    is_start_byte = np.append(utf8_bytes & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = _match_starts(code_points, is_text_start)
    starts = np.flatnonzero(is_start_byte)
    pre_tokens = to_binary_array(utf8_bytes, starts).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(texts).to_numpy())
    )
    return WordBatch(pre_tokens.dictionary, pre_tokens.indices.to_numpy(), offsets)


def _match_starts(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a match, with a trailing True sentinel."""
    categories = _code_point_categories()[code_points]
    is_whitespace = categories == _WHITE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]

    # Split off the last character of a whitespace run; if it is a space, it prefixes the next match.
    starts = is_text_start.copy()
    starts[1:-1] |= (categories[1:] != categories[:-1]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    starts[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts
