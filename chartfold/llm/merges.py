"""Load a byte-level BPE vocabulary and apply its ranked merges to a word."""

import base64
from heapq import heapify, heappop, heappush
from pathlib import Path

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a file with one Base64 token and its rank per line. The rank is also the token id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it cannot encode every text."
        )
    return ranks


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair.

    Ties go to the leftmost pair. Candidate pairs are kept in a heap, so even a multi-megabyte word
    takes `O(n log n)` time.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Indexed by a token's start offset: its end (0 once merged away) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    pair_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapify(pair_heap)
    while pair_heap:
        _, start, end = heappop(pair_heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heappush(pair_heap, (rank, prev_starts[start], end))
        if end < size:
            prev_starts[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heappush(pair_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
