"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020). When no shingle repeats, the measure equals the ordinary Jaccard similarity.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartfold.llm.arrays import GOLDEN_GAMMA, extend_hashes, mix_hash64, split_words

# Large enough to amortise per-step overhead, and small enough to fit in the CPU cache.
_ARRIVALS_PER_STEP = 1 << 13
_TEXTS_PER_CHUNK = 64


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> list[ShingleBag]:
    """Build each text's weighted shingles of `width` lower-cased words.

    A shorter text, even an empty one, yields a single shingle. A shingle that occurs `n` times has
    weight `1 + ln n`, so a repeated line counts for more than a single one without dominating the
    rest of the text.
    """
    words = split_words(pc.utf8_lower(texts))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, padded[shift : shift + num_windows])

    bags = []
    for start, end in pairwise(
        (words.bounds + width * np.arange(len(texts) + 1)).tolist()
    ):
        text_hashes = hashes[start : max(end - 2 * width + 1, start + 1)]
        shingles, counts = np.unique(text_hashes, return_counts=True)
        bags.append(ShingleBag(shingles, 1 + np.log(counts)))
    return bags


def probability_jaccard(a: ShingleBag, b: ShingleBag) -> float:
    """Return the exact similarity: the sum over shared `i` of `1 / sum_j max(a_j / a_i, b_j / b_i)`.

    With shingles sorted by descending `a / b`, the maximum is `a`'s term up to `i` and `b`'s after.
    """
    positions = np.minimum(np.searchsorted(b.shingles, a.shingles), len(b.shingles) - 1)
    is_shared = b.shingles[positions] == a.shingles
    x = a.weights[is_shared]
    y = b.weights[positions[is_shared]]
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    prefix_sums = a.weights.sum() - x.sum() + x.cumsum()
    suffix_sums = b.weights.sum() - y.cumsum()
    return float(np.sum(1 / (prefix_sums / x + suffix_sums / y)))


def compute_signatures(bags: list[ShingleBag], num_registers: int) -> np.ndarray:
    """Return one signature per bag. Registers match with probability equal to the bags' similarity."""
    starts = range(0, len(bags), _TEXTS_PER_CHUNK)
    chunks = [
        _compute_chunk_signatures(bags[start : start + _TEXTS_PER_CHUNK], num_registers)
        for start in starts
    ]
    return np.concatenate(chunks) if chunks else np.zeros((0, num_registers), np.uint64)


def _compute_chunk_signatures(bags: list[ShingleBag], num_registers: int) -> np.ndarray:
    """Compute signatures by simulating one Poisson process per shingle, with its weight as the rate.

    Each arrival goes to a random register, which keeps the earliest shingle. A process is seeded
    only by its shingle, and stops once it passes the text's maximum register time, since it can no
    longer update any register. A text of `n` shingles thus costs about `n + m ln m` arrivals for
    `m` registers instead of `n * m`.
    """
    shingles, weights = (np.concatenate(arrays) for arrays in zip(*bags))
    text_indices = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    min_times = np.full(len(bags) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    elapsed, num_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        batch_size = max(1, _ARRIVALS_PER_STEP // len(shingles))
        counters = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        random_bits = mix_hash64(counters[:, None] * GOLDEN_GAMMA + shingles)
        intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
        intervals[0] += elapsed
        unscaled_times = intervals.cumsum(axis=0) if batch_size > 1 else intervals
        times = unscaled_times / weights
        slots = text_indices * num_registers + (
            ((random_bits & 0xFFFFFFFF).view(np.int64) * num_registers) >> 32
        )

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times)
        signatures[slots.ravel()[min_indices]] = shingles[min_indices % len(shingles)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        elapsed = unscaled_times[-1][active]
        num_drawn = num_drawn + batch_size
    return signatures.reshape(-1, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key for each LSH band of each signature."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for register in range(banded.shape[2]):
        keys = extend_hashes(keys, banded[:, :, register])
    return keys.view(np.int64)
