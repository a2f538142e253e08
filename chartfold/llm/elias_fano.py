"""Elias-Fano encoding of a non-decreasing sequence, with random access.

For `n` values up to `u`, the low `log2(u / n)` bits are stored verbatim. The remaining high part
of value `i` sets bit `high + i` of a bit array, so it is recovered by selecting the `i`-th set bit.
This takes about `2 + log2(u / n)` bits per value, within one bit of the theoretical minimum.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# The select index samples set-bit positions at this interval, costing a quarter bit per value.
_SAMPLE_STEP = 128

# Header fields: value count, bit width of the low parts and number of words of high bits.
_HEADER = struct.Struct("<III")
_ALL_BITS = np.uint64(2**64 - 1)


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded so that reading one word past the last bit is safe."""
    padded = np.pad(bits, (0, 64 * _word_count(len(bits)) - len(bits)))
    return np.packbits(padded, bitorder="little").view("<u8")


def _word_count(num_bits: int) -> int:
    return num_bits // 64 + 2


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**30 unsigned 64-bit values."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Only a non-decreasing sequence can be coded.")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_width]
        set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros((max_value >> low_width) + count, np.uint8)
        high_bits[set_positions] = 1
        samples = set_positions[::_SAMPLE_STEP].astype("<u4")
        return cls(
            count, low_width, _words(low_bits.ravel()), _words(high_bits), samples
        )

    @classmethod
    def read(cls, source: BinaryIO) -> "EliasFano":
        """Deserialise a sequence written by `to_bytes`."""
        count, low_width, num_high_words = _HEADER.unpack(source.read(_HEADER.size))
        lows = np.frombuffer(source.read(8 * _word_count(count * low_width)), "<u8")
        highs = np.frombuffer(source.read(8 * num_high_words), "<u8")
        samples = np.frombuffer(source.read(4 * -(-count // _SAMPLE_STEP)), "<u4")
        return cls(count, low_width, lows, highs, samples)

    def to_bytes(self) -> bytes:
        """Serialise the header, low bits, high bits and select samples, in that order."""
        header = _HEADER.pack(self.count, self.low_width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values.")
        high = (self._select(indices) - indices).astype(np.uint64)
        word_index, shift = np.divmod((indices * self.low_width).astype(np.uint64), 64)
        low = (self.lows[word_index] >> shift) | (
            self.lows[word_index + 1] << 1 << (63 - shift)
        )
        return (high << self.low_width) | (low & ~(_ALL_BITS << self.low_width))

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Find set bits by rank: scan whole words from a sample, then bisect the final word."""
        start = self.samples[ranks // _SAMPLE_STEP]
        remaining = ranks % _SAMPLE_STEP
        word_index = (start // 64).astype(np.int64)
        word = self.highs[word_index] & (_ALL_BITS << (start % 64))
        active = np.arange(len(ranks))
        while len(
            active := active[np.bitwise_count(word[active]) <= remaining[active]]
        ):
            remaining[active] -= np.bitwise_count(word[active])
            word_index[active] += 1
            word[active] = self.highs[word_index[active]]

        position = 64 * word_index
        for width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(word & ~(_ALL_BITS << width))
            in_upper_half = popcount <= remaining
            remaining -= popcount * in_upper_half
            position += width * in_upper_half
            word = np.where(in_upper_half, word >> width, word)
        return position
