"""Hash-keyed count tables, aggregated by Spark and stored as sorted arrays that workers memory-map.

The leading bits of a hash select a shard, which is one file. The next 16 select a bucket in the
shard's index, and only the following 32 are stored. The shard count grows with the data, so a
bucket holds about 16 entries and the false positive rate is about 4 in a billion.
Rows of counts are dictionary-encoded, so an entry takes five or six bytes.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from chartfold.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    run_starts,
)
from chartfold.llm.runtime import resolve_file_system, is_mounted, map_groups

PACKET_SCHEMA = "shard int, keys binary, amounts binary"
MAX_SHARD_BITS = 16

_BUCKETS = 1 << 16
_KEY = np.dtype([("rest", "<u4"), ("bucket", "<u2")])

SummaryFunction = Callable[[np.ndarray], list[int]]


def _keys(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return (hashes >> (MAX_SHARD_BITS - shard_bits)).astype(np.uint64, copy=False)


def _shard_bounds(sorted_keys: np.ndarray, shard_bits: int) -> np.ndarray:
    min_keys = np.arange(1 << shard_bits, dtype=np.uint64) << 48
    return np.append(np.searchsorted(sorted_keys, min_keys), len(sorted_keys))


def _sum_by_key(keys: np.ndarray, columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and a row of column sums for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.empty((len(unique_keys), len(columns)))
    for index, column in enumerate(columns):
        sums[:, index] = np.bincount(inverse, column, len(unique_keys))
    return unique_keys, sums


def _dictionary_encode_rows(matrix: np.ndarray) -> pa.DictionaryArray:
    return to_binary_array(matrix, np.arange(len(matrix) + 1)).dictionary_encode()


def build_shard_packets(
    hashes: np.ndarray, columns: list[np.ndarray], shard_bits: int
) -> pa.RecordBatch:
    """Pre-aggregate a batch by hash into one packet per shard, so a hot key is sent only once."""
    keys, sums = _sum_by_key(_keys(hashes, shard_bits), columns)
    amounts = sums.astype("<f4")
    # Sort equal rows of amounts together so that they compress well in the shuffle.
    row_codes = _dictionary_encode_rows(amounts).indices.to_numpy().astype(np.uint64)
    order = np.argsort((keys >> 48 << 48) | row_codes)
    keys = keys[order]
    amounts = amounts.take(order, axis=0)

    packed_keys = np.empty(len(keys), _KEY)
    packed_keys["rest"], packed_keys["bucket"] = keys, keys >> 32
    shard_starts = run_starts(keys >> 48)
    bounds = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {
            "shard": (keys[shard_starts] >> 48).astype(np.int32),
            "keys": to_binary_array(packed_keys, bounds),
            "amounts": to_binary_array(amounts, bounds),
        }
    )


def write_shards(
    packets: DataFrame, folder_uri: str, summarise: SummaryFunction
) -> DataFrame:
    """Aggregate packets and write one file per shard. Each key's amounts must sum to integers.

    Returns `shard`, `file` and the `summary` of its counts. Each task attempt uses a unique file
    name, so the result never refers to a partially written file.
    """
    write_fn = partial(_write_shard, folder_uri, summarise)
    return map_groups(
        packets, "shard", write_fn, "shard int, file string, summary array<long>"
    )


def _write_shard(
    folder_uri: str, summarise: SummaryFunction, received: pa.Table
) -> pa.Table:
    packed_keys = from_binary_array(received["keys"], _KEY)
    amounts = from_binary_array(received["amounts"], "<f4").reshape(
        len(packed_keys), -1
    )
    keys, sums = _sum_by_key(
        (packed_keys["bucket"].astype(np.int64) << 32) | packed_keys["rest"], amounts.T
    )
    counts = np.rint(sums, out=sums)
    encoded_rows = _dictionary_encode_rows(counts)
    dictionary = from_binary_array(encoded_rows.dictionary, np.float64).astype("<i8")
    sections = (
        np.array([len(keys), len(encoded_rows.dictionary), counts.shape[1]], "<i8"),
        dictionary,
        lengths_to_offsets(np.bincount(keys >> 32, minlength=_BUCKETS)).astype("<i4"),
        keys.astype("<u4"),
        encoded_rows.indices.to_numpy().astype(
            _code_type(len(encoded_rows.dictionary))
        ),
    )

    shard_id = received["shard"][0].as_py()
    file_name = f"{shard_id:05d}-{uuid.uuid4().hex[:12]}.hashes"
    file_system, folder = resolve_file_system(folder_uri)
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for section in sections:
            file.write(section.tobytes())
    summary = pa.array([summarise(counts)], pa.list_(pa.int64()))
    return pa.table(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [file_name],
            "summary": summary,
        }
    )


def _code_type(dictionary_size: int) -> np.dtype:
    return np.min_scalar_type(dictionary_size - 1).newbyteorder("<")


class _MappedShard:
    def __init__(self, path: Path):
        with pa.memory_map(str(path)) as file:
            self._unread = np.frombuffer(file.read_buffer(), np.uint8)
        num_entries, dictionary_size, width = self._section("<i8", 3).tolist()
        self._palette = self._section("<i8", dictionary_size * width).reshape(-1, width)
        self._directory = self._section("<i4", _BUCKETS + 1)
        self._rests = self._section("<u4", num_entries)
        self._codes = self._section(_code_type(dictionary_size), num_entries)

    def _section(self, dtype, count: int) -> np.ndarray:
        section, self._unread = np.split(
            self._unread, [count * np.dtype(dtype).itemsize]
        )
        return section.view(dtype)

    def fill(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Fill `counts` in place for the keys in this shard, using a vectorised binary search."""
        buckets = (keys >> 32).view(np.int64) % _BUCKETS
        suffixes = keys.astype(np.uint32)
        position = self._directory[buckets].astype(np.int64)
        end = self._directory[buckets + 1]
        for bit in reversed(range(int((end - position).max()).bit_length())):
            probe = position + (1 << bit)
            position += (
                (probe < end) & (self._rests.take(probe, mode="clip") <= suffixes)
            ) << bit
        found = np.flatnonzero(
            (position < end) & (self._rests.take(position, mode="clip") == suffixes)
        )
        counts[found] = self._palette.take(self._codes[position[found]], axis=0)


@dataclass(frozen=True)
class ShardedCountTable:
    """Metadata for a count table: its shard file locations and the number of counts per row."""

    folder_uri: str
    shard_bits: int
    files: dict[int, str]
    width: int

    def mapped(self) -> Callable[[np.ndarray], np.ndarray]:
        """Memory-map the shards and return a function from hashes to count rows (zeros if missing).

        Workers on the same machine share the mapped pages. If the folder is not mounted, its files
        must have been passed to `SparkContext.addFile`, which copies them to each executor once.
        """
        folder = Path(self.folder_uri.removeprefix("file:"))
        if not is_mounted(self.folder_uri):
            folder = Path(SparkFiles.getRootDirectory())
        shards = {
            shard_id: _MappedShard(folder / name)
            for shard_id, name in self.files.items()
        }

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            keys, inverse = np.unique(
                _keys(hashes, self.shard_bits), return_inverse=True
            )
            counts = np.zeros((len(keys), self.width), np.int64)
            bounds = _shard_bounds(keys, self.shard_bits).tolist()
            for shard_id, (start, end) in enumerate(pairwise(bounds)):
                if start < end and shard_id in shards:
                    shards[shard_id].fill(keys[start:end], counts[start:end])
            return counts.take(inverse, axis=0)

        return lookup_counts
