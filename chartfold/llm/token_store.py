"""Flat binary storage for token ids, with Elias-Fano encoded document offsets.

A store is a directory of shards in ascending `doc_id` order. Each shard has two files:

- `<name>.bin`: the concatenated token ids as little-endian unsigned integers, 16-bit if the
  vocabulary fits and 32-bit otherwise. Training code can memory-map it directly.
- `<name>.idx`: a header, then the offsets and document ids as Elias-Fano sequences. This takes
  about two bytes per document, compared with sixteen for two 64-bit arrays.

The Parquet table `manifest` lists the shards and is written last. Each task attempt uses unique
file names, so orphaned files from failed or duplicate attempts are never listed or read.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from chartfold.llm.arrays import to_binary_array, lengths_to_offsets, run_starts
from chartfold.llm.corpus import select_texts
from chartfold.llm.elias_fano import EliasFano
from chartfold.llm.runtime import (
    Batches,
    resolve_file_system,
    map_partitions,
    materialize,
)
from chartfold.llm.tokenising import ID_TYPE, worker_encoder
from chartfold.workspace import Folder

MANIFEST = "manifest"

# Magic number, bytes per token id, and the first document id (the others are relative to it).
_HEADER = struct.Struct("<8sBq")
_MAGIC = b"CFTOKEN1"

_SHARD_DOCUMENTS = 250_000
_TOKENS_PER_READ = 1 << 20

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class ShardReader:
    """Random-access reader for a shard's documents, indexed by position. Does not require Spark."""

    def __init__(self, folder_uri: str, name: str):
        self._files, folder = resolve_file_system(folder_uri)
        self._ids_path = f"{folder}/{name}.bin"
        with self._files.open_input_stream(f"{folder}/{name}.idx") as file:
            index = io.BytesIO(file.read())
        magic, bytes_per_id, self._first_id = _HEADER.unpack(index.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx is not the index of a token shard.")
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._bounds = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def bounds(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of documents in `[start, end)`, plus the final end offset."""
        return self._bounds.take(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ids of documents in `[start, end)`. Null ids come last."""
        relative_ids = self._doc_ids.take(
            np.arange(start, min(end, self._doc_ids.count))
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(end - start - len(non_null_ids), pa.int64())]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of documents in `[start, end)`."""
        start_byte, end_byte = (
            self._bounds.take([start, end]) * self._id_type.itemsize
        ).tolist()
        with self._files.open_input_file(self._ids_path) as file:
            content = file.read_at(end_byte - start_byte, start_byte)
        if len(content) != end_byte - start_byte:
            raise ValueError(f"{self._ids_path} is shorter than its index says.")
        return np.frombuffer(content, self._id_type)


def write_token_store(
    documents_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize the documents, append `eos_id` to each, and write a new token store at `path`.

    An empty text encodes to just `eos_id`. Rows are sorted by `doc_id` (nulls last), then by text
    hash. A task rolls over to a new shard once the current one reaches `shard_tokens` tokens.
    """
    folder = Folder(documents_df.sparkSession, path)
    if folder.holds(f"{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{path} already holds a token store.")
    folder.make()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def write_partition(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_json)
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"], eos_id))
            for batch in batches
        )
        for shard_index, first_batch in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}"
            counts = _write_shard(
                chain([first_batch], encoded),
                folder_uri,
                name,
                token_dtype,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    folder_uri = folder.uri
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    sorted_df = (
        select_texts(documents_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = map_partitions(
        sorted_df, write_partition, "name string, documents long, tokens long"
    )
    start_offset = F.sum("tokens").over(Window.orderBy("name")) - col("tokens")
    manifest_df = materialize(shards_df, "shards").withColumn("start", start_offset)
    manifest_df.write.parquet(f"{folder.uri}/{MANIFEST}", mode="append")


def _write_shard(
    batches: Iterator[_EncodedBatch],
    folder_uri: str,
    name: str,
    token_dtype: np.dtype,
    shard_tokens: int,
) -> dict[str, int]:
    """Write batches until the shard is full, leaving the rest of the iterator unconsumed."""
    file_system, folder = resolve_file_system(folder_uri)
    doc_ids = []
    lengths = []
    num_documents = 0
    num_tokens = 0
    with file_system.open_output_stream(f"{folder}/{name}.bin") as file:
        for batch_doc_ids, token_ids, offsets in batches:
            file.write(token_ids.astype(token_dtype).tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            num_documents, num_tokens = num_documents + len(
                batch_doc_ids
            ), num_tokens + len(token_ids)
            if num_tokens >= shard_tokens or num_documents >= _SHARD_DOCUMENTS:
                break

    non_null_ids = np.concatenate(doc_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with file_system.open_output_stream(f"{folder}/{name}.idx") as file:
        file.write(_HEADER.pack(_MAGIC, token_dtype.itemsize, first_id))
        file.write(EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes())
        file.write(EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes())
    return {"documents": num_documents, "tokens": num_tokens}


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The binary `ids` column holds little-endian uint32 values, regardless of their width on disk.
    """
    folder_uri = Folder(spark, path).uri
    manifest_df = spark.read.parquet(f"{folder_uri}/{MANIFEST}")
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(shards_df, partial(_read_shards, folder_uri), schema)


def _read_shards(folder_uri: str, manifest: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        reader = ShardReader(folder_uri, entry["name"])
        shard_offsets = reader.bounds(0, len(reader))
        chunk_starts = run_starts(shard_offsets[:-1] // _TOKENS_PER_READ).tolist()
        for start, end in pairwise([*chunk_starts, len(reader)]):
            offsets = shard_offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids(start, end),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        reader.ids(start, end).astype(ID_TYPE), offsets - offsets[0]
                    ),
                }
            )
