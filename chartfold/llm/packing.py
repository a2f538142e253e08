"""Pack documents into training sequences, with a lower bound to measure packing efficiency.

Chunks are hashed into partitions of bounded size, each packed by best-fit decreasing. A partition
that meets its lower bound is optimal and final. Partitions with an optimality gap are paired, and
the chunks of their underfilled sequences are pooled and repacked. This repeats with new pairs while
it reduces the sequence count. Packing operates only on row ids and lengths.
"""

from functools import partial, reduce
from itertools import combinations, count, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chartfold.llm.arrays import to_binary_array, positions_in_runs
from chartfold.llm.bin_packing import best_fit_decreasing, lower_bound
from chartfold.llm.corpus import wrap_in_struct, select_texts
from chartfold.llm.runtime import map_batches, map_groups, materialize
from chartfold.llm.tokenising import worker_encoder
from chartfold.sources.tables import create_constant_table

_ITEM_COLUMNS = ["item", "tie", "length", "partition"]
_LAYOUT_COLUMNS = [
    *_ITEM_COLUMNS,
    "bin",
    "offset",
    "partition_sequences",
    "partition_bound",
]
_LAYOUT_SCHEMA = ", ".join(f"{name} long" for name in _LAYOUT_COLUMNS)
_ADDED_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
]


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start` in the document, `length`, and
    the `ids` as little-endian unsigned 32-bit integers. An empty text yields one chunk containing
    only `eos_id`.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = worker_encoder(tokenizer_definition).encode(
            batch["text"], eos_id
        )
        doc_indices = np.repeat(
            np.arange(len(batch)), -(-np.diff(doc_offsets) // capacity)
        )
        chunk_indices = positions_in_runs(doc_indices)
        chunk_offsets = np.append(
            doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(token_ids, chunk_offsets),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(documents), chunk_batch, schema)


def pack(
    chunks: DataFrame,
    capacity: int,
    chunks_per_partition: int = 50_000,
    max_repack_passes: int | None = None,
) -> DataFrame:
    """Assign each row a sequence and an offset. Its `length` must be between 1 and `capacity`.

    Adds `sequence_id`, `offset`, the row's `partition`, that partition's sequence count
    (`partition_sequences`) and a lower bound on that count (`partition_bound`), replacing any
    columns with the same names. Each partition has about `chunks_per_partition` rows. Partitions
    above their lower bound are repacked together until a pass saves no sequences, or for at most
    `max_repack_passes` passes if given. Rows are partitioned by position so that duplicates are
    spread out too; the result may therefore depend on how the input is partitioned.
    """
    numbered = wrap_in_struct(chunks.drop(*_ADDED_COLUMNS)).withColumn(
        "item", monotonically_increasing_id()
    )
    numbered = materialize(numbered, "pieces")
    num_partitions = max(1, -(-numbered.count() // chunks_per_partition))
    items = numbered.select(
        "item",
        xxhash64("row.doc_id", "row.piece").alias("tie"),
        col("row.length").cast("long").alias("length"),
        pmod(xxhash64("item"), lit(num_partitions)).alias("partition"),
    )
    layout = map_groups(
        items, "partition", partial(_pack_partition, capacity), _LAYOUT_SCHEMA
    )
    if num_partitions > 1:
        layout = _repack_across_partitions(layout, capacity, max_repack_passes)

    assignments = layout.withColumn(
        "sequence_id", col("bin") * num_partitions + col("partition")
    )
    return numbered.join(assignments, "item").select("row.*", *_ADDED_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into `sequence_id`, `ids`, and per-chunk `doc_ids` and `offsets`."""
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_items(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values(["tie", "item"])
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return items.assign(bin=bins, offset=offsets)


def _with_partition_bounds(layout: pd.DataFrame, capacity: int) -> pa.Table:
    by_partition = layout.groupby("partition")
    with_bounds = layout.assign(
        bin=by_partition["bin"].rank(method="dense") - 1,
        partition_sequences=by_partition["bin"].transform("nunique"),
        partition_bound=by_partition["length"].transform(lower_bound, capacity),
    )
    return pa.table(
        {name: with_bounds[name].to_numpy(np.int64) for name in _LAYOUT_COLUMNS}
    )


def _pack_partition(capacity: int, partition: pa.Table) -> pa.Table:
    items = partition.to_pandas()
    if not items["length"].between(1, capacity).all():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    return _with_partition_bounds(_pack_items(items, capacity), capacity)


def _repack_across_partitions(
    layout: DataFrame, capacity: int, max_passes: int | None
) -> DataFrame:
    """Pair and repack partitions that exceed their lower bound until a pass saves no sequences.

    Only one summary row per partition is collected, and finalised partitions are not rewritten.
    """
    has_gap = col("partition_sequences") > col("partition_bound")
    final_layouts: list[DataFrame] = []
    seen_pairs: set[tuple[int, int]] = set()
    previous_total = None
    for _ in islice(count(), max_passes):
        layout = materialize(layout, "layout")
        partition_stats = layout.select(
            "partition", "partition_sequences", has_gap
        ).distinct()
        counts = partition_stats.collect()
        with_gap = {
            partition_id: sequences for partition_id, sequences, gap in counts if gap
        }
        if (
            len(with_gap) < 2
            or sum(sequences for _, sequences, _ in counts) == previous_total
        ):
            break
        previous_total = sum(with_gap.values())
        groups = _pair_partitions(list(with_gap), seen_pairs)
        seen_pairs.update(pair for group in groups for pair in combinations(group, 2))
        group_lookup = create_constant_table(
            layout.sparkSession,
            [(partition_id, group[0]) for group in groups for partition_id in group],
            "partition long, meeting long",
        )
        final_layouts.append(layout.where(~has_gap))
        with_group = layout.join(group_lookup, "partition")
        layout = map_groups(
            with_group,
            "meeting",
            partial(_repack_partition_group, capacity),
            _LAYOUT_SCHEMA,
        )
    return reduce(DataFrame.unionByName, final_layouts, layout)


def _pair_partitions(
    partitions: list[int], seen_pairs: set[tuple[int, int]]
) -> list[list[int]]:
    """Pair each partition with the next available one, preferring pairs not in `seen_pairs`.

    With an odd number of partitions, the remaining one is added to the last pair.
    """
    unpaired = sorted(partitions, reverse=True)
    groups = []
    while len(unpaired) > 1:
        current = unpaired.pop()
        unseen_indices = (
            i
            for i in reversed(range(len(unpaired)))
            if (current, unpaired[i]) not in seen_pairs
        )
        groups.append([current, unpaired.pop(next(unseen_indices, -1))])
    groups[-1] = sorted(groups[-1] + unpaired)
    return groups


def _repack_partition_group(capacity: int, meeting: pa.Table) -> pa.Table:
    """Repack a partition group's underfilled bins, and redistribute them if fewer are needed."""
    layout = meeting.to_pandas()
    is_underfilled = (
        layout.groupby(["partition", "bin"])["length"].transform("sum") < capacity
    )
    repacked = _pack_items(layout[is_underfilled], capacity)
    if repacked["bin"].nunique() >= (layout[is_underfilled]["offset"] == 0).sum():
        return meeting.select(_LAYOUT_COLUMNS)
    partition_ids = np.unique(layout["partition"])
    redistributed = repacked.assign(
        partition=partition_ids[repacked["bin"] % len(partition_ids)],
        bin=repacked["bin"] + len(layout),
    )
    return _with_partition_bounds(
        pd.concat([layout[~is_underfilled], redistributed]), capacity
    )
