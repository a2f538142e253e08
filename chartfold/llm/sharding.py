"""Shard assignment by vector bin packing, balancing bytes, tokens and rows together.

Groups are assigned largest first, each to the shard whose residual capacity has the highest dot
product with its demand. The few heavy groups are packed first, in one task. The rest are hashed
into buckets of bounded size (lanes), and each lane packs its own share of the remaining capacity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    xxhash64,
)

from chartfold.functions.ranking import smallest
from chartfold.llm.corpus import text_digest, sanitize_text
from chartfold.llm.runtime import map_groups, materialize
from chartfold.operators.joins import lookup
from chartfold.operators.sequences import with_sequence_columns

# Per-row storage overhead in bytes, in addition to the text.
ROW_OVERHEAD = 16

_DIMENSIONS = ("size", "tokens", "rows")

# Bytes take priority when the dimensions cannot all be balanced, e.g. with many tiny duplicates.
_DIMENSION_WEIGHTS = np.array([16.0, 4.0, 1.0])

# A group is heavy if it fills at least 1/64 of a shard in any dimension, so there are at most
# 3 * 64 heavy groups per shard.
_HEAVY_GROUP_DIVISOR = 64

_FILLERS_PER_SHARD = 3


def assign_shards(
    documents_df: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Assign each document a zero-based `shard` and `slot`. Slots are contiguous and shuffled.

    Also returns `doc_id`, `size` (UTF-8 bytes plus row overhead), `tokens` and `text_crc32`.
    Documents with the same `group` (default: the text) share a shard even if they exceed its
    capacity; the other shards are then balanced among themselves. `tokens` defaults to the word
    count, and nulls count as 0. Each task packs about `lane_groups` groups.
    """
    text = sanitize_text()
    tokens = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    sizes_df = documents_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_digest(text if group is None else group.cast("string")).alias("group"),
        (octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        crc32(text).alias("text_crc32"),
        monotonically_increasing_id().alias("row"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    groups_df = materialize(
        sizes_df.withColumn("rows", lit(1)).groupBy("group").agg(*_dimension_sums()),
        "groups",
    )
    assigned_df = lookup(
        sizes_df, _place_groups(groups_df, num_shards, lane_groups), ["group"], "inner"
    )
    order = [smallest(xxhash64("doc_id", "group")), smallest("row")]
    return with_sequence_columns(assigned_df, ["shard"], order).select(
        "doc_id",
        "size",
        "tokens",
        "text_crc32",
        "shard",
        (col("position") - 1).alias("slot"),
    )


def _dimension_sums() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _DIMENSIONS]


def _place_groups(groups_df: DataFrame, num_shards: int, lane_groups: int) -> DataFrame:
    num_groups, *totals = groups_df.agg(count("*"), *_dimension_sums()).first()
    target_load = np.maximum(totals, 1) / num_shards
    load_fractions = [
        col(name) / float(target) for name, target in zip(_DIMENSIONS, target_load)
    ]
    is_heavy = greatest(*load_fractions) * _HEAVY_GROUP_DIVISOR >= 1

    def pack_groups(df: DataFrame, num_lanes: int, room: np.ndarray) -> DataFrame:
        bucketed_df = df.withColumn("lane", pmod(xxhash64("group"), lit(num_lanes)))
        schema = "group string, size long, tokens long, rows long, shard int"
        return map_groups(
            bucketed_df, "lane", partial(_pack_lane, target_load, room), schema
        )

    heavy_df = materialize(
        pack_groups(groups_df.filter(is_heavy), 1, np.ones((num_shards, 3))),
        "heavy-groups",
    )
    loads = np.zeros((num_shards, 3))
    for shard, *load in heavy_df.groupBy("shard").agg(*_dimension_sums()).collect():
        loads[shard] = load
    capacity = np.column_stack(
        [_remaining_capacity(load, total) for load, total in zip(loads.T, totals)]
    )
    light_df = pack_groups(
        groups_df.filter(~is_heavy), num_groups // lane_groups + 1, capacity
    )
    return heavy_df.unionByName(light_df).select("group", "shard")


def _remaining_capacity(loads: np.ndarray, total: float) -> np.ndarray:
    """Allocate the rest of `total` by water-filling the least-loaded shards to a common level."""
    sorted_loads = np.sort(loads)
    levels = (total - loads.sum() + sorted_loads.cumsum()) / np.arange(
        1, len(loads) + 1
    )
    return np.maximum(levels.min() - loads, 0)


def _placement_order(demands: np.ndarray, num_shards: int) -> np.ndarray:
    """Order groups by descending maximum demand, saving a few of the smallest to fill gaps.

    Row count is the dominant demand of all short documents, so they tie and stay mixed. Sorting by
    bytes would put the shortest last and send them all to shards with spare bytes, skewing rows.
    """
    smallest_first = np.argsort(demands @ _DIMENSION_WEIGHTS, kind="stable")
    fillers, remaining = np.split(smallest_first, [_FILLERS_PER_SHARD * num_shards])
    remaining = np.sort(remaining)
    largest_first = remaining[
        np.argsort(-demands[remaining].max(axis=1), kind="stable")
    ]
    return np.concatenate([largest_first, fillers[::-1]])


def _pack_lane(fair: np.ndarray, room: np.ndarray, lane: pa.Table) -> pa.Table:
    """Assign a lane's groups to shards with capacities proportional to `room`.

    Demands are normalized by `fair`, the target load per shard in each dimension.
    """
    lane = lane.sort_by("group")
    demands = np.column_stack([lane[name].to_numpy() for name in _DIMENSIONS]) / fair

    # Permute the shards per lane so that small packing errors cancel out across lanes.
    shard_order = np.random.default_rng(lane["lane"][0].as_py()).permutation(len(room))
    residual = (
        room[shard_order] / np.maximum(room.sum(axis=0), 1e-9) * demands.sum(axis=0)
    )
    assignments = np.zeros(len(lane), np.int32)
    for index in _placement_order(demands, len(room)).tolist():
        demand = demands[index]
        fits = residual[:, 0] >= min(demand[0], residual[:, 0].max())
        best_index = np.where(
            fits, residual @ (demand * _DIMENSION_WEIGHTS), -np.inf
        ).argmax()
        residual[best_index] -= demand
        assignments[index] = shard_order[best_index]
    return lane.drop_columns("lane").append_column("shard", pa.array(assignments))
