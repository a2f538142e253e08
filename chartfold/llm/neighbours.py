"""Approximate nearest-neighbour search by cosine similarity, using learned partitions.

A router fitted on a bounded sample assigns each vector to its most probable partition and routes
each query to several. Candidates in those partitions are ranked exactly. The number of partitions
to probe depends on the data, so it is calibrated against brute-force search.

Input rows have `vec_id` and `embedding`. A row is ignored if its id is null, or if its vector is
null, is zero, has a null or non-finite component, or differs from the most common length in the
index. Rows are deduplicated on id and vector. Different vectors with the same id are separate
candidates, but share one neighbour list when used as queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from chartfold.functions.ranking import greatest, smallest
from chartfold.llm.arrays import to_list_array
from chartfold.llm.corpus import bounded_sample
from chartfold.llm.cosine import MATCH_SCHEMA, Vectors, find_top_k_matches
from chartfold.llm.routing import (
    Router,
    partition_graph,
    fit_router,
    count_neighbours_by_part,
)
from chartfold.llm.runtime import map_batches, materialize
from chartfold.operators.grouping import top_n_per_group

_GRAPH_NEIGHBOURS = 10
_MIN_SAMPLE_PER_PARTITION = 32


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `partition`, and the router (None for an empty index)."""

    vectors: DataFrame
    dimensions: int
    router: Router | None


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, num_partitions: int = 0
) -> VectorIndex:
    """Fit a router on at most `sample_size` vectors and assign every vector to a partition.

    The partition count defaults to half the square root of the vector count. It is capped at one
    partition per 32 sampled vectors, so a larger corpus needs a larger sample.
    """
    valid = _filter_valid_vectors(vectors)
    length_counts = valid.groupBy(size("embedding").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    rows = materialize(
        valid.filter(size("embedding") == dimensions).distinct(), "vectors"
    )
    if not num_vectors:
        return VectorIndex(rows.withColumn("partition", lit(0)), 0, None)

    sample = bounded_sample(rows, sample_size).toArrow()
    target_partitions = num_partitions or math.isqrt(num_vectors) // 2
    actual_partitions = max(
        1, min(target_partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION)
    )
    unit_vectors = Vectors.of(sample).units()
    edges = _build_knn_graph(rows, unit_vectors)
    labels = partition_graph(unit_vectors, edges, actual_partitions)
    self_loops = np.column_stack([np.arange(len(unit_vectors))] * 2)
    votes = count_neighbours_by_part(
        np.concatenate([edges, self_loops]), labels, actual_partitions
    )
    router = fit_router(unit_vectors, votes / votes.sum(axis=1, keepdims=True))
    assigned = _route_to_partitions(rows, router, 1).withColumn(
        "partition", col("partitions")[0]
    )
    return VectorIndex(
        materialize(assigned.drop("partitions"), "index"), dimensions, router
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 500
) -> np.ndarray:
    """Estimate recall for each probe count, from 1 to the number of partitions.

    Ground truth comes from a brute-force search of the index for at most `sample_size` queries.
    """
    sample = bounded_sample(
        _filter_valid_queries(index, queries), sample_size
    ).toArrow()
    if not len(sample):
        return np.ones(1)
    query_vectors = Vectors.of(sample)
    matches = map_batches(
        index.vectors,
        lambda batch: find_top_k_matches(query_vectors, Vectors.of(batch), k),
        MATCH_SCHEMA,
    )
    true_neighbours = index.vectors.join(broadcast(_select_top_k(matches, k)), "vec_id")
    routes = index.router.likeliest(query_vectors.units(), index.router.parts)
    probe_orders = dict(zip(query_vectors.ids.tolist(), routes.tolist()))
    probe_ranks = [
        probe_orders[row.query_id].index(row.partition)
        for row in true_neighbours.select("query_id", "rank", "partition")
        .distinct()
        .collect()
    ]
    cumulative_hits = np.bincount(
        probe_ranks or [0], minlength=index.router.parts
    ).cumsum()
    return cumulative_hits / cumulative_hits[-1]


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    num_probes: int = 0,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Vectors with the query's own id are excluded, and ties go to the smaller id. Unless `num_probes`
    is given, queries probe the fewest partitions that reach `target_recall` in `recall_by_probes`.
    Each task ranks about `block_rows` vectors against as many queries, so a skewed partition is
    split across tasks.
    """
    if index.router is None:
        empty = index.vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id")
        return empty.withColumn("score", lit(0.0))
    num_probes = (
        num_probes
        or int(np.searchsorted(recall_by_probes(index, queries, k), target_recall)) + 1
    )
    routes = materialize(
        _route_to_partitions(
            _filter_valid_queries(index, queries), index.router, num_probes
        ),
        "routes",
    )
    probes = routes.select(
        "vec_id", "embedding", explode("partitions").alias("partition")
    )

    query_blocks = _block_count(probes, index.router.parts, block_rows)
    vector_blocks = _block_count(index.vectors, index.router.parts, block_rows)
    tile_keys = "partition", "query_block", "vector_block"
    tiled_queries = _replicate_for_block_join(
        probes, ("query_block", query_blocks), ("vector_block", vector_blocks)
    )
    tiled_vectors = _replicate_for_block_join(
        index.vectors, ("vector_block", vector_blocks), ("query_block", query_blocks)
    )

    def rank_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return pa.table({})
        return pa.table(
            find_top_k_matches(Vectors.of(query_table), Vectors.of(vector_table), k)
        )

    tiles = tiled_queries.groupBy(*tile_keys).cogroup(tiled_vectors.groupBy(*tile_keys))
    return _select_top_k(tiles.applyInArrow(rank_tile, MATCH_SCHEMA), k)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_n_per_group(
        matches, ["query_id"], [greatest("score"), smallest("vec_id")], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .filter(size("embedding") == index.dimensions)
        .distinct()
    )


def _build_knn_graph(df: DataFrame, unit_vectors: np.ndarray) -> np.ndarray:
    """Return the sample's k-NN graph as an edge list of (vector, neighbour) indices."""
    spark = df.sparkSession
    broadcast_sample = spark.sparkContext.broadcast(
        Vectors(np.arange(len(unit_vectors)), unit_vectors)
    )

    def find_neighbours(nodes: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = broadcast_sample.value.take(nodes["id"].to_numpy())
        return find_top_k_matches(
            query_vectors, broadcast_sample.value, _GRAPH_NEIGHBOURS
        )

    edges = map_batches(
        spark.range(len(unit_vectors)), find_neighbours, MATCH_SCHEMA
    ).toArrow()
    return np.column_stack([edges["query_id"].to_numpy(), edges["vec_id"].to_numpy()])


def _route_to_partitions(df: DataFrame, router: Router, num_probes: int) -> DataFrame:
    """Add a `partitions` column with each vector's `num_probes` most probable partitions."""

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        top_partitions = router.likeliest(Vectors.of(batch).units(), num_probes).astype(
            np.int32
        )
        offsets = np.arange(len(batch) + 1) * top_partitions.shape[1]
        return batch.append_column(
            "partitions", to_list_array(top_partitions.ravel(), offsets)
        )

    return map_batches(
        df, route_batch, f"{df.schema.toNullable().toDDL()}, partitions array<int>"
    )


def _block_count(df: DataFrame, num_partitions: int, block_rows: int) -> Column:
    """Return a column with the number of blocks that each row's `partition` is split into."""
    sizes = dict(df.groupBy("partition").count().collect())
    block_counts = np.array(
        [
            sizes.get(partition, 0) // block_rows + 1
            for partition in range(num_partitions)
        ],
        np.int32,
    )
    return get(lit(block_counts), "partition")


def _replicate_for_block_join(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> DataFrame:
    """Hash each row into one block of this join side and replicate it for each block of the other."""
    block = pmod(F.hash("vec_id", "embedding"), this_side[1])
    other_blocks = explode(sequence(lit(0), other_side[1] - 1))
    return df.select("*", block.alias(this_side[0]), other_blocks.alias(other_side[0]))
