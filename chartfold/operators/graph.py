"""Root resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from chartfold.operators.joins import lookup
from chartfold.workspace import as_table, checkpoint, checkpoint_with_total


def follow_links(links_df: DataFrame) -> DataFrame:
    """Resolve each `node` to its root, given at most one link per node to a different `target`.

    Returns `node`, `root`, `hops` and `on_cycle` for every node with a link. If the path enters a
    cycle, `hops` is null and the root is the smallest node in that cycle.

    Uses pointer jumping: each open path is extended by the path starting at its target. The first
    iteration, in which most paths finish, extends once; later ones extend three times, quadrupling
    the length. Finished paths are not checkpointed again.
    """
    open_df = all_paths_df = checkpoint(links_df).select(
        "node",
        "target",
        lit(1).cast("long").alias("hops"),
        col("target").alias("lowest"),
        lit(True).alias("open"),
    )
    finished_df = all_paths_df.limit(0)
    prev_open_count = None
    while True:
        for _ in range(3 if prev_open_count else 1):
            open_df = _extend_paths(open_df, all_paths_df)
        paths_df, open_count = checkpoint_with_total(
            open_df, col("open"), save=as_table
        )
        open_df = paths_df.filter("open")
        all_paths_df = finished_df.union(paths_df)
        finished_df = finished_df.union(paths_df.filter("NOT open"))
        resolved_df = finished_df.selectExpr(
            "node", "target AS root", "hops", "false AS on_cycle"
        )
        if not open_count:
            return resolved_df
        # An acyclic chain finishes at least one path per iteration, so an unchanged count means
        # that all remaining paths lead into cycles.
        if open_count == prev_open_count:
            cyclic_df, unresolved_count = checkpoint_with_total(
                _find_cycle_roots(open_df), isnull("root")
            )
            if not unresolved_count:
                return resolved_df.unionByName(cyclic_df)
        prev_open_count = open_count


def _extend_paths(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    extensions_df = all_paths_df.select(
        col("node").alias("target"),
        struct("target", "hops", "lowest", "open").alias("onward"),
    )
    return lookup(paths_df, extensions_df, ["target"]).select(
        "node",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        least("lowest", "onward.lowest").alias("lowest"),
        coalesce("onward.open", lit(False)).alias("open"),
    )


def _find_cycle_roots(cyclic_df: DataFrame) -> DataFrame:
    """Find the roots of paths that enter a cycle, or null if a path is still too short to resolve.

    A node that is the minimum of its own path has traversed its whole cycle and is the smallest
    node in it. The targets of all paths with that minimum are the cycle's members.
    """
    cycle_minima_df = cyclic_df.filter("node = lowest").select("lowest")
    members_df = (
        lookup(cyclic_df, cycle_minima_df, ["lowest"], "left_semi")
        .select("target", col("lowest").alias("root"))
        .distinct()
    )
    on_cycle_df = members_df.select(
        col("target").alias("node"), lit(True).alias("on_cycle")
    )
    return lookup(
        lookup(cyclic_df, members_df, ["target"]), on_cycle_df, ["node"]
    ).select(
        "node",
        "root",
        lit(None).cast("long").alias("hops"),
        isnotnull("on_cycle").alias("on_cycle"),
    )


def _relabel_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    mapping_df = roots_df.toDF(column, "_root")
    return (
        lookup(df, mapping_df, [column])
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _distinct_edges(pairs_df: DataFrame) -> DataFrame:
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("target")
    )
    return edges_df.filter("node <> target").distinct()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node in its component.

    Returns `node` and `root`, excluding nodes that are their own root.

    Each iteration hooks nodes to their smallest neighbour and contracts the resulting trees to
    their roots. The graph at least halves every two iterations, and no task holds an adjacency list.
    """
    edges_df, edge_count = checkpoint_with_total(
        _distinct_edges(pairs_df), save=as_table
    )
    labels_df = edges_df.toDF("node", "root").limit(0)
    contractions = []
    while edge_count:
        parents_df = edges_df.groupBy("node").agg(F.min("target").alias("target"))
        roots_df = follow_links(parents_df).select("node", "root")
        contractions.append(roots_df)
        contracted_df = _relabel_with_roots(
            _relabel_with_roots(edges_df, "node", roots_df), "target", roots_df
        )
        edges_df, edge_count = checkpoint_with_total(
            _distinct_edges(contracted_df), save=as_table
        )
    for roots_df in contractions:
        labels_df = _relabel_with_roots(labels_df, "root", roots_df).unionByName(
            roots_df
        )
    return labels_df
