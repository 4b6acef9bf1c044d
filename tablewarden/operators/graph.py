"""Graph algorithms with no depth limit: connected components and reachability."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.numbers import total
from tablewarden.operators.merge import union_all
from tablewarden.operators.skew import HotKeys, skew_join, many_to_many_join
from tablewarden.runtime.scratch import Scratch, materialize
from tablewarden.runtime.session import run_concurrently

# Maximum size of the jump table, as a multiple of the edge count.
MAX_JUMP_GROWTH = 8

# Above this count, per-iteration results are compacted into one table to keep the query plan small.
MAX_FOUND_PARTS = 16


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected bigint edges ``(a, b)``.

    Each component is labelled by one of its nodes. Every iteration maps each node to the minimum-rank
    node among itself and its neighbours, then deduplicates the contracted edges, until none remain.
    Nodes are initially ranked by value, which resolves stars and cliques immediately. If an iteration
    fails to halve the edge count, they are re-ranked by a new hash. This shrinks any graph by a constant
    factor on average, so even long chains converge quickly (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). No adjacency lists are built, and each iteration frees its edges.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        edges_df = materialize(edges_df.select("a", "b"))
        edge_count, rank, mapping_dfs = edges_df.count(), F.col, []
        while edge_count:
            mapping_dfs.append(materialize(_min_rank_neighbours(edges_df, rank)))
            contracted_df = materialize(_contract_edges(edges_df, mapping_dfs[-1]))
            scratch.free(edges_df)
            edges_df, previous_count, edge_count = (
                contracted_df,
                edge_count,
                contracted_df.count(),
            )
            if 2 * edge_count > previous_count:
                rank = partial(F.xxhash64, F.lit(len(mapping_dfs)))

        labels_df = (
            mapping_dfs.pop() if mapping_dfs else edges_df.toDF("node", "component")
        )
        for mapping_df in reversed(mapping_dfs):
            joined_df = skew_join(
                mapping_df,
                labels_df.toDF("component", "merged_into"),
                ["component"],
                "left",
            )
            labels_df = joined_df.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return scratch.keep(labels_df)


def _min_rank_neighbours(
    edges_df: DataFrame, rank: Callable[[str], Column]
) -> DataFrame:
    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    remapped_df = edges_df
    for endpoint in ("a", "b"):
        remapped_df = skew_join(
            remapped_df,
            mapping_df.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            hot=HotKeys(edges_df, [endpoint]),
        )
    endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return remapped_df.filter("new_a != new_b").select(*endpoints).distinct()


def find_reachable_nodes(
    start_nodes_df: DataFrame, edges_df: DataFrame, max_growth: int = MAX_JUMP_GROWTH
) -> DataFrame:
    """Return ``(start, node, distance)`` for all other nodes reachable via ``(source, target)`` edges.

    ``start_nodes_df`` has one column of distinct nodes, and ``distance`` is the shortest path length.
    The breadth-first search stores only pairs that belong to the result and terminates on cycles. Each
    iteration advances ``stride`` levels using a jump table of paths of that length. The stride doubles,
    so a 1,000-node chain takes ten iterations, but only while a path count shows that the jump table
    stays small. This avoids a cross product of a high-degree node's incoming and outgoing edges.
    """
    non_loop_edges_df = edges_df.filter("source != target").selectExpr(
        "source AS node", "target"
    )
    with Scratch(edges_df.sparkSession) as scratch:
        jumps = materialize(non_loop_edges_df.distinct())
        jump_limit = max_growth * jumps.count()
        visited_dfs = [
            materialize(
                start_nodes_df.toDF("start").selectExpr(
                    "start", "start AS node", "0 AS distance"
                )
            )
        ]
        depth, stride, can_double = 0, 1, True
        while True:
            if len(visited_dfs) > MAX_FOUND_PARTS:
                visited_dfs, stale_dfs = [
                    materialize(union_all(visited_dfs))
                ], visited_dfs
                scratch.free(*stale_dfs)
            (new_pairs_df, exhausted), doubled_jumps = run_concurrently(
                edges_df.sparkSession,
                partial(_expand_frontier, union_all(visited_dfs), jumps, depth, stride),
                (
                    partial(_double_jumps, jumps, jump_limit)
                    if can_double
                    else lambda: None
                ),
            )
            visited_dfs.append(new_pairs_df)
            if exhausted:
                return scratch.keep(union_all(visited_dfs).filter("distance > 0"))
            depth, can_double = depth + stride, doubled_jumps is not None
            if can_double:
                scratch.free(jumps)
                jumps, stride = doubled_jumps, 2 * stride


def _expand_frontier(
    known: DataFrame, jumps: DataFrame, depth: int, stride: int
) -> tuple[DataFrame, bool]:
    """Return the new pairs in the ``stride`` levels after ``depth``, and whether the last level is empty."""
    expanded_df = many_to_many_join(
        known.filter(F.col("distance") > depth - stride), jumps, ["node"]
    )
    pairs_df = expanded_df.groupBy("start", F.col("target").alias("node")).agg(
        (F.min("distance") + stride).alias("distance")
    )
    new_pairs_df = materialize(pairs_df.join(known, ["start", "node"], "left_anti"))
    return (
        new_pairs_df,
        new_pairs_df.filter(F.col("distance") == depth + stride).isEmpty(),
    )


def _double_jumps(jumps: DataFrame, limit: int) -> DataFrame | None:
    """Return jumps of twice the length, or None if their count, estimated from node degrees, exceeds ``limit``."""
    endpoints_df = jumps.select(
        F.posexplode(F.array("node", "target")).alias("arrives", "node")
    )
    path_counts_df = endpoints_df.groupBy("node").agg(
        F.expr("double(sum(arrives)) * sum(1 - arrives) AS paths")
    )
    if path_counts_df.agg(total("paths")).first()[0] > limit:
        return None
    paths_df = many_to_many_join(jumps.toDF("origin", "node"), jumps, ["node"]).filter(
        "origin != target"
    )
    return materialize(paths_df.selectExpr("origin AS node", "target").distinct())
