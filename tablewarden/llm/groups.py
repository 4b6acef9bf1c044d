"""Group near-duplicates into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graph import connected_components
from tablewarden.operators.skew import skew_join
from tablewarden.runtime.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the ``(left, right)`` edges and return each node's root, its component's lowest index.

    This lets a task emit one edge from each row to its root, regardless of how many edges it found.
    """
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_component_ids(
    members_df: DataFrame, id_column: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest member id in the connected component of each row's ``node``.

    Exact duplicates share a node, so they are grouped without needing an edge.
    """
    joined_df = skew_join(members_df, connected_components(edges_df), ["node"], "left")
    assigned_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "node"))
    )
    stats_df = assigned_df.groupBy("component").agg(
        F.min(id_column).alias("first"), F.count("*").alias("members")
    )
    non_singletons_df = materialize(stats_df.filter("members > 1").drop("members"))
    labelled_df = skew_join(assigned_df, non_singletons_df, ["component"], "left")
    return labelled_df.select(
        *members_df.columns, F.coalesce("first", id_column).alias("component_id")
    )
