"""Near-duplicate embedding detection using spherical k-means cells and blockwise cosine similarity.

Identical vectors are deduplicated first. Each remaining vector is assigned to the cells of its nearest
centroids, so pairs across a cell boundary are still compared. A pair is counted only in its lowest shared
cell. Large cells are split into blocks, and each pair of blocks (a tile) is one unit of work. Tasks emit
one row per matched vector rather than per pair. The method follows Abbas et al., "SemDeDup", 2023.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import (
    flatten_lists,
    map_batches,
    arrow_offsets,
    concat_ranges,
    slices,
)
from tablewarden.llm.corpus import deduplicate_by_id
from tablewarden.llm.groups import assign_component_ids, union_components
from tablewarden.operators.skew import skew_join
from tablewarden.runtime.scratch import Scratch, materialize

MIN_COSINE = 0.95
CELLS_PER_VECTOR = 4

# Maximum total vector components in the k-means training sample. Also bounds the centroid broadcast size.
SAMPLE_COMPONENTS = 1 << 24
SAMPLE_ROWS_PER_CELL = 8
FITTING_PASSES = 8

# The block size is twice the mean cell size, clamped to this range.
BLOCK_ROWS = (256, 16384)
PRODUCTS_AT_ONCE = 1 << 20


def cluster_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    cells_per_vector: int = CELLS_PER_VECTOR,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicate ``(vec_id, embedding)`` rows and return ``(vec_id, n_links, component_id, kept)``.

    Matches have a cosine similarity of at least ``min_cosine`` in double precision. A pair is missed only if
    it shares no cell, so raising ``cells_per_vector`` improves recall. Each cluster's smallest id is kept.

    Vectors that are null, empty, all zeros, or contain null or non-finite values never match, nor do
    vectors of different dimensions. Identical valid vectors always match. Input is deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input gives an empty result.
    """
    with Scratch(vectors_df.sparkSession) as scratch:
        vectors_df = deduplicate_by_id(
            vectors_df.select(F.col("vec_id").cast("bigint"), "embedding"), "vec_id"
        )
        is_valid_expr = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        digest_expr = (
            "struct(xxhash64(0, embedding) AS low, xxhash64(1, embedding) AS high)"
        )
        hashed_df = vectors_df.selectExpr(
            "*", f"if({is_valid_expr}, {digest_expr}, NULL) AS digest"
        )
        aggs = [
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ]
        distinct_df = materialize(
            hashed_df.filter("digest IS NOT NULL").groupBy("digest").agg(*aggs)
        )

        matches_df = materialize(
            _compare_within_cells(
                distinct_df, min_cosine, cells_per_vector, sample_components
            )
        )
        duplicates_df = materialize(distinct_df.filter("copies > 1").drop("embedding"))
        members_df = skew_join(
            hashed_df.drop("embedding"), duplicates_df, ["digest"], "left"
        )
        members_df = materialize(
            members_df.selectExpr("vec_id", "coalesce(node, vec_id) AS node", "copies")
        )
        labelled_df = assign_component_ids(
            members_df,
            "vec_id",
            matches_df.filter("root != node").selectExpr("root AS a", "node AS b"),
        )

        match_counts_df = materialize(
            matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
        )
        joined_df = skew_join(labelled_df, match_counts_df, ["node"], "left")
        n_links_expr = "coalesce(partners, 0) + coalesce(copies - 1, 0) AS n_links"
        return scratch.keep(
            joined_df.selectExpr(
                "vec_id", n_links_expr, "component_id", "vec_id = component_id AS kept"
            )
        )


def spherical_k_means(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit unit-norm centroids to randomly ordered unit vectors. Centroids of empty cells are left unchanged."""
    centroids = sample[:num_cells]
    for _ in range(FITTING_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _compare_within_cells(
    distinct_df: DataFrame,
    min_cosine: float,
    cells_per_vector: int,
    sample_components: int,
) -> DataFrame:
    """Return ``(node, partners, root)``: each matched node's match count and component root, per tile."""
    count, dim = distinct_df.agg(
        F.count("*"), F.mode(F.size("embedding"), deterministic=True)
    ).first()
    if not count:
        return distinct_df.selectExpr("node", "copies AS partners", "node AS root")

    # Choose the number of cells so that assigning and comparing vectors cost about the same.
    sample_rows = max(sample_components // dim, SAMPLE_ROWS_PER_CELL)
    num_cells = min(
        math.ceil(cells_per_vector * math.sqrt(count / 2)),
        sample_rows // SAMPLE_ROWS_PER_CELL,
        count,
    )
    sample_rows = num_cells * SAMPLE_ROWS_PER_CELL
    sampled_df = distinct_df.withColumn(
        "draw", F.pmod(F.xxhash64("node"), F.lit(count))
    ).filter(F.col("draw") < 2 * sample_rows)
    sample = (
        sampled_df.orderBy("draw", "node")
        .limit(sample_rows)
        .select(F.slice("embedding", 1, dim))
        .toArrow()
    )
    centroids = spherical_k_means(
        _normalize_vectors(sample.column(0).combine_chunks(), dim, np.float32),
        num_cells,
    )
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nearest = _nearest_cells(
            _normalize_vectors(batch["embedding"], dim, np.float32),
            centroids_bc.value,
            cells_per_vector,
        )
        lengths = np.full(len(nearest), nearest.shape[1])
        yield batch.append_column(
            "cells", pa.ListArray.from_arrays(arrow_offsets(lengths), nearest.ravel())
        )

    def find_matches(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    nodes_df = distinct_df.select("node", "copies", "embedding")
    assigned_df = materialize(
        map_batches(
            nodes_df, assign_cells, f"{nodes_df.schema.toDDL()}, cells array<int>"
        )
    )
    block_rows = int(np.clip(2 * count * cells_per_vector // num_cells, *BLOCK_ROWS))
    tiles = _replicate_to_tiles(assigned_df, block_rows).groupBy(
        "cell", "low_block", "high_block", "width"
    )
    return tiles.applyInArrow(find_matches, "node bigint, partners bigint, root bigint")


def _replicate_to_tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile that includes its block, in each of its cells."""
    exploded_df = assigned_df.selectExpr(
        "*", "size(embedding) AS width", "explode(cells) AS cell"
    )
    block_counts_df = exploded_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    joined_df = exploded_df.join(F.broadcast(block_counts_df), "cell")
    replicated_df = joined_df.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return replicated_df.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    cell, low_block, high_block, dim = (
        tile[name][0].as_py() for name in ("cell", "low_block", "high_block", "width")
    )
    unit_vectors = _normalize_vectors(
        tile["embedding"].combine_chunks(), dim, np.float64
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    row_indices = np.flatnonzero(block_ids == low_block)
    col_indices = np.flatnonzero(block_ids == high_block)

    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    col_vectors = unit_vectors[col_indices].T
    for chunk in slices(np.full(len(row_indices), len(col_indices)), PRODUCTS_AT_ONCE):
        left, right = np.nonzero(
            unit_vectors[row_indices[chunk]] @ col_vectors >= min_cosine
        )
        left = row_indices[chunk][left]
        right = col_indices[right]
        keep_mask = (left < right) | (low_block != high_block)
        right_cells = cells[right]
        for left_cell in cells[left].T:
            keep_mask &= (left_cell >= cell) | (left_cell[:, None] != right_cells).all(
                axis=1
            )
        left, right = left[keep_mask], right[keep_mask]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        roots = union_components(roots, left, right)
    return pa.table(
        {"node": nodes, "partners": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)


def _normalize_vectors(vectors: pa.Array, dim: int, dtype: type) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` components and return them as L2-normalized matrix rows."""
    unit_vectors = np.zeros((len(vectors), dim), dtype)
    for chunk in slices(np.maximum(flatten_lists(vectors)[1], dim), PRODUCTS_AT_ONCE):
        values, lengths = flatten_lists(vectors[chunk])
        matrix = np.zeros((len(lengths), dim))
        positions = concat_ranges(0, lengths)
        matrix[np.arange(dim) < lengths[:, None]] = values.to_numpy()[positions < dim]
        # Scaling by the largest component first keeps the squares from overflowing.
        for norm_func in (partial(np.linalg.norm, ord=np.inf), np.linalg.norm):
            norms = norm_func(matrix, axis=1, keepdims=True)
            np.divide(matrix, norms, out=matrix, where=norms > 0)
        unit_vectors[chunk] = matrix
    return unit_vectors


def _nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(unit_vectors), min(count, len(centroids))), np.int32)
    for chunk in slices(np.full(len(unit_vectors), len(centroids)), PRODUCTS_AT_ONCE):
        similarities = unit_vectors[chunk] @ centroids.T
        for rank in range(nearest.shape[1]):
            nearest[chunk, rank] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), nearest[chunk, rank]] = -np.inf
    return nearest
