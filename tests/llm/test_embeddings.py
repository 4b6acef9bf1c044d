"""Tests for embedding clustering against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tablewarden.llm import embeddings, queries
from tablewarden.llm.embeddings import cluster_embeddings
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import frame, read_input_rows, collect_sorted


def make_embeddings_df(spark, rows):
    return frame(spark, "vec_id bigint, embedding array<double>", rows)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def brute_force_groups(matrix):
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    components = brute_force_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    matrix = np.concatenate(
        [
            base_vectors,
            3 * make_vectors_at_cosine(rng, base_vectors[:2000], 0.9501),
            make_vectors_at_cosine(rng, base_vectors[2000:], 0.9499),
        ]
    )
    actual = np.array(
        collect_sorted(
            cluster_embeddings(
                make_embeddings_df(spark, list(enumerate(matrix.tolist())))
            )
        )
    )[:, 1]
    expected = np.array(brute_force_groups(matrix))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 0


@pytest.mark.parametrize("block_rows", [(40, 40), embeddings.BLOCK_ROWS])
def test_skewed_cell_counts_each_pair_once(spark, as_if_large, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(90, 32)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 60, axis=0), 0.975
    )
    matrix = np.concatenate(
        [
            base_vectors,
            dense_cluster,
            dense_cluster[:20],
            dense_cluster[:5],
            base_vectors[5:8],
        ]
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, list(enumerate(matrix.tolist()))),
        sample_components=32 * 8 * 7,
    )
    assert collect_sorted(result_df) == brute_force_groups(matrix)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_input_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_groups(np.array([row["embedding"] for row in rows]))
    assert collect_sorted(queries.similar_embeddings(spark, sample_dir)) == expected


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    valid_rows += [
        (24, [0.0, 0.0, 2.0]),
        (25, [0.0, 0.0, 3.0]),
        (26, [-1.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = cluster_embeddings(
        with_conflicting_columns(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    assert collect_sorted(result_df, "vec_id", "n_links", "component_id") == [
        *[(vec_id, 0, vec_id) for vec_id in range(12)],
        *[
            (20, 2, 20),
            (21, 2, 20),
            (22, 2, 20),
            (23, 0, 23),
            (24, 1, 24),
            (25, 1, 24),
            (26, 0, 26),
        ],
    ]
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()
