import math

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    create_embeddings_df,
    brute_force_components,
    with_extra_columns,
)
from userlake.llm.embedding_duplicates import cluster_embedding_duplicates


def brute_force_links(vectors, labels, min_cosine=0.98):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    cluster_ids = brute_force_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        node: (int(adjacency[node].sum()), cluster_ids[node], cluster_ids[node] == node)
        for node in cluster_ids
    }


def generate_near_duplicate_vectors(n_vectors, dim):
    """Generate labelled, clustered vectors: many near the threshold, a third in one cluster, and some exact duplicates."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(30, dim))[
        np.where(np.arange(n_vectors) % 3, rng.integers(30, size=n_vectors), 0)
    ]
    vectors = centroids + rng.normal(size=(n_vectors, dim)) * rng.uniform(
        0.05, 0.25, (n_vectors, 1)
    )
    vectors *= rng.uniform(0.01, 100, (n_vectors, 1))
    vectors[::7] = vectors[3]
    return vectors.astype(np.float32), rng.choice(3, n_vectors, p=[0.8, 0.15, 0.05])


@pytest.mark.parametrize("length, part_rows", [(64, 4096), (21, 60), (3, 100)])
def test_clusters_match_brute_force(spark, length, part_rows):
    vectors, labels = generate_near_duplicate_vectors(600, length)
    df = create_embeddings_df(spark, zip(range(600), vectors, labels))
    assert collect_by_id(
        cluster_embedding_duplicates(df, part_rows=part_rows)
    ) == brute_force_links(vectors, labels)


def test_unscoped_clustering_compares_all_vectors_on_large_input_path(
    spark, as_if_large
):
    vectors, labels = generate_near_duplicate_vectors(300, 16)
    clusters_df = cluster_embedding_duplicates(
        create_embeddings_df(spark, zip(range(300), vectors, labels)), 0.9, within=None
    )
    assert collect_by_id(clusters_df) == brute_force_links(vectors, 0 * labels, 0.9)


def test_invalid_and_unmatched_rows_form_singleton_clusters(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    singletons = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(invalid_vectors + [[1, 0, 0]], 10)
    ]
    singletons += [
        (30, [1, 0], None),
        (31, [1, 0], None),
        (32, [1, 0], 1),
        (33, [-1, 0], 0),
    ]
    duplicates = [
        (2, [1, 0], 0),
        (2, [1, 0], 0),
        (1, [3e38, 0], 0),
        (3, [1e-44, -0.0], 0),
        (None, [1, 0], 0),
    ]
    df = with_extra_columns(
        create_embeddings_df(spark, singletons + duplicates),
        "scope",
        "node",
        "kept",
        "row",
    )
    expected = {row[0]: (0, row[0], True) for row in singletons} | {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
    }
    assert collect_by_id(cluster_embedding_duplicates(df)) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embedding_duplicates(create_embeddings_df(spark, [])).collect() == []
