import math

import numpy as np
import pytest

from tests.llm.support import create_embeddings_df, with_extra_columns
from tests.support import collect_sorted_rows
from userlake.llm.neighbours import build_index, find_nearest_neighbours
from userlake.llm.router import partition_graph, build_knn_graph


def generate_clustered_vectors(n_vectors, clusters=40):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(clusters, 16))
    return (
        centroids[np.arange(n_vectors) % clusters]
        + rng.normal(0, 0.35, (n_vectors, 16))
    ).astype(np.float32)


def recall_against_brute_force(result_df, vectors, query_ids):
    """Validate the scores and ranking of each query's ten results, and return recall@10."""
    rows = sorted(collect_sorted_rows(result_df))
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        distances[query_id] = math.inf
        top_k = [(score, vec_id) for *_, vec_id, score in rows[10 * i : 10 * i + 10]]
        assert top_k == sorted(set(top_k)) and all(
            math.isclose(score, distances[vec_id]) for score, vec_id in top_k
        )
        hits += len(
            {vec_id for _, vec_id in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(rows)


def test_reaches_target_recall_with_few_probes_on_clustered_vectors(spark):
    vectors = generate_clustered_vectors(4000)
    df = create_embeddings_df(spark, enumerate(vectors))
    index = build_index(df, partitions=32, sample_size=1500)
    result_df = find_nearest_neighbours(index, df.filter("vec_id % 21 = 0"))
    assert recall_against_brute_force(result_df, vectors, range(0, 4000, 21)) >= 0.93
    assert index.sizes.sum() == 4000 and index.probes <= 5 and index.recall >= 0.97


def test_oversized_partitions_are_split_to_reduce_rows_scanned(spark):
    vectors = generate_clustered_vectors(6000, clusters=200)
    df = create_embeddings_df(spark, enumerate(vectors))
    index = build_index(df, partitions=8, partition_rows=50, sample_size=600)
    result_df = find_nearest_neighbours(index, df.filter("vec_id % 21 = 0"))
    assert recall_against_brute_force(result_df, vectors, range(0, 6000, 21)) >= 0.93
    rows_scanned = index.sizes[
        index.router.ranking(vectors[::21])[:, : index.probes]
    ].sum(axis=1)
    assert (
        len(index.sizes) == 64
        and index.sizes.sum() == 6000
        and rows_scanned.mean() < 6000 / 8
    )


@pytest.mark.parametrize("partition_rows", [4096, 50], ids=["one level", "two levels"])
def test_splits_hot_vector_across_tasks_and_breaks_ties_by_lowest_id(
    spark, partition_rows
):
    vectors = np.random.default_rng(0).normal(size=(900, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors))
    index = build_index(df, partition_rows=partition_rows)
    result_df = find_nearest_neighbours(
        index, df.filter("vec_id % 10 = 0"), part_rows=40
    )
    assert recall_against_brute_force(result_df, vectors, range(0, 900, 10)) >= 0.9
    assert [
        row.vec_id
        for row in result_df.filter("query_id = 600").orderBy("rank").collect()
    ] == list(range(0, 30, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (1, [4, 4]),
        (1, [4, 4]),
        (2, [2.0**127, 0]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_extra_columns(
        create_embeddings_df(spark, rows), "partition", "score", "rank", "row"
    )
    neighbours = collect_sorted_rows(find_nearest_neighbours(build_index(df), df))
    assert (
        neighbours[:2] == [(0, 1, 1, 5.0), (0, 2, 2, 2.0**127)] and len(neighbours) == 6
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    df = create_embeddings_df(spark, rows)
    result_df = find_nearest_neighbours(build_index(df), df)
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(generate_clustered_vectors(1603, clusters=16))
    partition_ids = partition_graph(neighbours, 3, np.random.default_rng(0))
    assert (
        set(np.bincount(partition_ids)) == {200, 201}
        and (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9
    )
