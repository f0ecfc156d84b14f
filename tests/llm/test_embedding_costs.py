"""Test that the embedding join avoids needless shuffles and comparisons and finds the same matches on every code path."""

import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.costs import measured
from tests.llm.support import collect_by_id, create_embeddings_df
from tests.llm.test_embedding_duplicates import (
    brute_force_links,
    generate_near_duplicate_vectors,
)
from tests.support import get_physical_plan
from userlake.llm.embedding_duplicates import (
    _iter_candidate_pairs,
    _assign_grid_cells,
    _rotate,
    cluster_embedding_duplicates,
)
from userlake.operators.skew import HOT_KEY_ROWS_SETTING


def test_grid_assignment_uses_all_axes_without_interpreted_lambdas(spark):
    points = np.random.default_rng(0).integers(-30, 30, (60, 8)).tolist()
    schema = "scope int, node long, copies long, embedding array<float>, rotated array<short>"
    vectors_df = spark.createDataFrame(
        [(0, node, 1, [1.0] * 8, point) for node, point in enumerate(points)], schema
    )
    cells_df = _assign_grid_cells(vectors_df, min_cosine=1.0, cell_rows=1)

    # With min_cosine=1 only the rounding margin remains, giving a radius of 3 and a cell width of 9.
    expected = [
        (
            node,
            ",".join(map(str, cell)),
            sum((cell[axis] - x // 9) << axis for axis, x in enumerate(point)),
        )
        for node, point in enumerate(points)
        for cell in itertools.product(*({x // 9, (x + 3) // 9} for x in point))
    ]
    assert sorted(cells_df.select("node", "cell", "guest").collect()) == sorted(
        expected
    )
    assert "lambdafunction" not in get_physical_plan(cells_df)


def test_label_with_few_partitions_is_not_shuffled_per_block(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(1000, 128)).astype(np.float32)
    df = create_embeddings_df(spark, zip(range(1000), vectors, [0] * 1000))
    with measured(spark, tmp_path) as metrics:
        clusters = collect_by_id(cluster_embedding_duplicates(df, part_rows=600))
    assert clusters == {node: (0, node, True) for node in range(1000)}
    assert metrics.shuffled_rows < 8 * 1000


def test_labels_with_and_without_grid_match_brute_force(spark):
    vectors, labels = generate_near_duplicate_vectors(900, 30)
    df = create_embeddings_df(spark, zip(range(900), vectors, labels))
    assert collect_by_id(
        cluster_embedding_duplicates(df, part_rows=50)
    ) == brute_force_links(vectors, labels)


def test_vectors_are_sorted_by_hash_first(spark, as_if_large):
    plan = get_physical_plan(
        cluster_embedding_duplicates(
            create_embeddings_df(spark, [(1, [1, 0], 0), (2, [1, 0], 0)])
        )
    )
    assert set(re.findall(r"Sort \[(\w+)#.*embedding#", plan)) == {"digest"}


@pytest.mark.parametrize("hot_key_rows", [20, 50_000])
def test_skewed_duplicates_and_invalid_rows_yield_one_row_per_id(
    spark, as_if_large, set_conf, hot_key_rows
):
    set_conf(HOT_KEY_ROWS_SETTING, str(hot_key_rows))
    duplicates = [
        (vec_id, [3, zero, 1], 0) for vec_id, zero in enumerate([0.0, -0.0] * 20)
    ]
    invalid = [
        (None, 0),
        ([], 0),
        ([0, 0, 0], 0),
        ([3, None, 1], 0),
        ([3, math.nan, 1], 0),
        ([3, 0, 1], None),
    ] * 7
    singletons = [
        (vec_id, *row) for vec_id, row in enumerate([*invalid, ([3, 0, 1], 1)], 100)
    ]
    df = create_embeddings_df(
        spark,
        [
            *duplicates,
            *singletons,
            duplicates[5],
            (7, [2, 9, 9], 0),
            (None, [3, 0, 1], 0),
        ],
    )
    expected = {row[0]: (39, 0, row[0] == 0) for row in duplicates} | {
        row[0]: (0, row[0], True) for row in singletons
    }
    # This vector's cosine similarity with itself rounds to just below 1, so duplicates match only by exact equality.
    assert collect_by_id(cluster_embedding_duplicates(df, min_cosine=1.0)) == expected


def test_tile_yields_each_candidate_pair_once_and_no_empty_batches():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 64))
    vectors[-5:] = vectors[:5] + 0.05 * rng.normal(size=(5, 64))
    constant_columns = {"block": None, "low": 0, "high": 0, "part": 0, "guest": 0}
    tile = {name: [value] * 700 for name, value in constant_columns.items()} | {
        "rotated": _rotate(pa.array(list(vectors)))
    }
    batches = list(_iter_candidate_pairs(pa.table(tile), 0.98))
    pairs = [
        sorted((left[row], right[column]))
        for left, right, mask in batches
        for row, column in np.argwhere(mask)
    ]
    assert [pairs.count([node, 695 + node]) for node in range(5)] == [1] * 5
    assert all(mask.any() for _, _, mask in batches)
