import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import edit_distance
from userlake.operators import ordered
from userlake.operators.components import connected_components
from userlake.operators.edit_distance import fuzzy_join
from userlake.operators.expand import repeat_rows
from userlake.operators.kmeans import kmeans_labels
from userlake.operators.quantiles import percentile, quantile_grid, rank_values
from userlake.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys, lookup


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 6,000 rows, half of which have a null key."""
    return spark.range(6000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id") % 1000)
    )


def test_hot_keys_are_detected_from_a_sample(skewed, set_conf):
    assert not find_hot_keys(skewed, ["key"])
    set_conf(HOT_KEY_ROWS_SETTING, "1000")
    assert skewed.filter(find_hot_keys(skewed, ["key"]).condition()).select(
        "key"
    ).distinct().collect() == [(None,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_and_avoids_skew(spark, skewed, as_if_large, how):
    df = skewed.fillna(0)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined = lookup(df, lookup_df, ["key"], how)
    assert sorted(joined.collect()) == sorted(df.join(lookup_df, "key", how).collect())
    assert max_partition_rows(joined) < 1000


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(ValueError, match="same types"):
        lookup(skewed, skewed.select(F.col("id").cast("int").alias("key")), ["key"])


def test_window_measures_match_python_reference_and_avoid_skew(skewed, as_if_large):
    value = F.when(F.col("id") % 1700 < 3, 9000 - F.col("id"))
    measures = {
        "before": ordered.sum_before(F.col("id")),
        "total": ordered.group_sum(F.col("id")),
        "least": ordered.min_before(F.col("value")),
        "last": ordered.last_before(F.col("value")),
        "next": ordered.next_row("id"),
    }
    result = ordered.with_window_measures(
        skewed.withColumn("value", value), ["key"], ["id"], measures
    )
    assert max_partition_rows(result.filter("before >= 0")) < 1000

    rows = sorted(result.collect(), key=lambda row: (str(row.key), row.id))
    assert len(rows) == 6000
    for _, group in itertools.groupby(rows, lambda row: row.key):
        group, running_sum, seen = list(group), 0, []
        total = sum(row.id for row in group)
        for row, next_row in itertools.zip_longest(group, group[1:]):
            assert (row.before, row.total, row.least) == (
                running_sum,
                total,
                min(seen, default=None),
            )
            assert (row.last, row.next) == (
                seen[-1] if seen else None,
                next_row and (next_row.id,),
            )
            running_sum += row.id
            seen += [row.value] if row.value else []


def test_quantiles_match_numpy(spark, as_if_large):
    values = {
        "one": [5.0],
        "ties": [1.0] * 70 + [2.0] * 30,
        "many": np.random.default_rng(0).normal(size=333).tolist(),
    }
    df = spark.createDataFrame(
        [(key, v) for key, group in values.items() for v in group],
        "key string, v double",
    )
    ranked = rank_values(df, ["key"], "v")
    for key, *actual in (
        ranked.groupBy("key")
        .agg(*(percentile("v", p) for p in (0, 33, 70, 100)))
        .collect()
    ):
        assert actual == pytest.approx(np.percentile(values[key], [0, 33, 70, 100]))
    for key, grid in quantile_grid(ranked, ["key"], "v", 10).collect():
        assert grid == [
            sorted(values[key])[(2 * i + 1) * len(values[key]) // 20] for i in range(10)
        ]


def test_repeat_rows_numbers_rows_consecutively_and_balances_partitions(spark):
    repeat_counts = spark.createDataFrame(
        [(1, 2_000_003), (2, 1), (3, 0), (4, None), (5, -2), (6, 100)], "key int, n int"
    )
    repeated = repeat_rows(repeat_counts, "n", "no", ["key"])
    actual = (
        repeated.groupBy("key")
        .agg(F.count("*"), F.count_distinct("no"), F.min("no"), F.max("no"))
        .collect()
    )
    assert sorted(actual) == [
        (key, n, n, 1, n) for key, n in [(1, 2_000_003), (2, 1), (6, 100)]
    ]
    assert (
        max_partition_rows(repeated)
        < 2 * 2_000_104 / spark.sparkContext.defaultParallelism
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(1000, 9000), 8000)
    groups = [chain, list(range(10_000, 13_000)), [-5, 0, 2**62], [20_000, 20_001]]
    edges = [
        *itertools.pairwise(chain),
        *((12_999, leaf) for leaf in groups[1]),
        (-5, 0),
        (0, 2**62),
        (2**62, -5),
    ]
    edges += [(20_000, 20_001), (20_001, 20_000), (7, 7)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min_id, len(g))
        for g, min_id in zip(groups, map(min, groups))
        for node in g
    )


def test_giant_component_avoids_skew_without_aqe(
    spark, set_conf, as_if_large, monkeypatch
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf(HOT_KEY_ROWS_SETTING, "1000")
    max_partition_sizes = []

    def lookup_spy(*args, **kwargs):
        joined = lookup(*args, **kwargs)
        max_partition_sizes.append(max_partition_rows(joined) or 0)
        return joined

    monkeypatch.setattr("userlake.operators.components.lookup", lookup_spy)
    star = spark.range(1, 40_000).select(
        F.col("id").alias("a"), F.lit(0).cast("long").alias("b")
    )
    assert connected_components(star).select(
        "component", "size"
    ).distinct().collect() == [(0, 40_000)]
    assert len(max_partition_sizes) > 3 and max(max_partition_sizes) < 12_000


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_join_returns_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    queries, entries = (
        {"".join(rng.choices("aã🌻", k=rng.randrange(10))) for _ in range(150)}
        for _ in range(2)
    )
    left = spark.createDataFrame([(text,) for text in queries], "query string")
    right = spark.createDataFrame([(text,) for text in entries], "entry string")
    distances = (
        (query, entry, edit_distance(query, entry))
        for query in queries
        for entry in entries
    )
    actual = fuzzy_join(left, "query", right, "entry", max_distance).collect()
    assert set(actual) == {pair for pair in distances if pair[2] <= max_distance}


def test_kmeans_separates_points_that_share_a_grid_cell(spark):
    points = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 0.0), (0.0, 1e-4), (5.0, 9.0)], "x double, y double"
    )
    assert [
        row[0] for row in points.select(kmeans_labels(points, 5, seed=0)).collect()
    ] == [0, 0, 1, 2]
