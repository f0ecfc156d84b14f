"""Shuffle cost tests: account linking shuffles each record once by name, and again only if it may have a match."""

from pyspark.sql import functions as F

from tests.costs import generate_accounts_with_duplicates, measured
from userlake.matching.identity import link_accounts
from userlake.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    reduce_groups,
)


def test_records_are_not_reshuffled_for_each_block_sort_order(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    with measured(spark, tmp_path) as metrics:
        links = link_accounts(
            generate_accounts_with_duplicates(spark, 5000, 50)
        ).collect()
    assert sorted((link.a, link.b) for link in links) == [
        (5000 + i, i) for i in range(50)
    ]
    assert metrics.shuffled_rows < 8 * 5050


def test_skewed_names_and_signup_dates_add_little_shuffle(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic data in which every record shares its initial, family name, city and signup date with a linked pair.
    person_id = F.col("id") % 5000
    given_name_suffix = F.translate(
        F.repeat(F.lpad(F.floor(person_id / 50), 2, "0"), 3), "0123456789", "bcdfghjklm"
    )
    skewed_cols = {
        "nome": F.concat(
            F.lit("A"),
            F.when(F.col("id") < 5025, given_name_suffix).otherwise(""),
            F.lit(" Lima"),
        ),
        "cidade": F.concat(F.lit("City "), person_id % 50),
        "data_cadastro": F.lit("2024-03-01"),
    }
    with measured(spark, tmp_path) as metrics:
        links = link_accounts(
            generate_accounts_with_duplicates(spark, 5000, 50).withColumns(skewed_cols),
            min_probability=0,
        ).collect()
    assert sorted((link.a, link.b) for link in links) == [
        (5000 + i, i) for i in range(50)
    ]
    assert metrics.shuffled_rows < 6 * 5050


def test_reduce_groups_is_exact_and_bounds_task_size_with_hot_key(
    spark, tmp_path, set_conf
):
    set_conf(HOT_KEY_ROWS_SETTING, "1000")
    set_conf(TASK_ROWS_SETTING, "1000")
    skewed_df = spark.range(40_000).selectExpr("if(id < 20000, id div 2, -1) as key")
    with measured(spark, tmp_path) as metrics:
        counts = reduce_groups(
            skewed_df, "key", lambda df: df.groupBy("key").count(), 40_000
        ).collect()
    assert sorted(counts) == [(-1, 20_000), *((key, 2) for key in range(10_000))]
    assert metrics.most_rows_in_a_task < 5000
