"""Report tests that reference SQL cannot cover: approximation error bounds and values outside the decimal range."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, create_input_df, raw_user
from userlake.duckdb_sql import load_sql
from userlake.registry import QUERIES
from userlake.reports.salaries import salary_histogram, salary_kpis
from userlake.reports.sketches import estimate_frequent_cities


@pytest.mark.parametrize(
    ("salaries", "counts"),
    [
        ([0.0, 5.0, 100.0, None], {0: 1, 1: 1, 19: 1}),
        ([7.001, 7.004, math.inf], {0: 2}),
        ([0.1, 0.3, 0.295, 0.294, 2.1], {0: 1, 1: 1, 2: 2, 19: 1}),
        ([-1.7e308, 1.0, 1e308, 1.7e308], {0: 1, 10: 1, 15: 1, 19: 1}),
        (
            [-1e30, -0.005, -0.004, math.nextafter(3e29, 0), 3e29, 1e30],
            {0: 1, 9: 1, 10: 1, 12: 1, 13: 1, 19: 1},
        ),
    ],
)
def test_histogram_bins(spark, salaries, counts):
    users = create_input_df(
        spark,
        "raw_users",
        [raw_user(i, salario=salary) for i, salary in enumerate(salaries)],
    )
    bins = salary_histogram(users).collect()
    assert {row.bin: row["count"] for row in bins} == counts
    assert all(math.isfinite(row.bin_lo) and math.isfinite(row.bin_hi) for row in bins)


def test_mean_salary_does_not_overflow(spark):
    assert (
        salary_kpis(
            create_input_df(spark, "raw_users", [raw_user(1, salario=1.7e308)] * 2)
        )
        .first()
        .salario_medio
        == 1.7e308
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(f"""
        SELECT estado, coalesce(fetched_in, 'ALL'), count(*), count(DISTINCT id), count(DISTINCT lower(email))
        FROM (SELECT *, {load_sql("state_code")} AS estado, strftime(fetched_at, '%Y-%m') AS fetched_in
              FROM ({load_sql("raw_rows")}) WHERE cidade IS NOT NULL)
        GROUP BY estado, ROLLUP (fetched_in)
    """)
    estimated = QUERIES["approx_distinct_users"](spark, any_dir).collect()
    for actual, expected in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(abs(actual[i] - expected[i]) <= 0.05 * expected[i] for i in (3, 4))


def test_approx_percentiles_are_within_rank_error_bound(spark, any_dir):
    valid_users = connect_duckdb(any_dir).sql(
        "FROM raw_users WHERE cidade IS NOT NULL AND isfinite(salario)"
    )
    salaries = dict(
        valid_users.aggregate("cidade, list(salario ORDER BY salario)").fetchall()
    )
    estimated = QUERIES["approx_city_salary_percentiles"](spark, any_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(
        (city, len(values)) for city, values in salaries.items()
    )
    for city, n, *estimates in estimated:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            min_rank = bisect.bisect_left(salaries[city], estimate) + 1
            max_rank = bisect.bisect_right(salaries[city], estimate)
            assert (
                min_rank <= max_rank
                and max(min_rank - quantile * n, quantile * n - max_rank)
                <= 0.005 * n + 1
            )


def assert_frequent_cities(estimated, counts):
    total = counts.total()
    assert {city for city, n in counts.items() if n >= 0.005 * total} <= {
        row.cidade for row in estimated
    }
    for city, estimate, n_total in estimated:
        assert (
            n_total == total
            and counts[city] >= 0.003 * total
            and abs(estimate - counts[city]) <= 0.001 * total
        )


def test_finds_all_frequent_cities(spark, any_dir):
    counts = (
        connect_duckdb(any_dir)
        .sql(
            "SELECT cidade, count(*) FROM raw_users WHERE cidade IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert_frequent_cities(
        QUERIES["approx_frequent_cities"](spark, any_dir).collect(),
        Counter(dict(counts)),
    )


def test_finds_frequent_cities_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    city = F.when(row_id % 2 == 0, F.floor(F.sqrt(row_id % 5000))).otherwise(-row_id)
    users = spark.range(400_000, numPartitions=4).select(
        city.cast("string").alias("cidade")
    )
    counts = Counter(str(-i if i % 2 else math.isqrt(i % 5000)) for i in range(400_000))
    assert_frequent_cities(estimate_frequent_cities(users).collect(), counts)
