"""Approximate reports built on fixed-size sketches, for tables where exact reports are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions.dates import utc_month, year_month
from userlake.functions.text import clean_email, state_code
from userlake.reports.cities import filter_with_city
from userlake.reports.salaries import filter_with_salary

USER_SKETCHES = "user_sketches"

CITY_PERCENTILES = (25, 50, 75, 95)

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# This many counters keep the error in a city's count below 0.04% of all rows.
_TRACKED_CITIES = 10_000

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _merged_sketches() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in ("ids", "emails")),
    ]


def sketch_users(records: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of ids and emails per state and fetch month."""
    # Sketches ignore empty strings, so add a prefix to count an empty email as a distinct value.
    email = F.concat(F.lit("<"), clean_email(F.col("email")))
    return (
        filter_with_city(records)
        .withColumns(
            {
                "estado": state_code(F.col("cidade")),
                "month": utc_month(F.col("fetched_at")),
            }
        )
        .groupBy("estado", "month", _merge_group())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("id", _HLL_PRECISION).alias("ids"),
            F.hll_sketch_agg(email, _HLL_PRECISION).alias("emails"),
        )
        .groupBy("estado", year_month(F.col("month")).alias("fetch_month"))
        .agg(*_merged_sketches())
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and emails per state and month, plus an ``ALL`` rollup, from :func:`sketch_users`."""
    estimates = (
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in ("ids", "emails")
    )
    return (
        sketches.withColumn(
            "fetch_month", F.explode(F.array("fetch_month", F.lit("ALL")))
        )
        .groupBy("estado", "fetch_month")
        .agg(*_merged_sketches())
        .select("estado", "fetch_month", "n_rows", *estimates)
    )


def estimate_city_percentiles(
    users: DataFrame, percentiles: tuple[int, ...] = CITY_PERCENTILES
) -> DataFrame:
    """Estimate salary percentiles per city, with a rank error of at most 0.1%."""
    estimates = F.percentile_approx(
        "salario", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        filter_with_salary(filter_with_city(users))
        .groupBy("cidade")
        .agg(F.count("*").alias("n_salaries"), estimates.alias("estimates"))
        .select(
            "cidade",
            "n_salaries",
            *(F.col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_frequent_cities(users: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return cities whose estimated count is at least ``min_share`` of the ``n_total`` rows with a city."""
    max_tracked = F.lit(_TRACKED_CITIES)
    sketch = F.call_function("approx_top_k_accumulate", F.col("cidade"), max_tracked)
    partials = (
        filter_with_city(users)
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
    )
    # Spark fails when combining zero sketches. Grouping by a constant makes empty input return no rows instead.
    merged = partials.groupBy(F.lit("all").alias("scope")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    # At most 1 / min_share cities can reach the threshold; doubling k allows for overestimates.
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.col("sketch"),
        F.lit(min(int(2 / min_share), _TRACKED_CITIES)),
    )
    return merged.select(
        F.inline(top_k).alias("cidade", "approx_count"), "n_total"
    ).filter(F.col("approx_count") >= min_share * F.col("n_total"))
