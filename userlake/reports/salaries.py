"""Salary reports. Null, NaN and infinite salaries are excluded from all salary metrics."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.salary import (
    format_currency,
    is_finite,
    salary_band,
    salary_aggregates,
)
from userlake.functions.text import state_code, state_code_or_empty
from userlake.operators.ordered import last_before, with_window_measures
from userlake.operators.quantiles import percentile, rank_values, value_at
from userlake.operators.records import (
    RECORD_ORDER,
    deduplicate_records,
    get_latest_records,
)
from userlake.operators.skew import find_hot_keys, partition_by_key, lookup
from userlake.reports.cities import filter_with_city
from userlake.session import materialize

HISTOGRAM_BINS = 20
STATE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# A salary more than this many interquartile ranges below Q1 or above Q3 is an outlier.
_IQR_MULTIPLIER = 1.5


def filter_with_salary(users: DataFrame) -> DataFrame:
    """Return the rows with a finite salary."""
    return users.filter(is_finite(F.col("salario")))


def salary_kpis(users: DataFrame) -> DataFrame:
    """Return one row with the row count and the mean, max and min salary as numbers and currency strings."""
    kpis = users.agg(F.count("*").alias("total_usuarios"), *salary_aggregates())
    return kpis.withColumns(
        {f"{name}_texto": format_currency(F.col(name)) for name in kpis.columns[1:]}
    )


def salary_histogram(users: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Split the salary range into ``n_bins`` equal-width bins and return the edges and counts of non-empty bins.

    Salaries are rounded to whole cents. Each bin includes its lower edge; the last also includes its upper edge.
    """
    return histogram_between(
        users,
        *filter_with_salary(users).agg(F.min("salario"), F.max("salario")).first(),
        n_bins,
    )


def histogram_between(
    users: DataFrame,
    min_salary: float | None,
    max_salary: float | None,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute :func:`salary_histogram` using a precomputed minimum and maximum salary.

    Bin edges are computed once with exact arithmetic, so binning a row only requires comparing doubles.
    """
    min_cents = _to_cents(min_salary or 0.0)
    max_cents = _to_cents(max_salary or 0.0)
    edges = [
        min_cents + Fraction(i * (max_cents - min_cents), n_bins)
        for i in range(n_bins + 1)
    ]
    thresholds = [
        _min_amount_for_cents(math.ceil(edge))
        for edge in edges[1:-1]
        if edge > min_cents
    ]
    bin_index = F.expr(
        " + ".join(
            ["0", *(f"int(salario >= {threshold!r}D)" for threshold in thresholds)]
        )
    )
    edge_amounts = F.lit(np.array([float(edge / 100) for edge in edges]))
    bins = filter_with_salary(users).groupBy(bin_index.alias("bin")).count()
    return bins.select(
        "bin",
        edge_amounts[bins.bin].alias("bin_lo"),
        edge_amounts[bins.bin + 1].alias("bin_hi"),
        "count",
    )


def _to_cents(amount: float) -> int:
    """Convert the amount's decimal representation to whole cents, rounding half up."""
    cents = math.floor(abs(Fraction(repr(amount))) * 100 + Fraction(1, 2))
    return cents if amount >= 0 else -cents


def _min_amount_for_cents(cents: int) -> float:
    """Return the smallest double that rounds to at least the given number of cents."""
    midpoint = float(Fraction(2 * cents - 1, 200))
    return (
        midpoint if _to_cents(midpoint) >= cents else math.nextafter(midpoint, math.inf)
    )


def state_band_cube(users: DataFrame) -> DataFrame:
    """Compute row counts, distinct users and salary metrics by state and band, labeling subtotals ``ALL``."""
    dimensions = {
        "estado": state_code_or_empty(F.col("cidade")),
        "faixa_salario": salary_band(F.col("salario")),
    }
    enriched_users = users.withColumns(dimensions)
    metrics = enriched_users.cube(*dimensions).agg(
        F.count("*").alias("n_rows"), *salary_aggregates()
    )

    def count_distinct_ids(df: DataFrame) -> DataFrame:
        for name in dimensions:
            df = df.withColumn(name, F.explode(F.array(name, F.lit("ALL"))))
        return df.distinct().groupBy(*dimensions).count()

    # Partition by user ID so each task deduplicates locally and only the counts need another shuffle.
    user_dimensions = enriched_users.filter(F.col("id").isNotNull()).select(
        "id", *dimensions
    )
    partitioned, hot_keys = partition_by_key(
        user_dimensions, "id", users.count(), 2 ** len(dimensions)
    )
    id_counts = (
        count_distinct_ids(partitioned).union(
            count_distinct_ids(user_dimensions.filter(hot_keys.condition()))
        )
        if hot_keys
        else count_distinct_ids(partitioned)
    )
    return (
        metrics.fillna("ALL", list(dimensions))
        .join(
            id_counts.groupBy(*dimensions).agg(F.sum("count").alias("n_ids")),
            list(dimensions),
            "left",
        )
        .fillna(0, ["n_ids"])
        .select(
            *dimensions,
            "n_rows",
            "n_ids",
            "salario_medio",
            "salario_min",
            "salario_max",
        )
    )


def state_salary_percentiles(
    users: DataFrame, percentiles: tuple[int, ...] = STATE_PERCENTILES
) -> DataFrame:
    """Compute exact salary percentiles per state."""
    salaries = filter_with_salary(filter_with_city(users)).select(
        state_code(F.col("cidade")).alias("estado"), "salario"
    )
    return (
        rank_values(salaries, ["estado"], "salario")
        .groupBy("estado")
        .agg(
            F.sum("n_equal").alias("n_salaries"),
            *(percentile("salario", p).alias(f"p{p}") for p in percentiles),
        )
    )


def salary_rank_in_city(records: DataFrame) -> DataFrame:
    """Rank current users by salary within their city. The highest salary has rank 1; ties share a rank."""
    latest_records = filter_with_salary(
        filter_with_city(get_latest_records(records, "cidade", "salario"))
    )
    users = materialize(latest_records.select("id", "cidade", "salario"))
    n_at_or_below = F.col("n_below") + F.col("n_equal")
    return lookup(
        users, rank_values(users, ["cidade"], "salario"), ["cidade", "salario"]
    ).select(
        "id",
        "cidade",
        "salario",
        F.col("n_group").alias("n_city"),
        (F.col("n_group") - n_at_or_below + 1).alias("salary_rank"),
        (n_at_or_below / F.col("n_group")).alias("share_at_or_below"),
    )


def city_salary_outliers(records: DataFrame) -> DataFrame:
    """Return the records whose salary lies outside Tukey's fences for their city."""
    valid_records = filter_with_salary(filter_with_city(records)).select(
        "record_id", "cidade", "salario"
    )
    hot_keys = find_hot_keys(valid_records, ["cidade"])
    salaries = valid_records.distinct()
    quartiles = (
        rank_values(salaries, ["cidade"], "salario", hot_keys)
        .groupBy("cidade")
        .agg(
            *(
                value_at("salario", F.ceil(F.col("n_group") * q / 4) - 1).alias(f"q{q}")
                for q in (1, 3)
            )
        )
    )
    iqr_margin = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    outlier_side = F.when(F.col("salario") < F.col("q1") - iqr_margin, "low").when(
        F.col("salario") > F.col("q3") + iqr_margin, "high"
    )
    return (
        lookup(salaries, quartiles, ["cidade"], hot=hot_keys)
        .select(
            "record_id", "cidade", "salario", "q1", "q3", outlier_side.alias("side")
        )
        .filter(F.col("side").isNotNull())
    )


def salary_band_transitions(records: DataFrame) -> DataFrame:
    """Count salary band transitions between consecutive records of the same user."""
    valid_records = filter_with_salary(records).filter(F.col("id").isNotNull())
    bands = deduplicate_records(valid_records, "id").select(
        "id", *RECORD_ORDER, salary_band(F.col("salario")).alias("to_band")
    )
    return (
        with_window_measures(
            bands,
            ["id"],
            RECORD_ORDER,
            {"from_band": last_before(F.col("to_band"))},
            find_hot_keys(valid_records, ["id"]),
        )
        .filter(F.col("from_band").isNotNull())
        .groupBy("from_band", "to_band")
        .agg(F.count("*").alias("n_steps"))
        .withColumn(
            "share",
            F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_band")),
        )
    )
