"""Forecast daily sign-ups per state over a four-week horizon.

A single state has too few sign-ups to estimate its weekly seasonality or trend, so both are pooled across
states and applied to each state's recent level. Each effect is shrunk to account for sampling noise, so
sparse data yields a flat forecast. The full history is used, exponentially weighted with a half-life of
twelve weeks.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.dates import parse_utc_date
from userlake.functions.text import state_code_or_empty
from userlake.operators.records import get_latest_records
from userlake.session import materialize

# Days are indexed from 0 at the forecast start and grouped into four-week periods:
# period 0 is the forecast horizon, and all earlier periods are training data.
_DAYS_PER_WEEK = 7
_WEEKS_PER_PERIOD = 4
_DAYS_PER_PERIOD = _WEEKS_PER_PERIOD * _DAYS_PER_WEEK
_HALF_LIFE_PERIODS = 3

# A trend is applied only if its direction is consistent across this many trailing periods.
_TREND_PERIODS = 3

# Chi-squared threshold for detecting a change in a state's share of sign-ups.
_SHARE_CHANGE_THRESHOLD = 2.0

# Chi-squared threshold for detecting a difference in weekly seasonality (p = 0.001).
_SEASONALITY_CHANGE_THRESHOLD = 22.5


def forecast_signups(records: DataFrame, start: date) -> DataFrame:
    """Return ``n_forecast`` and ``n_actual`` for the 28 days from ``start``, for each state with earlier sign-ups.

    Users are deduplicated to their latest record. Sign-ups on or after ``start`` are excluded from training.
    """
    daily = materialize(_daily_counts(records, start))
    weekly = _weekly_table(daily)
    seasonality = _estimate_weekly_seasonality(weekly)
    growth = _estimate_growth(weekly)

    by_state = Window.partitionBy("estado")
    pooled = F.col("per_day") * F.lit(seasonality)[F.col("weekday")]
    chi2 = F.try_divide(
        (F.col("own") - F.col("pooled")) ** 2 * _WEEKS_PER_PERIOD, "pooled"
    )
    weight = F.greatest(
        1
        - F.try_divide(
            F.lit(_SEASONALITY_CHANGE_THRESHOLD), F.sum(chi2).over(by_state)
        ),
        F.lit(0.0),
    )
    baseline = (
        daily.filter(F.col("period") == -1)
        .groupBy("estado", "weekday")
        .agg(F.avg("n_usual").alias("own"))
        .join(_daily_levels(daily, weekly), "estado")
        .withColumn("pooled", pooled)
        .select(
            "estado",
            "weekday",
            (F.col("pooled") + weight * (F.col("own") - F.col("pooled"))).alias(
                "level"
            ),
        )
    )

    periods_ahead = (F.col("day") + (_DAYS_PER_PERIOD + 1) / 2) / _DAYS_PER_PERIOD
    return (
        daily.filter(F.col("period") == 0)
        .join(baseline, ["estado", "weekday"])
        .select(
            "estado",
            F.date_add(F.lit(start), "day").alias("signup_date"),
            F.col("n").alias("n_actual"),
            (F.col("level") * F.greatest(1 + growth * periods_ahead, F.lit(0.0))).alias(
                "n_forecast"
            ),
        )
    )


def _daily_counts(records: DataFrame, start: date) -> DataFrame:
    """Count daily sign-ups per state with history: raw (``n``) and with spikes replaced by the median (``n_usual``).

    Periods before the last training period are included only if the state had sign-ups in them.
    """
    users = get_latest_records(records, "cidade", "data_cadastro").select(
        state_code_or_empty(F.col("cidade")).alias("estado"),
        F.datediff(parse_utc_date(F.col("data_cadastro")), F.lit(start)).alias("day"),
    )
    counts = materialize(
        users.filter(F.col("day") < _DAYS_PER_PERIOD).groupBy("estado", "day").count()
    )
    # The set collected per state is bounded by the number of periods in the date range.
    period_starts = F.collect_set(F.col("day") - F.pmod("day", F.lit(_DAYS_PER_PERIOD)))
    daily = (
        counts.filter(F.col("day") < 0)
        .groupBy("estado")
        .agg(
            F.array_union(period_starts, F.lit([-_DAYS_PER_PERIOD, 0])).alias(
                "first_days"
            )
        )
        .select("estado", F.explode("first_days").alias("day"))
        .withColumn(
            "day", F.explode(F.sequence("day", F.col("day") + (_DAYS_PER_PERIOD - 1)))
        )
        .join(counts, ["estado", "day"], "left")
        .select(
            "estado",
            "day",
            F.floor(F.col("day") / _DAYS_PER_PERIOD).alias("period"),
            F.pmod("day", F.lit(_DAYS_PER_WEEK)).alias("weekday"),
            F.zeroifnull("count").alias("n"),
        )
    )
    median = F.median("n").over(Window.partitionBy("estado", "period", "weekday"))
    is_spike = F.col("n") > 1.5 * median + 5 * F.sqrt(median + 1)
    return daily.withColumn("n_usual", F.when(is_spike, median).otherwise(F.col("n")))


def _weekly_table(daily: DataFrame) -> np.ndarray:
    """Sum ``n_usual`` across states into a matrix with one row per week of history and one column per weekday."""
    counts_by_day = dict(
        daily.filter(F.col("day") < 0).groupBy("day").agg(F.sum("n_usual")).collect()
    )
    totals = np.zeros(-min([*counts_by_day, -_TREND_PERIODS * _DAYS_PER_PERIOD]))
    totals[list(counts_by_day)] = list(counts_by_day.values())
    return totals.reshape(-1, _DAYS_PER_WEEK)


def _decay_weight(period: Column | np.ndarray) -> Column | np.ndarray:
    return 2.0 ** ((period + 1) / _HALF_LIFE_PERIODS)


def _week_weights(weekly: np.ndarray) -> np.ndarray:
    return _decay_weight(np.arange(-len(weekly), 0) // _WEEKS_PER_PERIOD)


def _daily_levels(daily: DataFrame, weekly: np.ndarray) -> DataFrame:
    """Estimate each state's sign-ups ``per_day`` by applying its long-run share to the last period's total.

    The estimate shifts towards the state's observed count if the deviation exceeds the chi-squared threshold.
    """
    weighted_total = float(_week_weights(weekly) @ weekly.sum(axis=1))
    share = F.sum(F.col("n_usual") * _decay_weight(F.col("period"))) / (
        weighted_total or 1
    )
    expected = share * float(weekly[-_WEEKS_PER_PERIOD:].sum())
    residual = F.sum(F.when(F.col("period") == -1, F.col("n_usual"))) - expected
    weight = F.greatest(
        1 - F.try_divide(_SHARE_CHANGE_THRESHOLD * expected, residual**2), F.lit(0.0)
    )
    history = daily.filter(F.col("day") < 0).groupBy("estado")
    return history.agg(
        ((expected + weight * residual) / _DAYS_PER_PERIOD).alias("per_day")
    )


def _estimate_weekly_seasonality(weekly: np.ndarray) -> list[float]:
    """Estimate weekday factors from the full history, or from the last period if it differs significantly."""

    def chi_squared(observed: np.ndarray, reference: np.ndarray) -> float:
        expected = reference * observed.sum() / reference.sum()
        return float(
            ((observed - expected)[expected > 0] ** 2 / expected[expected > 0]).sum()
        )

    recent = weekly[-_WEEKS_PER_PERIOD:].sum(axis=0)
    overall = _week_weights(weekly) @ weekly
    if not recent.any():
        return [1.0] * _DAYS_PER_WEEK
    counts = (
        recent
        if chi_squared(recent, overall) > _SEASONALITY_CHANGE_THRESHOLD
        else overall
    )
    shrinkage = _shrinkage_factor(
        chi_squared(counts, np.ones(_DAYS_PER_WEEK)), 2 * (_DAYS_PER_WEEK - 1)
    )
    return (1 + shrinkage * (counts / counts.mean() - 1)).tolist()


def _estimate_growth(weekly: np.ndarray) -> float:
    """Estimate growth per period as a fraction of the last period's total.

    Uses the most conservative of the recent period-over-period changes and the scaled weighted median
    week-over-week change, or zero if their signs differ. A single jump is treated as a level shift, not a trend.
    """
    week_totals = weekly.sum(axis=1)
    period_totals = week_totals.reshape(-1, _WEEKS_PER_PERIOD).sum(axis=1)
    if not period_totals[-1]:
        return 0.0
    median_delta = np.quantile(
        np.diff(week_totals),
        0.5,
        weights=_week_weights(weekly)[1:],
        method="inverted_cdf",
    )
    deltas = [
        *np.diff(period_totals[-_TREND_PERIODS:]),
        median_delta * _WEEKS_PER_PERIOD**2,
    ]
    trend = np.median([min(deltas), 0.0, max(deltas)])
    return float(
        trend / period_totals[-1] * _shrinkage_factor(trend**2 / period_totals[-1], 2)
    )


def _shrinkage_factor(chi_squared: float, noise_threshold: float) -> float:
    """Return the James-Stein factor: the fraction of an observed effect retained after accounting for noise."""
    return 1 - noise_threshold / chi_squared if chi_squared > noise_threshold else 0.0
