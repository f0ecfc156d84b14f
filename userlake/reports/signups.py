"""Sign-up time series reports.

Window functions run on daily or monthly aggregates, so window partition size is bounded by the date
range rather than by the number of users in a city or state.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from userlake.functions.dates import parse_timestamp, tenure_days, utc_date, year_month
from userlake.functions.salary import BAND_LABELS, mean_salary, salary_band
from userlake.functions.text import state_code
from userlake.reports.cities import filter_with_city

TENURE_STEP_DAYS = 90

_BAND_COLUMNS = dict(zip(BAND_LABELS, ("n_baixo", "n_medio", "n_alto", "n_muito_alto")))


def _signup_day(users: DataFrame) -> Column:
    """Return the UTC date of ``data_cadastro``, which may be a string or an already parsed timestamp."""
    signup = F.col("data_cadastro")
    return utc_date(
        parse_timestamp(signup)
        if users.schema["data_cadastro"].dataType == StringType()
        else signup
    )


def _count_signups(users: DataFrame, period: Column, *keys: Column) -> DataFrame:
    """Count sign-ups by ``period`` and ``keys`` as ``n_signups``, excluding rows with no sign-up time."""
    # Filter on the count instead of a null period so that Spark does not parse each timestamp twice.
    signups = users.select(*keys, period.alias("period"))
    return (
        signups.groupBy(*signups.columns)
        .agg(F.count("period").alias("n_signups"))
        .filter(F.col("n_signups") > 0)
    )


def users_detail(users: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Return all rows with the sign-up timestamp parsed and its year and month added as ``mes_cadastro``."""
    signup_ts = parse_timestamp(F.col("data_cadastro"), strict_dates)
    parsed = users.drop("fetched_at", "arrived_at").withColumn(
        "data_cadastro", signup_ts
    )
    return parsed.withColumn("mes_cadastro", year_month(_signup_day(parsed)))


def monthly_signups(users: DataFrame) -> DataFrame:
    """Return the sign-up ``count`` per year and month, omitting empty months. Supports streaming input."""
    months = _count_signups(users, F.trunc(_signup_day(users), "month"))
    return months.select(
        year_month(F.col("period")).alias("mes_cadastro"),
        F.col("n_signups").alias("count"),
    )


def monthly_signup_growth(users: DataFrame) -> DataFrame:
    """Return gap-filled monthly sign-ups per state, with running totals and growth ratios."""
    state = state_code(F.col("cidade")).alias("estado")
    monthly_counts = _count_signups(
        filter_with_city(users), F.trunc(_signup_day(users), "month"), state
    )

    # Fill gaps by generating a row for each missing month before the next month with sign-ups.
    next_period = F.lead("period").over(Window.partitionBy("estado").orderBy("period"))
    months = (
        monthly_counts.withColumn(
            "until", F.coalesce(F.add_months(next_period, -1), "period")
        )
        .withColumn(
            "month",
            F.explode(
                F.sequence("period", "until", F.make_ym_interval(months=F.lit(1)))
            ),
        )
        .withColumn(
            "n_signups",
            F.when(F.col("month") == F.col("period"), F.col("n_signups")).otherwise(0),
        )
    )
    window = Window.partitionBy("estado").orderBy("month")
    return months.select(
        "estado",
        year_month(F.col("month")).alias("mes_cadastro"),
        "n_signups",
        F.sum("n_signups").over(window).alias("n_total"),
        F.try_divide("n_signups", F.lag("n_signups", 1).over(window)).alias(
            "month_ratio"
        ),
        F.try_divide("n_signups", F.lag("n_signups", 12).over(window)).alias(
            "year_ratio"
        ),
    )


def daily_signups_rolling(
    users: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily sign-ups per city, with a trailing calendar-day total for each length in ``window_days``."""
    daily_counts = _count_signups(
        filter_with_city(users), _signup_day(users), F.col("cidade")
    )
    window = Window.partitionBy("cidade").orderBy(F.unix_date("period"))
    totals = (
        F.sum("n_signups").over(window.rangeBetween(1 - days, 0)).alias(f"n_{days}d")
        for days in window_days
    )
    return daily_counts.select(
        "cidade", F.col("period").alias("signup_date"), "n_signups", *totals
    )


def tenure_band_mix(users: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return salary band counts and the mean salary for each tenure bucket of ``TENURE_STEP_DAYS`` days."""
    tenure_bucket = (
        F.floor(tenure_days(_signup_day(users), as_of) / TENURE_STEP_DAYS)
        * TENURE_STEP_DAYS
    )
    band = salary_band(F.col("salario"))
    band_counts = (
        F.count_if(band == label).alias(column)
        for label, column in _BAND_COLUMNS.items()
    )
    return (
        users.select(tenure_bucket.cast("int").alias("tenure_from"), "salario")
        .groupBy("tenure_from")
        .agg(*band_counts, mean_salary(), F.count("tenure_from").alias("n_dated"))
        .filter(F.col("n_dated") > 0)
        .drop("n_dated")
    )
