"""Data quality audits for the daily job's batches and landing files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.text import clean_email
from userlake.generation.users import GENDERS, MAX_AGE, MIN_AGE, SIGNUP_SPAN_DAYS
from userlake.operators.expand import calendar_days
from userlake.operators.ordered import with_window_measures, sum_before
from userlake.sources.user_csv import build_line_count_aggregates, parse_lines


def landing_day_audit(files: DataFrame) -> DataFrame:
    """Count files, valid and invalid lines, and out-of-range values for each day in the date range of ``files``."""
    violations = {
        "n_age_off": ~F.col("age").between(MIN_AGE, MAX_AGE),
        "n_gender_off": F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS),
        "n_date_off": ~F.datediff("run_date", "registration_date").between(
            0, SIGNUP_SPAN_DAYS
        ),
    }
    violation_counts = (
        F.count_if((F.col("kind") == "good") & condition).alias(name)
        for name, condition in violations.items()
    )
    daily_counts = (
        parse_lines(files)
        .groupBy("run_date")
        .agg(*build_line_count_aggregates(), *violation_counts)
    )
    return (
        calendar_days(files, "run_date")
        .join(daily_counts, "run_date", "left")
        .fillna(0)
    )


def _chi_squared_term(observed: Column, expected: Column) -> Column:
    """Return one cell's contribution to a chi-squared statistic, or zero if its expected count is zero."""
    return F.when(expected > 0, F.pow(observed - expected, 2) / expected).otherwise(0.0)


def draw_uniformity(users: DataFrame) -> DataFrame:
    """Compute Pearson's chi-squared statistics per run for the uniformity and independence of age and gender."""
    n_possible_ages = MAX_AGE - MIN_AGE + 1
    run_window = Window.partitionBy("run_id")
    age_counts = (
        users.filter(
            F.col("age").between(MIN_AGE, MAX_AGE) & F.col("gender").isin(*GENDERS)
        )
        .groupBy("run_id", "age")
        .agg(
            F.count("*").alias("n_age"),
            *(F.count_if(F.col("gender") == g).alias(f"age_{g}") for g in GENDERS),
        )
        .withColumns(
            {"n_rows": F.sum("n_age").over(run_window)}
            | {f"run_{g}": F.sum(f"age_{g}").over(run_window) for g in GENDERS}
        )
    )
    n_rows, n_age = F.col("n_rows"), F.col("n_age")
    unobserved_age_terms = (n_possible_ages - F.count("*")) * n_rows / n_possible_ages
    independence_terms = sum(
        _chi_squared_term(F.col(f"age_{g}"), F.col(f"run_{g}") / n_rows * n_age)
        for g in GENDERS
    )
    return age_counts.groupBy("run_id", "n_rows").agg(
        (
            F.sum(_chi_squared_term(n_age, n_rows / n_possible_ages))
            + unobserved_age_terms
        ).alias("age_chi2"),
        sum(
            _chi_squared_term(F.sum(f"age_{g}"), n_rows / len(GENDERS)) for g in GENDERS
        ).alias("gender_chi2"),
        F.sum(independence_terms).alias("independence_chi2"),
    )


def email_reuse(users: DataFrame) -> DataFrame:
    """Count distinct, first-seen and cumulative distinct emails per run."""
    email_counts = users.groupBy(
        "run_id", clean_email(F.col("email")).alias("email")
    ).count()
    run_counts = email_counts.groupBy("run_id").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_emails")
    )
    first_seen = users.groupBy(clean_email(F.col("email"))).agg(
        F.min("run_id").alias("run_id")
    )
    run_stats = run_counts.join(
        first_seen.groupBy("run_id").agg(F.count("*").alias("n_new")), "run_id", "left"
    ).fillna(0)
    running_totals = with_window_measures(
        run_stats, [], ["run_id"], {"n_earlier": sum_before(F.col("n_new"))}
    )
    return running_totals.select(
        *run_stats.columns, (F.col("n_earlier") + F.col("n_new")).alias("n_total")
    )
