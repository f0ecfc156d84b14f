"""Predefined report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from userlake.defaults import AS_OF
from userlake.reports import audience, cities, salaries, signups, sketches
from userlake.sources.lake import Lake
from userlake.sources.tables import read_table


def users_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw users with their parsed signup timestamp and month."""
    return signups.users_detail(read_table(spark, data_dir, "raw_users"))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw user rows."""
    return (
        read_table(spark, data_dir, "raw_users")
        .groupBy()
        .count()
        .toDF("total_usuarios")
    )


def salary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four KPIs."""
    return salaries.salary_kpis(read_table(spark, data_dir, "raw_users"))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram with 20 equal-width bins."""
    return salaries.salary_histogram(read_table(spark, data_dir, "raw_users"))


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by row count."""
    return cities.city_counts(read_table(spark, data_dir, "raw_users"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by row count."""
    return cities.top_cities(read_table(spark, data_dir, "raw_users"))


def monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per year and month."""
    return signups.monthly_signups(read_table(spark, data_dir, "raw_users"))


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary and user count per city."""
    return cities.city_stats(read_table(spark, data_dir, "raw_users"))


def dashboard_response_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics for each API response."""
    return audience.response_snapshots(read_table(spark, data_dir, "api_responses"))


def state_band_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users and salaries by state and salary band, with subtotals."""
    return salaries.state_band_cube(read_table(spark, data_dir, "raw_users"))


def state_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles per state."""
    return salaries.state_salary_percentiles(read_table(spark, data_dir, "raw_users"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten cities by row count."""
    return cities.top_cities_per_state(read_table(spark, data_dir, "raw_users"))


def salary_rank_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current users by salary within their city."""
    return salaries.salary_rank_in_city(read_table(spark, data_dir, "raw_users"))


def city_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose salary is an outlier for their city."""
    return salaries.city_salary_outliers(read_table(spark, data_dir, "raw_users"))


def salary_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salary band transitions between consecutive records of the same user."""
    return salaries.salary_band_transitions(read_table(spark, data_dir, "raw_users"))


def monthly_signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly signup counts and growth per state."""
    return signups.monthly_signup_growth(read_table(spark, data_dir, "raw_users"))


def daily_signups_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily signups per city, with rolling 7-day and 30-day totals."""
    return signups.daily_signups_rolling(read_table(spark, data_dir, "raw_users"))


def tenure_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate tenure and salary band."""
    return signups.tenure_band_mix(read_table(spark, data_dir, "raw_users"), AS_OF)


def email_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count, distinct address count and mean salary per email domain."""
    return audience.email_domain_stats(read_table(spark, data_dir, "raw_users"))


def age_gender_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age and gender distribution of daily users per location."""
    return audience.age_gender_pyramid(read_table(spark, data_dir, "daily_users"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per state and month and use them to estimate distinct user and email counts."""
    user_sketches = sketches.sketch_users(read_table(spark, data_dir, "raw_users"))
    return sketches.estimate_distinct_users(
        Lake.scratch(spark).publish(sketches.USER_SKETCHES, user_sketches)
    )


def approx_city_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per city."""
    return sketches.estimate_city_percentiles(read_table(spark, data_dir, "raw_users"))


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for cities that account for about 0.4% of rows or more."""
    return sketches.estimate_frequent_cities(read_table(spark, data_dir, "raw_users"))
