"""Predefined data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from userlake.defaults import AS_OF
from userlake.quality import daily, records, responses
from userlake.sources.tables import read_table


def users_json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in API responses."""
    return responses.schema_profile(read_table(spark, data_dir, "api_responses"))


def silver_etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simulated outcome of an ETL run on each response."""
    return responses.etl_run_outcomes(read_table(spark, data_dir, "api_responses"))


def raw_users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and length for each raw column."""
    return records.column_profile(read_table(spark, data_dir, "raw_users"))


def silver_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values changed by the silver transform per fetch date."""
    return records.cleaning_audit(read_table(spark, data_dir, "raw_users"), AS_OF)


def salary_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure salary distribution drift between consecutive fetch months."""
    return records.salary_drift(read_table(spark, data_dir, "raw_users"))


def landing_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landing files for missing days, invalid lines and out-of-range values."""
    return daily.landing_day_audit(read_table(spark, data_dir, "landing_files"))


def daily_draw_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniformity and independence of each run's sampled ages and genders."""
    return daily.draw_uniformity(read_table(spark, data_dir, "daily_users"))


def daily_email_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplication of generated email addresses within and across runs."""
    return daily.email_reuse(read_table(spark, data_dir, "daily_users"))
