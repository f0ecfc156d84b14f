"""Predefined data generation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.generation.requests import validate_requests
from userlake.generation.users import generate_api_users, generate_daily_users
from userlake.generation.word_lists import WordLists
from userlake.sources.tables import read_table


def api_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending request's status, rejection reason (if any) and number of users granted."""
    requests = validate_requests(read_table(spark, data_dir, "api_requests"))
    return requests.select(
        "request_id", "n_asked", "status_code", "detail", "n_granted"
    )


def invented_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate users for all daily batches without writing them to the landing area."""
    return generate_daily_users(
        read_table(spark, data_dir, "daily_batches"), WordLists.load(spark, data_dir)
    )


def invented_api_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate users for all accepted requests without writing responses."""
    requests = validate_requests(read_table(spark, data_dir, "api_requests"))
    return generate_api_users(requests, WordLists.load(spark, data_dir)).drop(
        "requested_at"
    )


def _frequencies(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        invented_daily_users(spark, data_dir)
        .groupBy(column)
        .agg(F.count("*").alias("n_users"))
    )


def name_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by name."""
    return _frequencies(spark, data_dir, "name")


def email_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by email address."""
    return _frequencies(spark, data_dir, "email")


def age_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by age."""
    return _frequencies(spark, data_dir, "age")


def gender_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by gender."""
    return _frequencies(spark, data_dir, "gender")


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by city."""
    return _frequencies(spark, data_dir, "location")


def registration_date_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generated daily users by registration date."""
    return _frequencies(spark, data_dir, "registration_date")
