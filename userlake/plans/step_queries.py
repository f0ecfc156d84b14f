"""Individual batch job steps. Each query applies one reader, transform or writer to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.defaults import AS_OF
from userlake.plans.daily_landing import export_runs, upload_runs
from userlake.plans.etl import publish_silver
from userlake.plans.silver import SILVER, SILVER_COLUMNS, to_silver
from userlake.schemas import API_USER_SCHEMA
from userlake.session import scratch_folder
from userlake.sources.api_json import extract_records
from userlake.sources.catalog import scratch_database
from userlake.sources.lake import Lake
from userlake.sources.landing import LandingArea
from userlake.sources.tables import read_table
from userlake.sources.user_csv import read_users


def extracted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract users from the JSON bodies of all valid responses."""
    return extract_records(read_table(spark, data_dir, "api_responses")).select(
        API_USER_SCHEMA.names
    )


def exported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily users to CSV and read them back."""
    users = read_table(spark, data_dir, "daily_users")
    export_dir = scratch_folder(spark)
    export_runs(users, export_dir)
    return read_users(spark, export_dir, users.schema)


def uploaded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all daily runs and count users per date partition. Paths are relative to the landing root."""
    landing_area = LandingArea(spark, scratch_folder(spark))
    upload_runs(
        read_table(spark, data_dir, "daily_runs"),
        read_table(spark, data_dir, "daily_users"),
        landing_area,
    )
    partition_dir = F.regexp_extract(F.input_file_name(), "(users/[^/]+)/[^/]+$", 1)
    return (
        landing_area.read()
        .withColumn("folder", partition_dir)
        .groupBy("run_date", "folder")
        .agg(F.count("*").alias("n_users"))
    )


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all raw users and return the twelve silver columns."""
    return to_silver(
        read_table(spark, data_dir, "raw_users").select(API_USER_SCHEMA.names), AS_OF
    )


def stored_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver users to the lake and read them back."""
    return Lake.scratch(spark).publish(SILVER, silver_users(spark, data_dir))


def catalogued_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the silver users as an external table in a new database and read it by name."""
    records = read_table(spark, data_dir, "raw_users")
    return publish_silver(
        records, Lake.scratch(spark), scratch_database(spark), AS_OF
    ).select(*SILVER_COLUMNS)
