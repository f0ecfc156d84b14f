"""Batch jobs exposed as queries. Each reads a data directory, writes to scratch storage and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.defaults import AS_OF, SNAPSHOT_CUTOFF
from userlake.generation.word_lists import WordLists
from userlake.operators.expand import calendar_days
from userlake.plans import (
    api_delivery,
    current_users,
    daily_landing,
    dashboard,
    etl,
    history,
    increments,
)
from userlake.plans.inferred_etl import run_inferred_etl
from userlake.plans.landing_ingest import ingest_landed_files
from userlake.plans.quarantine import load_validated
from userlake.plans.silver import SILVER_COLUMNS, to_silver
from userlake.session import materialize, scratch_folder
from userlake.sources.catalog import scratch_database
from userlake.sources.lake import Lake
from userlake.sources.landing import LandingArea
from userlake.sources.tables import read_table, table_path
from userlake.sources.user_csv import format_csv_record


def daily_users_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the requested daily batches, write them to the landing area and return the landed users."""
    landing_area = LandingArea(spark, scratch_folder(spark))
    daily_landing.land_batches(
        read_table(spark, data_dir, "daily_batches"),
        WordLists.load(spark, data_dir),
        landing_area,
    )
    return landing_area.read()


def daily_upload_replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all daily runs and return the final contents of the date partitions."""
    landing_area = LandingArea(spark, scratch_folder(spark))
    runs = read_table(spark, data_dir, "daily_runs")
    users = read_table(spark, data_dir, "daily_users")
    daily_landing.upload_runs(runs, users, landing_area)
    return landing_area.read()


def daily_landing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all daily runs, backfill missing days and return each scheduled day's source and user count."""
    landing_area = LandingArea(spark, scratch_folder(spark))
    runs = read_table(spark, data_dir, "daily_runs")
    users = read_table(spark, data_dir, "daily_users")
    daily_landing.upload_runs(runs, users, landing_area)
    backfilled_dates = daily_landing.backfill(
        runs, WordLists.load(spark, data_dir), landing_area
    )
    return (
        calendar_days(
            runs.select(F.col("scheduled_date").alias("run_date")), "run_date"
        )
        .join(daily_landing.get_latest_uploads(runs, users), "run_date", "left")
        .join(landing_area.read().groupBy("run_date").count(), "run_date", "left")
        .select(
            "run_date",
            F.when(F.col("run_date").isin(list(backfilled_dates)), "backfilled")
            .otherwise("kept")
            .alias("action"),
            F.col("run_id").alias("kept_run_id"),
            F.col("count").alias("n_users"),
        )
    )


def daily_users_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily users to CSV and return each CSV record with its run ID."""
    users = read_table(spark, data_dir, "daily_users")
    daily_landing.export_runs(users, scratch_folder(spark))
    return users.select("run_id", format_csv_record().alias("csv_record"))


def landing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed files and return the users parsed from valid lines."""
    return ingest_landed_files(
        read_table(spark, data_dir, "landing_files"), Lake.scratch(spark)
    )


def api_users_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses for all pending requests and return the users parsed from the stored JSON."""
    requests = read_table(spark, data_dir, "api_requests")
    word_lists = WordLists.load(spark, data_dir)
    return api_delivery.parse_response_users(
        api_delivery.generate_responses(requests, word_lists, Lake.scratch(spark))
    )


def users_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API responses and return the raw table."""
    return etl.ingest_responses(
        read_table(spark, data_dir, "api_responses"), Lake.scratch(spark)
    )


def silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on all API responses and return the silver table."""
    return etl.run_etl(
        read_table(spark, data_dir, "api_responses"), Lake.scratch(spark), as_of=AS_OF
    )


def requests_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate responses for all pending requests, run the ETL on them and return the silver table."""
    lake = Lake.scratch(spark)
    requests = read_table(spark, data_dir, "api_requests")
    word_lists = WordLists.load(spark, data_dir)
    return etl.run_etl(
        api_delivery.generate_responses(requests, word_lists, lake), lake, as_of=AS_OF
    )


def silver_etl_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL with schema inference and return the silver table with all inferred fields."""
    return run_inferred_etl(
        read_table(spark, data_dir, "api_responses"), Lake.scratch(spark), as_of=AS_OF
    )


def api_to_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API responses into a catalog table and return a summary by state and salary band."""
    lake = Lake.scratch(spark)
    return etl.run_api_to_catalog(
        read_table(spark, data_dir, "api_responses"),
        lake,
        scratch_database(spark),
        AS_OF,
    )


def silver_users_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich all raw user records."""
    silver = to_silver(read_table(spark, data_dir, "raw_users"), AS_OF)
    return silver.select("record_id", *SILVER_COLUMNS, "fetched_at", "arrived_at")


def silver_catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old snapshot, overwrite it with the new one and return catalog table counts per load and salary band."""
    lake = Lake.scratch(spark)
    database = scratch_database(spark)

    def load_and_count(load_no: int, records: DataFrame) -> DataFrame:
        return (
            etl.publish_silver(records, lake, database, AS_OF)
            .groupBy(F.lit(load_no).alias("load_no"), "faixa_salario")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
        )

    records = read_table(spark, data_dir, "raw_users")
    is_before_cutoff = F.col("fetched_at") < F.lit(SNAPSHOT_CUTOFF)
    # Materialize the first counts because the second load overwrites their source files.
    first_load_counts = materialize(load_and_count(1, records.filter(is_before_cutoff)))
    return first_load_counts.unionByName(
        load_and_count(2, records.filter(~is_before_cutoff))
    )


def raw_users_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load all raw records, and return each record's acceptance status and failed checks."""
    silver, quarantine = load_validated(
        read_table(spark, data_dir, "raw_users"), Lake.scratch(spark), AS_OF
    )
    accepted = silver.select(
        "record_id", F.lit(True).alias("accepted"), F.lit("").alias("failed_checks")
    )
    return accepted.unionByName(
        quarantine.select("record_id", F.lit(False).alias("accepted"), "failed_checks")
    )


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw records to silver in quarterly increments and return the final table."""
    return increments.load_silver_increments(
        table_path(data_dir, "raw_users"), Lake.scratch(spark), AS_OF
    )


def city_stats_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the city statistics quarter by quarter; the figures after each load."""
    return increments.refresh_city_stats(
        table_path(data_dir, "raw_users"), Lake.scratch(spark)
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current users table from raw records, upsert the API responses and return the merged table."""
    lake = Lake.scratch(spark)
    current_users.seed_current_users(read_table(spark, data_dir, "raw_users"), lake)
    return current_users.merge_responses(
        read_table(spark, data_dir, "api_responses"), lake
    )


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change history of each user's email, city and salary."""
    return history.write_user_history(
        read_table(spark, data_dir, "raw_users"), Lake.scratch(spark)
    )


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the users added, removed or changed in the new snapshot."""
    return history.snapshot_diff(
        read_table(spark, data_dir, "raw_users"), SNAPSHOT_CUTOFF
    )


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return its metrics."""
    published = dashboard.publish_dashboard(
        table_path(data_dir, "raw_users"), Lake.scratch(spark)
    )
    return dashboard.dashboard_metrics(spark, published)


def responses_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard directly from the API responses and return its metrics."""
    published = dashboard.publish_response_dashboard(
        read_table(spark, data_dir, "api_responses"), Lake.scratch(spark)
    )
    return dashboard.dashboard_metrics(spark, published)
