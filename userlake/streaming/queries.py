"""Query wrappers for the streaming jobs: each streams a full table into a scratch lake and returns the output."""

from pyspark.sql import DataFrame, SparkSession

from userlake.defaults import AS_OF
from userlake.sources.lake import Lake
from userlake.sources.tables import read_parquet_stream, table_path
from userlake.streaming.figures import (
    CityStats,
    FailureBursts,
    MonthlySignups,
    PeriodKpis,
)
from userlake.streaming.ingest import LandingIngest, LatestUsers, RecordDedup, SilverEtl
from userlake.streaming.job import StreamingJob


def _run_job(job: StreamingJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        read_parquet_stream(
            job.lake.spark, table_path(data_dir, job.input_table), job.input_table
        )
    )


def stream_silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows from all valid responses."""
    return _run_job(SilverEtl(Lake.scratch(spark), AS_OF), data_dir)


def stream_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each user."""
    return _run_job(LatestUsers(Lake.scratch(spark), AS_OF), data_dir)


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw records."""
    return _run_job(RecordDedup(Lake.scratch(spark)), data_dir)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, valid and malformed line counts, and mean age per run date."""
    return _run_job(LandingIngest(Lake.scratch(spark)), data_dir)


def stream_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-city statistics with the top ten cities ranked."""
    return _run_job(CityStats(Lake.scratch(spark)), data_dir)


def stream_five_minute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per five-minute tumbling window on ``fetched_at``."""
    return _run_job(PeriodKpis(Lake.scratch(spark)), data_dir)


def stream_monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-up counts by year and month."""
    return _run_job(MonthlySignups(Lake.scratch(spark)), data_dir)


def stream_api_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API outages, one row per burst of failures of the same kind."""
    return _run_job(FailureBursts(Lake.scratch(spark)), data_dir)
