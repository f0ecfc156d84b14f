"""Publish all dashboard tables from a single snapshot of the raw users."""

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from userlake.plans.etl import quarantine_responses
from userlake.reports.cities import aggregate_city_stats, rank_top_cities
from userlake.reports.salaries import histogram_between, salary_kpis
from userlake.reports.signups import monthly_signups, users_detail
from userlake.session import cached, empty_frame, run_concurrently
from userlake.sources import filesystem
from userlake.sources.api_json import select_valid_records, unpack_responses
from userlake.sources.lake import Lake
from userlake.sources.tables import read_path

log = logging.getLogger(__name__)

_METRIC_SCHEMA = (
    StructType()
    .add("section", StringType())
    .add("label", StringType())
    .add("value", DoubleType())
)


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's tables, each stored as the stage ``dashboard_<name>``."""

    detail: DataFrame
    kpi: DataFrame
    histogram: DataFrame
    top_cities: DataFrame
    monthly: DataFrame
    city_stats: DataFrame


def publish_dashboard(
    source_path: str, lake: Lake, strict_dates: bool = False
) -> Dashboard | None:
    """Compute and write the dashboard for the raw users at ``source_path``.

    The source is read once into the detail table, from which all sections are derived. If there are no
    users, a warning is logged and any existing dashboard is left unchanged. It is also left unchanged if
    ``strict_dates`` fails the run on an unparseable sign-up timestamp.
    """
    users = (
        read_path(lake.spark, source_path, "raw_users")
        if filesystem.exists(lake.spark, source_path)
        else None
    )
    return _publish(users, source_path, lake, strict_dates)


def publish_response_dashboard(
    responses: DataFrame, lake: Lake, strict_dates: bool = False
) -> Dashboard | None:
    """Like :func:`publish_dashboard`, but for raw records from API responses. Invalid responses are quarantined."""
    with cached(unpack_responses(responses)) as unpacked_df:
        quarantine_responses(unpacked_df, lake)
        return _publish(
            select_valid_records(unpacked_df), "the responses", lake, strict_dates
        )


def _publish(
    users: DataFrame | None, source_name: str, lake: Lake, strict_dates: bool
) -> Dashboard | None:
    if users is None or users.isEmpty():
        log.warning("no users in %s, so there is no dashboard", source_name)
        return None
    detail = lake.publish("dashboard_detail", users_detail(users, strict_dates))

    def publish_salary_tables() -> tuple[DataFrame, DataFrame]:
        bounds = Observation()
        observed_df = salary_kpis(detail).observe(
            bounds, F.min("salario_min").alias("lo"), F.max("salario_max").alias("hi")
        )
        kpi = lake.publish("dashboard_kpi", observed_df)
        return kpi, lake.publish(
            "dashboard_histogram",
            histogram_between(detail, bounds.get["lo"], bounds.get["hi"]),
        )

    def publish_city_tables() -> tuple[DataFrame, DataFrame]:
        with cached(aggregate_city_stats(detail)) as aggregated_df:
            stats_df = lake.publish(
                "dashboard_city_stats", aggregated_df.drop("n_rows")
            )
            ranked_df = rank_top_cities(aggregated_df).withColumnRenamed(
                "n_rows", "count"
            )
            return stats_df, lake.publish("dashboard_top_cities", ranked_df)

    (kpi, histogram), (city_stats, top_cities), monthly = run_concurrently(
        lake.spark,
        publish_salary_tables,
        publish_city_tables,
        lambda: lake.publish("dashboard_monthly", monthly_signups(detail)),
    )
    return Dashboard(detail, kpi, histogram, top_cities, monthly, city_stats)


def dashboard_metrics(spark: SparkSession, dashboard: Dashboard | None) -> DataFrame:
    """Return all dashboard metrics in long format, with columns ``section``, ``label`` and ``value``."""
    if dashboard is None:
        return empty_frame(spark, _METRIC_SCHEMA)
    kpi_cols = ["total_usuarios", "salario_medio", "salario_max", "salario_min"]
    sections = {
        "kpi": dashboard.kpi.unpivot([], kpi_cols, "label", "value"),
        "histogram": dashboard.histogram.select(F.col("bin").cast("string"), "count"),
        "top_cities": dashboard.top_cities.select("cidade", "count"),
        "monthly": dashboard.monthly.select("mes_cadastro", "count"),
        "city_users": dashboard.city_stats.select("cidade", "total_usuarios"),
        "city_salary": dashboard.city_stats.select("cidade", "salario_medio"),
    }
    section_dfs = (
        df.toDF("label", "value").withColumn("section", F.lit(name)).to(_METRIC_SCHEMA)
        for name, df in sections.items()
    )
    return functools.reduce(DataFrame.unionByName, section_dfs)
