"""Predefined model queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from userlake.defaults import FORECAST_START, TRAINING_CUTOFF
from userlake.models.bands import refit_bands
from userlake.models.forecast import forecast_signups
from userlake.models.imputation import impute_salaries
from userlake.models.segments import segment_cities
from userlake.models.synthesis import (
    FITTED_DISTRIBUTIONS,
    fit_distributions,
    synthesize_users,
)
from userlake.sources.lake import Lake
from userlake.sources.tables import read_table


def salary_band_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four salary bands with limits refitted to the data."""
    return refit_bands(read_table(spark, data_dir, "raw_users"))


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments by user count and mean salary."""
    return segment_cities(read_table(spark, data_dir, "raw_users"))


def salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every record."""
    return impute_salaries(
        read_table(spark, data_dir, "raw_users"), Lake.scratch(spark), TRAINING_CUTOFF
    )


def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual sign-ups per state."""
    return forecast_signups(read_table(spark, data_dir, "raw_users"), FORECAST_START)


def fitted_user_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish city and salary distributions, then sample one synthetic user per valid record."""
    distributions = fit_distributions(read_table(spark, data_dir, "raw_users"))
    return synthesize_users(
        Lake.scratch(spark).publish(FITTED_DISTRIBUTIONS, distributions)
    )
