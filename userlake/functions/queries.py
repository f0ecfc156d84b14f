"""Queries that apply each cleaning rule to the raw users in isolation, to inspect its effect per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.defaults import AS_OF
from userlake.functions import dates, salary, text
from userlake.sources.tables import read_table


def parsed_signup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's sign-up time as a timestamp."""
    signup_timestamp = dates.parse_timestamp(F.col("data_cadastro"))
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", signup_timestamp.alias("data_cadastro")
    )


def capitalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name in title case."""
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", text.clean_name(F.col("nome")).alias("nome")
    )


def lower_case_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's email in lowercase."""
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", text.clean_email(F.col("email")).alias("email")
    )


def extracted_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's city and the state code extracted from its suffix."""
    state = text.state_code(F.col("cidade"))
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", "cidade", state.alias("estado")
    )


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's salary and salary band."""
    band = salary.salary_band(F.col("salario"))
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", "salario", band.alias("faixa_salario")
    )


def signup_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sign-up year, month and day."""
    date_parts = dates.signup_date_parts(dates.parse_utc_date(F.col("data_cadastro")))
    return (
        read_table(spark, data_dir, "raw_users")
        .withColumns(date_parts)
        .select("record_id", *date_parts)
    )


def tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tenure in days since sign-up."""
    tenure = dates.tenure_days(dates.parse_utc_date(F.col("data_cadastro")), AS_OF)
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", tenure.alias("idade_empresa_dias")
    )


def signup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sign-up month as a yyyy-MM string."""
    month = dates.year_month(dates.parse_utc_date(F.col("data_cadastro")))
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", month.alias("mes_cadastro")
    )


def formatted_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's salary as a currency string, or null if it is not finite."""
    formatted_salary = salary.format_currency(salary.finite_or_null(F.col("salario")))
    return read_table(spark, data_dir, "raw_users").select(
        "record_id", "salario", formatted_salary.alias("salario_texto")
    )
