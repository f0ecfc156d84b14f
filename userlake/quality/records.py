"""Data quality audits for raw records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from userlake.functions.dates import (
    parse_utc_date,
    tenure_days,
    utc_date,
    utc_month,
    year_month,
)
from userlake.functions.salary import is_missing
from userlake.functions.text import clean_email, clean_name, state_code
from userlake.operators.ordered import group_sum, with_window_measures, sum_before
from userlake.operators.skew import find_hot_keys
from userlake.reports.salaries import filter_with_salary
from userlake.schemas import API_USER_SCHEMA
from userlake.session import materialize


def column_profile(records: DataFrame) -> DataFrame:
    """Compute each user column's missing count, distinct count, top value frequency and maximum string length."""

    def cast_to_string(field: StructField) -> Column:
        value = F.col(field.name)
        if field.dataType == DoubleType():
            # Treat NaN as missing, and add zero to normalize -0.0 to 0.0.
            value = F.when(~is_missing(value), value + 0.0)
        return value.cast("string").alias(field.name)

    string_columns = [
        field.name for field in API_USER_SCHEMA if field.dataType == StringType()
    ]
    is_present = F.col("value").isNotNull()
    profile = (
        records.select(*map(cast_to_string, API_USER_SCHEMA))
        .unpivot([], API_USER_SCHEMA.names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(~is_present, F.col("count"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
            F.max(F.when(is_present, F.col("count"))).alias("top_count"),
            F.max(
                F.when(F.col("column_name").isin(string_columns), F.length("value"))
            ).alias("max_length"),
        )
    )
    column_names = records.sparkSession.range(1).select(
        F.explode(F.lit(API_USER_SCHEMA.names)).alias("column_name")
    )
    return column_names.join(profile, "column_name", "left").fillna(
        0, ["n_rows", "n_missing", "n_distinct", "top_count"]
    )


def cleaning_audit(records: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count the values that the silver transform changes, sets to null or assigns a default, per fetch date."""
    conditions = {
        "n_nome_changed": clean_name(F.col("nome")) != F.col("nome"),
        "n_email_changed": clean_email(F.col("email")) != F.col("email"),
        "n_date_lost": F.col("data_cadastro").isNotNull() & F.col("tenure").isNull(),
        "n_future": F.col("tenure") < 0,
        "n_no_state": state_code(F.col("cidade")) == "",
        "n_band_by_default": is_missing(F.col("salario")),
    }
    return (
        records.withColumn(
            "tenure", tenure_days(parse_utc_date(F.col("data_cadastro")), as_of)
        )
        .groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def salary_drift(records: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the salaries of consecutive fetch months."""
    salaries = filter_with_salary(records).select(
        utc_month(F.col("fetched_at")).alias("month"), "salario"
    )

    # With one row per calendar month, the table is small enough to sort in a single array and broadcast.
    def get_month_at_offset(offset: int) -> Column:
        return F.get("months.month", F.col("pos") + offset)

    months = materialize(
        salaries.groupBy("month")
        .agg(F.count("*").alias("n_salaries"))
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "n_salaries"))).alias(
                "months"
            )
        )
        .select("months", F.posexplode("months").alias("pos", "own"))
        .select(
            "own.*",
            get_month_at_offset(-1).alias("previous"),
            get_month_at_offset(1).alias("following"),
        )
    )

    # Each salary is used in its own month's comparison and as the baseline for the following month.
    current_comparison = F.when(F.col("previous").isNotNull(), F.col("month"))
    comparison_rows = (
        salaries.join(F.broadcast(months), "month")
        .withColumn("comparison", F.explode(F.array(current_comparison, "following")))
        .filter(F.col("comparison").isNotNull())
    )
    is_current_month = F.col("comparison") == F.col("month")
    salary_counts = comparison_rows.groupBy("comparison", "salario").agg(
        F.count_if(is_current_month).alias("own"),
        F.count_if(~is_current_month).alias("other"),
    )
    measures = {}
    for sample in ("own", "other"):
        measures |= {
            f"{sample}_below": sum_before(F.col(sample)),
            f"{sample}_total": group_sum(F.col(sample)),
        }

    def compute_ecdf(sample: str) -> Column:
        return (F.col(f"{sample}_below") + F.col(sample)) / F.col(f"{sample}_total")

    distances = (
        with_window_measures(
            salary_counts,
            ["comparison"],
            ["salario"],
            measures,
            find_hot_keys(comparison_rows, ["comparison"]),
        )
        .groupBy(F.col("comparison").alias("month"))
        .agg(
            F.max(F.abs(compute_ecdf("own") - compute_ecdf("other"))).alias(
                "ks_distance"
            )
        )
    )
    return months.join(distances, "month", "left").select(
        year_month(F.col("month")).alias("fetch_month"),
        "n_salaries",
        year_month(F.col("previous")).alias("previous_month"),
        "ks_distance",
    )
