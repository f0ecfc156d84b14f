"""Audience reports: email domains, age and gender demographics, and per-response summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.salary import mean_salary, salary_aggregates
from userlake.functions.text import mail_address, mail_domain
from userlake.sources.api_json import extract_records

AGE_STEP = 10


def email_domain_stats(users: DataFrame) -> DataFrame:
    """Compute row count, distinct addresses, share of all rows with an address, and mean salary per email domain."""
    has_domain = F.col("email").contains("@") & ~F.trim("email").endswith("@")
    users_with_email = users.filter(has_domain).select(
        mail_address(F.col("email")).alias("address"), "salario"
    )
    domain_stats = users_with_email.groupBy(
        mail_domain(F.col("address")).alias("mail_domain")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("address").alias("n_addresses"),
        mean_salary(),
    )
    share = F.col("n_rows") / users_with_email.agg(F.count("*")).scalar()
    return domain_stats.select(
        "mail_domain", "n_rows", "n_addresses", share.alias("share"), "salario_medio"
    )


def age_gender_pyramid(daily_users: DataFrame) -> DataFrame:
    """Count daily users per location and ten-year age bucket, by gender and as a share of the location's total."""
    age_from = (F.floor(F.col("age") / AGE_STEP) * AGE_STEP).try_cast("int")
    return (
        daily_users.groupBy("location", age_from.alias("age_from"))
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("gender") == "M").alias("n_male"),
            F.count_if(F.col("gender") == "F").alias("n_female"),
        )
        .withColumn(
            "share",
            F.col("n_users") / F.sum("n_users").over(Window.partitionBy("location")),
        )
    )


def response_snapshots(responses: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs and most frequent city for each response."""
    metrics = (
        extract_records(responses)
        .groupBy("response_id")
        .agg(
            F.count("*").alias("total_usuarios"),
            *salary_aggregates(),
            F.mode("cidade", True).alias("top_cidade")
        )
    )
    snapshots = (
        responses.select("response_id")
        .join(metrics, "response_id", "left")
        .fillna(0, ["total_usuarios"])
    )
    return snapshots.select(
        "response_id",
        (F.col("total_usuarios") > 0).alias("has_data"),
        *metrics.columns[1:]
    )
