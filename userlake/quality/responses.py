"""Data quality audits for API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.operators.ordered import last_before, with_window_measures
from userlake.schemas import API_USER_SCHEMA
from userlake.session import materialize
from userlake.sources.api_json import ID_ONLY, field_types, parse_responses


def schema_profile(responses: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen timestamps for each field and JSON type."""
    return (
        field_types(responses)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_expected", F.col("field_name").isin(API_USER_SCHEMA.names))
    )


def etl_run_outcomes(responses: DataFrame) -> DataFrame:
    """Simulate one ETL run per response and return its outcome and which response is in silver afterwards.

    A successful run overwrites silver. An aborted run, including one with no records, leaves it unchanged.
    """
    n_objects = F.array_size("objects").cast("long")
    runs = parse_responses(responses, ID_ONLY).select(
        "response_id",
        "fetched_at",
        F.coalesce("reason", F.when(n_objects == 0, "empty").otherwise("loaded")).alias(
            "outcome"
        ),
        F.nullif(n_objects, F.lit(0)).alias("n_extracted"),
    )
    successful_load = F.when(
        F.col("outcome") == "loaded", F.struct("response_id", "n_extracted")
    )
    # Sorting scans its input twice, so materialize these few columns to parse the response bodies only once.
    ordered_runs = with_window_measures(
        materialize(runs),
        [],
        ["fetched_at", "response_id"],
        {"earlier_load": last_before(successful_load)},
    )
    latest_load = F.coalesce(successful_load, "earlier_load")
    return ordered_runs.select(
        "response_id",
        "outcome",
        "n_extracted",
        latest_load.response_id.alias("silver_response_id"),
        latest_load.n_extracted.alias("silver_rows"),
    )
