"""Generate responses for all pending API requests in one batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from userlake.defaults import SEED
from userlake.generation.requests import validate_requests
from userlake.generation.users import generate_api_users
from userlake.generation.word_lists import WordLists
from userlake.schemas import API_USER_SCHEMA
from userlake.sources.api_json import HTTP_OK
from userlake.sources.lake import Lake

RESPONSES = "responses"


def generate_responses(
    requests: DataFrame, word_lists: WordLists, lake: Lake, seed: int = SEED
) -> DataFrame:
    """Write and return one response per request, in the ETL's input schema.

    A valid request gets a JSON array of synthetic users; a rejected one gets status 400 and a JSON
    object with the reason. Each response reuses the id and timestamp of its request.
    """
    validated_df = validate_requests(requests)
    # The per-request user limit bounds the size of the collected array.
    users = F.sort_array(F.collect_list(F.struct(*API_USER_SCHEMA.names)))
    accepted_df = (
        generate_api_users(validated_df, word_lists, seed)
        .groupBy("request_id", "requested_at")
        .agg(F.lit(HTTP_OK).alias("status_code"), F.to_json(users).alias("body"))
    )
    rejected_df = validated_df.filter(F.col("status_code") != HTTP_OK).select(
        "request_id",
        "requested_at",
        "status_code",
        F.to_json(F.struct("detail")).alias("body"),
    )
    column_mapping = {"request_id": "response_id", "requested_at": "fetched_at"}
    return lake.publish(
        RESPONSES,
        accepted_df.unionByName(rejected_df).withColumnsRenamed(column_mapping),
    )


def parse_response_users(responses: DataFrame) -> DataFrame:
    """Parse the users from :func:`generate_responses` output. Fail if a body does not match the schema."""
    users = F.from_json("body", ArrayType(API_USER_SCHEMA), {"mode": "FAILFAST"})
    accepted_df = responses.filter(F.col("status_code") == HTTP_OK)
    return accepted_df.select(F.col("response_id").alias("request_id"), F.inline(users))
