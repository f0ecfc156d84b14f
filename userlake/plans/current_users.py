"""Maintain one current row per user with upserts instead of overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from userlake.operators.records import latest_per_key, get_latest_records
from userlake.plans.etl import quarantine_responses
from userlake.schemas import API_USER_SCHEMA
from userlake.session import cached, estimated_bytes
from userlake.sources.api_json import select_valid_records, unpack_responses
from userlake.sources.keyed_table import KeyedTable
from userlake.sources.lake import Lake

RECORDS_WITHOUT_ID = "records_without_id"

_USER_FIELDS = [name for name in API_USER_SCHEMA.names if name != "id"]
_VALUE_COLUMNS = [*_USER_FIELDS, "fetched_at"]

# `merge_no` identifies the last merge that included the user, and `action` records its outcome.
_CURRENT_USER_SCHEMA = (
    StructType(list(API_USER_SCHEMA))
    .add("fetched_at", TimestampType())
    .add("action", StringType())
    .add("merge_no", IntegerType())
)


def current_users_table(lake: Lake) -> KeyedTable:
    """Return the lake's current users table."""
    return KeyedTable(lake, "current_users", "id", _CURRENT_USER_SCHEMA)


def seed_current_users(records: DataFrame, lake: Lake) -> None:
    """Create the current users table from each user's latest raw record, unless it already exists."""
    table = current_users_table(lake)
    if table.version() == 0:
        users = get_latest_records(records, *_USER_FIELDS).drop("record_id")
        table.upsert(
            users.withColumns({"action": F.lit("inserted"), "merge_no": F.lit(1)}),
            estimated_bytes(records),
        )


def merge_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the records in ``responses`` into the current users table; return all users with this merge's ``action``.

    The action is ``inserted``, ``updated``, ``stale`` (the incoming record was fetched before the existing one
    and is ignored) or ``kept`` (no incoming record). Invalid responses and records without an id are quarantined.
    """
    table = current_users_table(lake)
    merge_no = table.version() + 1

    def merge_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        joined_df = existing_df.alias("old").join(
            incoming_df.alias("new"), F.col("old.id") == F.col("new.id"), "full"
        )
        is_target_only = F.col("new.id").isNull()
        is_stale = F.col("new.fetched_at") < F.col("old.fetched_at")
        merged_cols = (
            F.when(is_target_only | is_stale, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
            for name in ("id", *_VALUE_COLUMNS)
        )
        action = (
            F.when(F.col("old.id").isNull(), "inserted")
            .when(is_stale, "stale")
            .otherwise("updated")
        )
        return joined_df.select(
            *merged_cols,
            F.when(is_target_only, F.col("old.action"))
            .otherwise(action)
            .alias("action"),
            F.when(is_target_only, F.col("old.merge_no"))
            .otherwise(merge_no)
            .alias("merge_no"),
        )

    with cached(unpack_responses(responses)) as unpacked_df:
        quarantine_responses(unpacked_df, lake)
        records = select_valid_records(unpacked_df)
        lake.replace(RECORDS_WITHOUT_ID, records.filter(F.col("id").isNull()))
        table.merge(
            latest_per_key(records, "id", ["fetched_at", "response_id", "pos"]),
            merge_records,
            keeps_others=True,
        )

    action = F.when(F.col("merge_no") == merge_no, F.col("action")).otherwise("kept")
    return table.read().select("id", *_VALUE_COLUMNS, action.alias("action"))
