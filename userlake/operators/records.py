"""Deduplication and latest-record selection. Both use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sort key that orders a user's records from oldest to latest.
RECORD_ORDER = ("fetched_at", "record_id")


def deduplicate_records(records: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per ``record_id``; rows that share it are duplicates of the same delivery.

    Extra ``keys`` do not change the result, but allow downstream filters on them to be pushed down to the scan.
    """
    return records.dropDuplicates(["record_id", *keys])


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each non-null ``key``."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"))
        .select(key, "_latest.*")
    )


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return each user's latest record. If ``columns`` are given, shuffle only those, the id and the sort key."""
    return latest_per_key(
        records.select("id", *columns, *RECORD_ORDER) if columns else records,
        "id",
        RECORD_ORDER,
    )
