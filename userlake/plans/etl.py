"""ETL from API responses to the raw stage, the silver stage and the catalog."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from userlake.plans.silver import SILVER, to_silver
from userlake.session import cached, spread
from userlake.sources.api_json import (
    select_valid_records,
    rejected_responses,
    unpack_responses,
)
from userlake.sources.catalog import register_table
from userlake.sources.lake import Lake

log = logging.getLogger(__name__)

RAW = "raw"
REJECTED_RESPONSES = "rejected_responses"
SILVER_SUMMARY = "silver_summary"

_SUMMARY_BY_STATE_AND_BAND = """
    SELECT coalesce(estado, '') AS estado,
           faixa_salario,
           count(*) AS n_rows,
           count(DISTINCT id) AS n_ids,
           count(DISTINCT email) AS n_emails,
           avg(salario) FILTER (WHERE abs(salario) < double('inf')) AS salario_medio
    FROM IDENTIFIER(:silver)
    GROUP BY ALL
"""


class RejectedResponsesError(RuntimeError):
    """Raised when any response is rejected in strict mode."""


def quarantine_responses(
    parsed_df: DataFrame, lake: Lake, strict: bool = False
) -> None:
    """Quarantine invalid responses with their rejection reason. If ``strict``, raise when there are any."""
    n_rejected = lake.replace(REJECTED_RESPONSES, rejected_responses(parsed_df))
    if n_rejected:
        message = f"{n_rejected} responses were rejected; see {lake.location(REJECTED_RESPONSES)}"
        if strict:
            raise RejectedResponsesError(message)
        log.warning(message)


def load_records(records: DataFrame, lake: Lake, stage: str) -> DataFrame:
    """Overwrite ``stage`` with the extracted records, log the row count, and read the stage back."""
    log.info("extracted %d records", lake.replace(stage, records))
    return lake.read(stage, records.schema)


def ingest_responses(
    responses: DataFrame, lake: Lake, strict: bool = False
) -> DataFrame:
    """Write the records from all valid responses to the raw stage, typed but not cleaned."""
    with cached(unpack_responses(responses)) as unpacked_df:
        quarantine_responses(unpacked_df, lake, strict)
        return load_records(select_valid_records(unpacked_df), lake, RAW)


def silver_records(
    unpacked_df: DataFrame, as_of: date | None = None, strict_dates: bool = False
) -> DataFrame:
    """Transform unpacked responses into silver rows, keyed by ``response_id`` and ``pos``."""
    return to_silver(
        select_valid_records(unpacked_df).drop("fetched_at"), as_of, strict_dates
    )


def run_etl(
    responses: DataFrame,
    lake: Lake,
    stage: str = SILVER,
    as_of: date | None = None,
    strict: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Extract, clean and enrich the records in ``responses`` and overwrite ``stage`` with them.

    ``strict`` fails the run on a rejected response, and ``strict_dates`` fails it on an unparseable sign-up
    timestamp. A failed run propagates its exception and leaves the stage unchanged.
    """
    with cached(unpack_responses(responses)) as unpacked_df:
        quarantine_responses(unpacked_df, lake, strict)
        return load_records(
            silver_records(unpacked_df, as_of, strict_dates), lake, stage
        )


def register_silver(lake: Lake, database: str) -> str:
    """Register or refresh the silver stage in the catalog and return its table name."""
    return register_table(
        lake.spark, database, lake.location(SILVER), table_format=lake.table_format
    )


def publish_silver(
    records: DataFrame, lake: Lake, database: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild the silver stage from raw ``records``, register it, and return the catalog table."""
    load_records(to_silver(spread(records, "record_id"), as_of), lake, SILVER)
    return lake.spark.table(register_silver(lake, database))


def run_api_to_catalog(
    responses: DataFrame,
    lake: Lake,
    database: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the ETL, register silver, then write and return its summary by state and salary band.

    Every step is idempotent, so an interrupted job can simply be rerun.
    """
    run_etl(responses, lake, SILVER, as_of, strict)
    summary_df = lake.spark.sql(
        _SUMMARY_BY_STATE_AND_BAND, args={"silver": register_silver(lake, database)}
    )
    return lake.publish(SILVER_SUMMARY, summary_df)
