"""Ingest the landing area's many small CSV files into one typed, date-partitioned table."""

from pyspark.sql import DataFrame

from userlake.session import cached, run_concurrently
from userlake.sources.lake import Lake
from userlake.sources.user_csv import (
    select_malformed_lines,
    select_valid_records,
    parse_lines,
)

LANDED_USERS = "landed_users"
REJECTED_LINES = "rejected_lines"


def ingest_landed_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Load the valid lines in ``files`` as users and quarantine the malformed ones; return the users table.

    Both tables are partitioned by ``run_date``. Every partition referenced in ``files`` is fully
    overwritten, so pass all files for a day together.
    """
    days = [row.run_date for row in files.select("run_date").distinct().collect()]

    def overwrite_partitions(stage: str, df: DataFrame) -> None:
        lake.replace_partitions(
            stage, df.hint("rebalance", "run_date"), ["run_date"], covering=days
        )

    with cached(parse_lines(files)) as lines:
        run_concurrently(
            lake.spark,
            lambda: overwrite_partitions(LANDED_USERS, select_valid_records(lines)),
            lambda: overwrite_partitions(REJECTED_LINES, select_malformed_lines(lines)),
        )
    return lake.read(LANDED_USERS, select_valid_records(lines).schema)
