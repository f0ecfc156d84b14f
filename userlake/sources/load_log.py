"""Track which source files an incremental job has loaded."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from userlake.functions.dates import utc_date
from userlake.schemas import TABLE_SCHEMAS
from userlake.session import materialize
from userlake.sources.filesystem import literal_path
from userlake.sources.lake import Lake

log = logging.getLogger(__name__)

_FILE_KEY = ["path", "size", "changed_at"]
_ENTRY_SCHEMA = (
    StructType()
    .add("path", StringType())
    .add("size", LongType())
    .add("changed_at", LongType())
    .add("load_quarter", StringType())
    .add("is_last", BooleanType())
)


@dataclass(frozen=True)
class Increment:
    """The raw rows from ``files`` that arrived in a single quarter, such as ``2024-Q3``."""

    quarter: str
    rows: DataFrame
    files: DataFrame
    is_last: bool


class LoadLog:
    """Tracks a stage's high-water mark for each source file: the latest arrival quarter loaded.

    Files are identified by path, size and modification time, so a rewritten file is reloaded. An
    increment is logged only after it has been processed, so processing must be idempotent.
    """

    def __init__(self, lake: Lake, stage: str):
        self._lake = lake
        self._stage = f"{stage}_loads"

    def newest_quarter(self) -> str:
        """Return the latest quarter with any loaded data, or an empty string before the first load."""
        return self._entries().agg(F.max("load_quarter")).first()[0] or ""

    def pending(self, source_path: str) -> Iterator[Increment]:
        """Yield the pending increments of the Parquet files at ``source_path``, oldest first.

        Fully loaded files are listed but not opened.
        """
        pending_files = materialize(self._unfinished_files(source_path))
        reader = self._lake.spark.read.schema(TABLE_SCHEMAS["raw_users"])
        arrival_quarter = _quarter_of_arrival()
        pending_dfs = [
            reader.parquet(*map(literal_path, paths)).filter(
                arrival_quarter > loaded_through
            )
            for loaded_through, paths in pending_files.groupBy("loaded_through")
            .agg(F.collect_list("path"))
            .collect()
        ]
        if not pending_dfs:
            return
        records = reduce(DataFrame.union, pending_dfs)
        arrival_micros = F.unix_micros("arrived_at")
        bounds = sorted(
            records.groupBy(arrival_quarter)
            .agg(F.min(arrival_micros), F.max(arrival_micros))
            .collect()
        )
        for quarter, start, end in bounds:
            # Filter on a timestamp range so that predicate pushdown skips other quarters' Parquet row groups.
            in_range = F.col("arrived_at").between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
            )
            yield Increment(
                quarter,
                records.filter(in_range),
                pending_files.select(_FILE_KEY),
                is_last=quarter == bounds[-1][0],
            )

    def mark_done(self, increment: Increment) -> None:
        """Record an increment as loaded."""
        progress_columns = {
            "load_quarter": F.lit(increment.quarter),
            "is_last": F.lit(increment.is_last),
        }
        self._lake.append(
            self._stage, increment.files.withColumns(progress_columns).hint("rebalance")
        )
        log.info("loaded the new rows of %s", increment.quarter)

    def _entries(self) -> DataFrame:
        return self._lake.read(self._stage, _ENTRY_SCHEMA)

    def _unfinished_files(self, source_path: str) -> DataFrame:
        listing = self._lake.spark.read.load(
            source_path, "binaryFile", recursiveFileLookup=True
        )
        files = listing.select(
            "path", "length", F.unix_micros("modificationTime")
        ).toDF(*_FILE_KEY)
        entries_by_file = self._entries().groupBy(_FILE_KEY)
        progress = entries_by_file.agg(
            F.max("load_quarter").alias("up_to"), F.max("is_last").alias("done")
        )
        pending_files = files.join(progress, _FILE_KEY, "left").filter(
            ~F.col("done").eqNullSafe(True)
        )
        return pending_files.select(
            *_FILE_KEY, F.coalesce("up_to", F.lit("")).alias("loaded_through")
        )


def _quarter_of_arrival() -> Column:
    arrival_date = utc_date(F.col("arrived_at"))
    return F.concat(
        F.lpad(F.year(arrival_date).cast("string"), 4, "0"),
        F.lit("-Q"),
        F.quarter(arrival_date).cast("string"),
    )
