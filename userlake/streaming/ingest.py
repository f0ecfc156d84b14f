"""Streaming jobs that ingest rows into lake tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from userlake.functions.dates import utc_month
from userlake.operators.records import (
    RECORD_ORDER,
    deduplicate_records,
    get_latest_records,
)
from userlake.plans.etl import silver_records
from userlake.plans.silver import SILVER_COLUMNS, to_silver
from userlake.session import cached, estimated_bytes, run_concurrently
from userlake.sources.api_json import rejected_responses, unpack_responses
from userlake.sources.keyed_table import KeyedTable
from userlake.sources.lake import Lake
from userlake.sources.user_csv import (
    select_malformed_lines,
    select_valid_records,
    build_line_count_aggregates,
    parse_lines,
)
from userlake.streaming.job import StreamingJob


class SilverEtl(StreamingJob):
    """Appends cleaned records from valid responses to silver and quarantines rejected responses."""

    name = "live_silver"
    input_table = "api_responses"
    quarantine = "live_rejected_responses"

    def __init__(self, lake: Lake, as_of: date | None = None):
        super().__init__(lake)
        self.as_of = as_of

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(unpack_responses(batch_df)) as parsed_responses:
            run_concurrently(
                self.lake.spark,
                lambda: self._append(
                    self.name, silver_records(parsed_responses, self.as_of), batch_id
                ),
                lambda: self._append(
                    self.quarantine, rejected_responses(parsed_responses), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.lake.read(
            self.name, silver_records(unpack_responses(self._no_input())).schema
        )


class LatestUsers(StreamingJob):
    """Maintains one silver row per user, derived from the user's latest record.

    Each micro-batch upserts only its own rows. The latest record takes precedence no matter how often
    it is written, so replaying a batch is idempotent.
    """

    name = "live_users"
    input_table = "raw_users"

    def __init__(self, lake: Lake, as_of: date | None = None):
        super().__init__(lake)
        self.as_of = as_of
        self.table = KeyedTable(
            lake, self.name, "id", self._silver(self._no_input()).schema, RECORD_ORDER
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self._silver(get_latest_records(batch_df)), estimated_bytes(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _silver(self, records: DataFrame) -> DataFrame:
        return to_silver(records, self.as_of).select(
            *SILVER_COLUMNS, "record_id", "fetched_at"
        )


class RecordDedup(StreamingJob):
    """Deduplicates raw records, no matter how late a duplicate arrives.

    Each micro-batch is anti-joined against the target table. Streaming ``dropDuplicates`` would keep
    every ID in the state store indefinitely and shuffle all duplicates of a record to a single task.
    """

    name = "live_records"
    input_table = "raw_users"

    _SEEN = StructType().add("record_id", LongType()).add("batch_id", LongType())

    def transform(self, input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("arrival_month", utc_month(F.col("arrived_at")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates are identical in every column, so only this batch's partitions and ID range need scanning.
        months, min_id, max_id = batch_df.agg(
            F.collect_set("arrival_month"), F.min("record_id"), F.max("record_id")
        ).first()
        existing_ids = self.lake.read_partitions(
            self.name, self._SEEN, "arrival_month", months
        ).filter(
            F.col("record_id").between(min_id, max_id) & (F.col("batch_id") != batch_id)
        )
        self._append(
            self.name,
            deduplicate_records(batch_df).join(existing_ids, "record_id", "left_anti"),
            batch_id,
            "arrival_month",
        )

    def result(self) -> DataFrame:
        return self.lake.read(self.name, self._no_input().schema)


class LandingIngest(StreamingJob):
    """Loads landed CSV files into a date-partitioned table, quarantines malformed lines and maintains daily totals."""

    name = "live_landed_users"
    input_table = "landing_files"
    quarantine = "live_rejected_lines"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = self._count(parse_lines(self._no_input()), 0).schema
        self.totals = KeyedTable(lake, "live_landing_totals", "run_date", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as lines:
            run_concurrently(
                self.lake.spark,
                lambda: self._append(
                    self.name,
                    select_valid_records(lines).hint("rebalance", "run_date"),
                    batch_id,
                    "run_date",
                ),
                lambda: self._append(
                    self.quarantine,
                    select_malformed_lines(lines).hint("rebalance"),
                    batch_id,
                ),
                lambda: self.totals.merge(self._count(lines, batch_id), self._add_once),
            )

    def result(self) -> DataFrame:
        """Return the file count, valid and malformed line counts, and mean age of valid records per run date."""
        mean_age = F.try_divide("age_sum", "n_good").alias("mean_age")
        return self.totals.read().select(
            "run_date", "n_files", "n_good", "n_bad", mean_age
        )

    @staticmethod
    def _count(lines: DataFrame, batch_id: int) -> DataFrame:
        age_sum = F.sum(F.when(F.col("kind") == "good", F.col("age"))).alias("age_sum")
        return lines.groupBy("run_date").agg(
            *build_line_count_aggregates(),
            age_sum,
            F.lit(batch_id).cast("long").alias("last_batch")
        )

    @staticmethod
    def _add_once(existing_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
        """Add a batch's counts to the daily totals idempotently, skipping dates that already include the batch."""
        unapplied_totals = batch_totals.join(
            existing_totals, ["run_date", "last_batch"], "left_anti"
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_files", "n_good", "n_bad", "age_sum")
        )
        return (
            existing_totals.unionByName(unapplied_totals)
            .groupBy("run_date")
            .agg(*sums, F.max("last_batch").alias("last_batch"))
        )
