"""Streaming aggregations for live dashboard metrics. State has one row per city or time window, never per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.salary import mean_salary, salary_aggregates
from userlake.reports.cities import rank_top_cities, filter_with_city
from userlake.reports.signups import monthly_signups
from userlake.sources.api_json import fetch_failure_reason
from userlake.sources.keyed_table import KeyedTable
from userlake.sources.lake import Lake
from userlake.streaming.job import StreamingJob

# The dashboard's refresh interval. A record that takes longer to arrive is counted as late.
REFRESH_SECONDS = 300

# Maximum gap between consecutive failures in the same outage.
BURST_GAP_SECONDS = 300


class CityStats(StreamingJob):
    """Maintains row count, user count and mean salary per city, plus the top ten cities.

    Each micro-batch emits only the cities that changed.
    """

    name = "live_city_stats"
    input_table = "raw_users"
    output_mode = "update"
    leaders = "live_top_cities"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = KeyedTable(
            lake, self.name, "cidade", self.transform(self._no_input()).schema
        )

    def transform(self, input_df: DataFrame) -> DataFrame:
        aggregates = (
            F.count("*").alias("n_rows"),
            F.count("id").alias("total_usuarios"),
            mean_salary(),
        )
        return filter_with_city(input_df).groupBy("cidade").agg(*aggregates)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
        self.lake.replace(self.leaders, rank_top_cities(self.table.read()))

    def result(self) -> DataFrame:
        """Return statistics for all cities, with the ten largest ranked in ``top_place``."""
        cities = self.table.read()
        top_ten = self.lake.read(self.leaders, rank_top_cities(cities).schema)
        return cities.join(
            F.broadcast(top_ten.select("cidade", F.col("place").alias("top_place"))),
            "cidade",
            "left",
        )


class PeriodKpis(StreamingJob):
    """Maintains KPIs per five-minute tumbling window on ``fetched_at``. Late records update their original window."""

    name = "live_period_kpis"
    input_table = "raw_users"
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = KeyedTable(
            lake, self.name, "period_start", self.transform(self._no_input()).schema
        )

    def transform(self, input_df: DataFrame) -> DataFrame:
        is_late = (
            F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
            > REFRESH_SECONDS * 1_000_000
        )
        kpis = input_df.groupBy(
            F.window("fetched_at", f"{REFRESH_SECONDS} seconds")
        ).agg(
            F.count("*").alias("total_usuarios"),
            *salary_aggregates(),
            F.count_if(is_late).alias("n_late"),
        )
        return kpis.select(
            F.col("window.start").alias("period_start"), *kpis.columns[1:]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class MonthlySignups(StreamingJob):
    """Maintains monthly sign-up counts. Months are never finalized, as sign-up dates arrive years out of order."""

    name = "live_monthly_signups"
    input_table = "raw_users"
    output_mode = "complete"

    def transform(self, input_df: DataFrame) -> DataFrame:
        return monthly_signups(input_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.replace(self.name, batch_df.hint("rebalance"))

    def result(self) -> DataFrame:
        return self.lake.read(self.name, self.transform(self._no_input()).schema)


class FailureBursts(StreamingJob):
    """Tracks API outages by sessionizing closely spaced failures of the same kind into bursts.

    A session window would sort all failures of a kind in one task. Instead, failures are pre-aggregated
    into tumbling windows of ``BURST_GAP_SECONDS``. All failures of a kind within a window belong to the
    same burst, so only the windows need to be merged.
    """

    name = "live_failure_bursts"
    input_table = "api_responses"
    output_mode = "complete"

    def transform(self, input_df: DataFrame) -> DataFrame:
        return (
            input_df.select(
                fetch_failure_reason(F.col("status_code")).alias("failure_kind"),
                "fetched_at",
            )
            .filter(F.col("failure_kind").isNotNull())
            .groupBy(
                "failure_kind", F.window("fetched_at", f"{BURST_GAP_SECONDS} seconds")
            )
            .agg(
                F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
                F.count("*").alias("n"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.replace(self.name, self._join_slots(batch_df))

    def result(self) -> DataFrame:
        return self.lake.read(
            self.name, self._join_slots(self.transform(self._no_input())).schema
        )

    @staticmethod
    def _join_slots(windowed_counts: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("failure_kind").orderBy("first_at")
        gap_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(window_spec)
        )
        return (
            windowed_counts.withColumn(
                "is_new", gap_micros > BURST_GAP_SECONDS * 1_000_000
            )
            .withColumn("burst_no", F.count_if("is_new").over(window_spec))
            .groupBy("failure_kind", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n").alias("n_failures"),
            )
            .drop("burst_no")
        )
