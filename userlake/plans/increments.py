"""Incremental loads of new raw record files, with one increment per calendar quarter of arrival."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions.salary import finite_or_null
from userlake.operators.records import (
    RECORD_ORDER,
    deduplicate_records,
    get_latest_records,
)
from userlake.plans.silver import SILVER_COLUMNS, to_silver
from userlake.reports.cities import filter_with_city
from userlake.schemas import TABLE_SCHEMAS
from userlake.session import empty_frame, materialize
from userlake.sources.keyed_table import KeyedTable
from userlake.sources.lake import Lake
from userlake.sources.load_log import LoadLog

SILVER_RECORDS = "silver_records"
CITY_STATS_BY_LOAD = "city_stats_by_load"

# Salaries are summed by magnitude, in units of 10^8, 10^16 and so on, down to the smallest such power a double can hold.
_DIGITS_PER_UNIT = 8
_MIN_EXPONENT = -304


def load_silver_increments(
    source_path: str, lake: Lake, as_of: date | None = None
) -> DataFrame:
    """Deduplicate new records at ``source_path`` and append them to the silver history; return the full table."""

    def transform_increment(df: DataFrame, quarter: str) -> DataFrame:
        return to_silver(df, as_of).select(
            "record_id", *SILVER_COLUMNS, F.lit(quarter).alias("load_quarter")
        )

    schema = transform_increment(
        empty_frame(lake.spark, TABLE_SCHEMAS["raw_users"]), ""
    ).schema
    load_log = LoadLog(lake, SILVER_RECORDS)
    for increment in load_log.pending(source_path):
        # Duplicates share an arrival time, so only this quarter's partition needs to be checked.
        existing_df = lake.read_partitions(
            SILVER_RECORDS, schema, "load_quarter", [increment.quarter]
        )
        # Semi-join in this direction so a small increment can be broadcast and the existing ids are only scanned.
        duplicate_ids = existing_df.select("record_id").join(
            increment.rows, "record_id", "left_semi"
        )
        new_records = deduplicate_records(increment.rows).join(
            duplicate_ids, "record_id", "left_anti"
        )
        lake.append(
            SILVER_RECORDS,
            transform_increment(new_records, increment.quarter),
            ["load_quarter"],
        )
        load_log.mark_done(increment)
    return lake.read(SILVER_RECORDS, schema)


def refresh_city_stats(source_path: str, lake: Lake) -> DataFrame:
    """Bring the city statistics of current users up to date; return them as they were after each load."""
    city_totals = CityTotals(lake)
    load_log = LoadLog(lake, CITY_STATS_BY_LOAD)

    def build_snapshot(quarter: str) -> DataFrame:
        return city_totals.figures().select(F.lit(quarter).alias("load_quarter"), "*")

    latest_quarter = load_log.newest_quarter()
    for increment in load_log.pending(source_path):
        city_totals.apply(increment.rows)
        # Late-arriving rows for an old quarter update the latest snapshot; earlier snapshots are not restated.
        latest_quarter = max(latest_quarter, increment.quarter)
        lake.replace_partitions(
            CITY_STATS_BY_LOAD,
            build_snapshot(latest_quarter),
            ["load_quarter"],
            covering=[latest_quarter],
        )
        load_log.mark_done(increment)
    return lake.read(CITY_STATS_BY_LOAD, build_snapshot("").schema)


class CityTotals:
    """Each user's latest city and salary, plus per-city totals updated incrementally from changed users.

    Salaries are summed as decimals, so retracting one leaves no rounding error. Totals alternate between two stages,
    and the users table's version selects the active one, so upserting the users commits both users and totals.
    """

    def __init__(self, lake: Lake):
        empty_df = get_latest_records(
            empty_frame(lake.spark, TABLE_SCHEMAS["raw_users"]), "cidade", "salario"
        )
        self.users = KeyedTable(lake, "user_cities", "id", empty_df.schema)
        self._lake = lake
        self._schema = _sum_contributions(_contributions(empty_df, 1)).schema

    def apply(self, records: DataFrame) -> None:
        """Update the users and totals from raw records, ignoring any not newer than the user's existing record."""
        version = self.users.version()
        incoming_df = get_latest_records(records, "cidade", "salario")
        existing_df = self.users.rows_for(records).select(
            "id", F.struct("*").alias("old")
        )
        is_newer = F.struct(*RECORD_ORDER) > F.struct(
            *(f"old.{name}" for name in RECORD_ORDER)
        )
        changed_users = materialize(
            incoming_df.join(existing_df, "id", "left").filter(
                F.col("old").isNull() | is_newer
            )
        )
        deltas = _contributions(changed_users, 1).union(
            _contributions(changed_users.select("old.*"), -1)
        )
        self._lake.replace(
            _totals_stage(version + 1),
            _sum_contributions(self._totals(version).union(deltas)),
        )
        self.users.upsert(changed_users)

    def figures(self) -> DataFrame:
        """Return the user count and the mean of the finite salaries for each city."""
        subtotals = self._totals(self.users.version()).withColumn(
            "units", F.col("units").cast("double")
        )
        totals = subtotals.groupBy("cidade").agg(
            F.sum("n_users").alias("total_usuarios"),
            F.sum("n_salaries").alias("n_salaries"),
            F.sort_array(F.collect_list(F.struct("exponent", "units"))).alias("sums"),
        )
        mean_salary = F.aggregate(
            "sums",
            F.lit(0.0),
            lambda acc, x: acc + F.try_divide(x.units, "n_salaries") * 10.0**x.exponent,
        )
        return totals.select(
            "cidade", "total_usuarios", mean_salary.alias("salario_medio")
        )

    def _totals(self, version: int) -> DataFrame:
        return self._lake.read(_totals_stage(version), self._schema)


def _totals_stage(version: int) -> str:
    return f"city_totals_{version % 2}"


def _contributions(users: DataFrame, sign: int) -> DataFrame:
    """Return each user's signed contribution to the totals, with the salary encoded as ``units * 10**exponent``."""
    salary = finite_or_null(F.col("salario"))
    exponent = F.greatest(
        F.floor(F.log10(F.abs(salary)) / _DIGITS_PER_UNIT) * _DIGITS_PER_UNIT,
        F.lit(_MIN_EXPONENT),
    )
    return filter_with_city(users).select(
        "cidade",
        exponent.alias("exponent"),
        F.lit(sign).alias("n_users"),
        (salary.isNotNull().cast("int") * sign).alias("n_salaries"),
        F.zeroifnull(sign * salary / 10.0**exponent)
        .cast("decimal(38, 18)")
        .alias("units"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_users", "n_salaries", "units"))
    return (
        contributions.groupBy("cidade", "exponent")
        .agg(*sums)
        .filter(F.col("n_users") > 0)
    )
