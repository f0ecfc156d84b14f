"""Daily job that lands synthetic or uploaded users in date partitions and backfills missing days."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.defaults import SEED
from userlake.functions.dates import utc_date
from userlake.generation.users import DAILY_BATCH_SIZE, generate_daily_users
from userlake.generation.word_lists import WordLists
from userlake.operators.expand import calendar_days
from userlake.sources.landing import LandingArea
from userlake.sources.user_csv import write_users


def build_daily_batches(days: DataFrame, n_users: int = DAILY_BATCH_SIZE) -> DataFrame:
    """Return one batch request for ``n_users`` users per ``run_date`` in ``days``."""
    return days.select(
        F.lit(0).cast("long").alias("batch_id"),
        "run_date",
        F.lit(n_users).alias("n_users"),
    )


def land_batches(
    batches: DataFrame,
    word_lists: WordLists,
    landing: LandingArea,
    days: Collection[date] | None = None,
    seed: int = SEED,
) -> dict[date, str]:
    """Generate and land the users requested for ``days`` (default: all); return each day's partition path.

    A day's users depend only on its own batches and the seed, so retries are idempotent. A previously
    landed partition that now gets no users is emptied.
    """
    if days is not None:
        batches = batches.filter(F.col("run_date").isin(*days))
    existing_days = set(landing.days())
    locations = landing.land(generate_daily_users(batches, word_lists, seed))
    existing_days -= set(locations)
    if existing_days and days is None:
        days = [row.run_date for row in batches.select("run_date").distinct().collect()]
    return locations | {
        day: landing.land_nothing(day)
        for day in sorted(existing_days.intersection(days or ()))
    }


def get_latest_uploads(runs: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the latest upload on each ``run_date``, ignoring runs without users."""
    return (
        runs.filter(F.col("uploaded_at").isNotNull())
        .join(users.select("run_id").distinct(), "run_id")
        .groupBy(utc_date(F.col("uploaded_at")).alias("run_date"))
        .agg(F.max_by("run_id", F.struct("uploaded_at", "run_id")).alias("run_id"))
    )


def upload_runs(
    runs: DataFrame, users: DataFrame, landing: LandingArea
) -> dict[date, str]:
    """Land each run's users in the partition for its upload date, not its scheduled date.

    An upload overwrites its partition, so only the latest upload of each day is written.
    """
    # The broadcast has one row per day. Rebalancing writes one file per small partition and splits large ones.
    dated_users = users.join(F.broadcast(get_latest_uploads(runs, users)), "run_id")
    return landing.land(dated_users.hint("rebalance", "run_date"))


def backfill(
    runs: DataFrame, word_lists: WordLists, landing: LandingArea, seed: int = SEED
) -> dict[date, str]:
    """Land a default batch for every day in the schedule's date range that has no partition yet."""
    scheduled_days = calendar_days(
        runs.select(F.col("scheduled_date").alias("run_date")), "run_date"
    )
    missing_days = scheduled_days.filter(~F.col("run_date").isin(landing.days()))
    if missing_days.isEmpty():
        return {}
    return land_batches(
        build_daily_batches(missing_days), word_lists, landing, seed=seed
    )


def export_runs(users: DataFrame, output_dir: str) -> None:
    """Write each run's users as CSV files with the six user columns under ``<output_dir>/run_id=<run>``."""
    write_users(users.hint("rebalance", "run_id"), output_dir, "run_id")
