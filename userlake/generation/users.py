"""Synthetic user generators for daily batches and API requests. Each column is sampled independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.defaults import SEED
from userlake.functions.dates import SECONDS_PER_DAY, format_epoch_seconds
from userlake.functions.draws import DeterministicRandom
from userlake.generation.word_lists import WordLists
from userlake.operators.expand import repeat_rows

# Daily batch settings: default size, age range, genders and sign-up lookback window.
DAILY_BATCH_SIZE = 100
MIN_AGE = 18
MAX_AGE = 80
GENDERS = ("M", "F")
SIGNUP_SPAN_DAYS = 365

# Salary range for API users, in cents. It spans all four salary bands.
MIN_SALARY_CENTS = 1_000_00
MAX_SALARY_CENTS = 15_000_00


def generate_daily_users(
    batches: DataFrame, word_lists: WordLists, seed: int = SEED
) -> DataFrame:
    """Generate users for ``batches`` (``batch_id``, ``run_date``, ``n_users``), tagged with their ``run_date``.

    A null ``n_users`` defaults to ``DAILY_BATCH_SIZE``; a value below 1 produces no rows.
    """
    batch_sizes = batches.select(
        "run_date",
        "batch_id",
        F.coalesce("n_users", F.lit(DAILY_BATCH_SIZE)).alias("n_users"),
    )
    expanded = repeat_rows(batch_sizes, "n_users", "user_no", ["run_date", "batch_id"])
    rng = DeterministicRandom(seed, "run_date", "batch_id", "user_no")
    users = _with_name_and_email(expanded, word_lists, rng)
    return word_lists.draw(users, rng, location="city_name").select(
        "run_date",
        "name",
        "email",
        rng.between("age", MIN_AGE, MAX_AGE).alias("age"),
        rng.choice("gender", GENDERS).alias("gender"),
        "location",
        F.date_sub("run_date", rng.between("signup", 0, SIGNUP_SPAN_DAYS)).alias(
            "registration_date"
        ),
    )


def generate_api_users(
    requests: DataFrame, word_lists: WordLists, seed: int = SEED
) -> DataFrame:
    """Generate ``n_granted`` users per validated request; ``id`` starts at 1 within each request."""
    request_sizes = requests.select("request_id", "requested_at", "n_granted")
    expanded = repeat_rows(
        request_sizes, "n_granted", "id", ["request_id"], split=False
    )
    rng = DeterministicRandom(seed, "request_id", "id")
    users = _with_name_and_email(expanded, word_lists, rng)
    signup_epoch_seconds = F.unix_seconds("requested_at") - rng.index(
        "signup", SIGNUP_SPAN_DAYS * SECONDS_PER_DAY
    )
    return word_lists.draw(users, rng, cidade="city_label").select(
        "request_id",
        "requested_at",
        "id",
        F.col("name").alias("nome"),
        "email",
        "cidade",
        (rng.between("salary", MIN_SALARY_CENTS, MAX_SALARY_CENTS) / 100).alias(
            "salario"
        ),
        format_epoch_seconds(signup_epoch_seconds).alias("data_cadastro"),
    )


def _with_name_and_email(
    df: DataFrame, word_lists: WordLists, rng: DeterministicRandom
) -> DataFrame:
    kind_by_column = {
        "given": "given_name",
        "family": "family_name",
        "handle_start": "given_name_ascii",
        "handle_end": "family_name_ascii",
        "domain": "mail_domain",
    }
    numeric_suffix = rng.index("handle_digits", 100).cast("string")
    return (
        word_lists.draw(df, rng, **kind_by_column)
        .withColumn("name", F.concat_ws(" ", "given", "family"))
        .withColumn(
            "email",
            F.concat(
                "handle_start", "handle_end", numeric_suffix, F.lit("@"), "domain"
            ),
        )
        .drop(*kind_by_column)
    )
