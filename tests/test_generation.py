import json
import math
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import CITIES, VOCABULARY
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_input_df,
    get_physical_plan,
    parse_utc,
)
from userlake.generation.requests import validate_requests
from userlake.generation.users import generate_api_users, generate_daily_users
from userlake.generation.word_lists import WordLists
from userlake.plans.api_delivery import generate_responses, parse_response_users
from userlake.registry import QUERIES
from userlake.sources.tables import read_table


def assert_uniform(samples, options):
    """Assert that only ``options`` occur, each within about six standard deviations of its expected count."""
    counts = Counter(samples)
    weights = Counter(options)
    assert counts.keys() <= weights.keys()
    for option, weight in weights.items():
        prob = weight / weights.total()
        assert (
            abs(counts[option] - len(samples) * prob)
            <= 6 * math.sqrt(len(samples) * prob * (1 - prob)) + 5
        )


def assert_names_and_emails(names, emails, conn):
    words_by_kind = conn.sql("FROM vocabulary").df().groupby("kind").word.agg(list)
    assert_uniform(names.str.split(" ").str[0], words_by_kind["given_name"])
    assert_uniform(names.str.split(" ", n=1).str[1], words_by_kind["family_name"])
    assert_uniform(emails.str.split("@").str[1], words_by_kind["mail_domain"])
    assert emails.str.fullmatch("[a-z0-9]+@[^@]+").all()


def test_landed_daily_users_match_batch_sizes_and_are_uniformly_distributed(
    spark, any_dir
):
    users = QUERIES["daily_users_landing"](spark, any_dir).toPandas()
    conn = connect_duckdb(any_dir)
    expected_counts = conn.sql(
        "SELECT run_date, sum(greatest(coalesce(n_users, 100), 0)) FROM daily_batches GROUP BY 1"
    )
    assert Counter(users.run_date) == Counter(dict(expected_counts.fetchall()))
    assert_names_and_emails(users.name, users.email, conn)
    assert_uniform(users.location, conn.sql("FROM cities").df().city_name)
    assert_uniform(
        list(zip(users.age, users.gender)),
        [(age, gender) for age in range(18, 81) for gender in "MF"],
    )
    assert_uniform(users.gender, "MF")
    assert_uniform(
        [delta.days for delta in users.run_date - users.registration_date], range(366)
    )


def test_generated_ranges_are_inclusive(spark, words):
    users = generate_daily_users(
        create_input_df(spark, "daily_batches", [(1, date(2025, 5, 1), 20_000)]), words
    )
    bounds = users.agg(
        F.min("age"),
        F.max("age"),
        F.min("registration_date"),
        F.max("registration_date"),
    ).first()
    assert bounds == (18, 80, date(2024, 5, 1), date(2025, 5, 1))


def test_daily_users_depend_only_on_seed_and_run_date(spark, awkward_dir, words):
    batches = read_table(spark, awkward_dir, "daily_batches")
    users = generate_daily_users(batches, words)
    reordered_lists = create_input_df(
        spark, "vocabulary", VOCABULARY[::-1]
    ).repartition(3), create_input_df(spark, "cities", CITIES[::-1])
    assert_same_rows(
        generate_daily_users(batches.repartition(5), WordLists(*reordered_lists)), users
    )
    date_filter = F.col("run_date") == date(2025, 5, 3)
    assert_same_rows(
        generate_daily_users(batches.where(date_filter), words),
        users.where(date_filter),
    )
    assert generate_daily_users(batches, words, seed=7).intersect(users).isEmpty()


def test_word_lists_too_large_to_broadcast_generate_same_users(
    spark, awkward_dir, words, as_if_large
):
    batches = read_table(spark, awkward_dir, "daily_batches")
    non_broadcast_words = WordLists(
        create_input_df(spark, "vocabulary", VOCABULARY),
        create_input_df(spark, "cities", CITIES),
        broadcast_bytes=0,
    )
    assert "Broadcast" not in get_physical_plan(
        generate_daily_users(batches, non_broadcast_words)
    )
    assert_same_rows(
        generate_daily_users(batches, non_broadcast_words),
        generate_daily_users(batches, words),
    )


def test_empty_word_list_raises_error_with_list_name(spark, awkward_dir):
    words_without_cities = WordLists(
        create_input_df(spark, "vocabulary", VOCABULARY),
        create_input_df(spark, "cities", []),
    )
    with pytest.raises(ValueError, match="city_name"):
        generate_daily_users(
            read_table(spark, awkward_dir, "daily_batches"), words_without_cities
        )


@pytest.mark.parametrize(
    "column", ["name", "email", "age", "gender", "location", "registration_date"]
)
def test_frequencies_match_generated_users(spark, awkward_dir, words, column):
    users = generate_daily_users(
        read_table(spark, awkward_dir, "daily_batches"), words
    ).collect()
    assert dict(
        QUERIES[f"{column}_frequencies"](spark, awkward_dir).collect()
    ) == Counter(row[column] for row in users)


def test_api_users_match_requests_and_are_uniformly_distributed(spark, any_dir):
    users = QUERIES["api_users_generation"](spark, any_dir).toPandas()
    conn = connect_duckdb(any_dir)
    requests = conn.sql("FROM api_requests").df().set_index("request_id")
    n_requested = requests.n_users.fillna(10).astype(int)
    expected_ids = {
        request_id: list(range(1, n + 1))
        for request_id, n in n_requested[n_requested.between(1, 1000)].items()
    }
    assert users.groupby("request_id").id.agg(sorted).to_dict() == expected_ids

    assert_names_and_emails(users.nome, users.email, conn)
    assert_uniform(
        users.cidade,
        conn.sql("SELECT city_name || '/' || state_code AS label FROM cities")
        .df()
        .label,
    )
    assert users.salario.between(1000, 15000).all() and users.salario.equals(
        users.salario.round(2)
    )
    assert_uniform((users.salario // 1000).clip(upper=14), range(1, 15))
    signed_up_at = pd.to_datetime(
        users.data_cadastro, format="%Y-%m-%dT%H:%M:%S", utc=True
    )
    assert (
        (users.request_id.map(requests.requested_at) - signed_up_at)
        .between(timedelta(0), timedelta(days=366))
        .all()
    )


def test_responses_contain_generated_users_or_validation_error(spark, words, lake):
    requests = create_input_df(
        spark,
        "api_requests",
        [(i, parse_utc("2025-01-15"), n) for i, n in enumerate([3, 0, 1001, None])],
    )
    responses = generate_responses(requests, words, lake)
    parsed_responses = [
        (row.status_code, json.loads(row.body))
        for row in responses.orderBy("response_id").collect()
    ]
    assert [user["id"] for user in parsed_responses[0][1]] == [1, 2, 3]
    assert parsed_responses[1] == (
        400,
        {"detail": "O número de registros deve ser maior que 0"},
    )
    assert parsed_responses[2] == (
        400,
        {"detail": "O número máximo de registros é 1000"},
    )

    generated_users = generate_api_users(
        validate_requests(requests.repartition(3)), words
    ).drop("requested_at")
    assert_same_rows(parse_response_users(responses), generated_users)


def test_all_generated_users_load_into_silver_without_nulls(spark, awkward_dir):
    silver = (
        QUERIES["requests_to_silver"](spark, awkward_dir)
        .dropna()
        .withColumnRenamed("response_id", "request_id")
    )
    passthrough_cols = ["request_id", "id", "email", "cidade", "salario"]
    assert_same_rows(
        silver.select(passthrough_cols),
        QUERIES["invented_api_users"](spark, awkward_dir).select(passthrough_cols),
    )
