"""Test physical plan properties that matter at scale but are not visible in results on small inputs."""

import re

import pytest

from tests.support import get_physical_plan
from userlake.plans.etl import silver_records
from userlake.registry import QUERIES
from userlake.sources.api_json import rejected_responses, unpack_responses
from userlake.sources.tables import read_table
from userlake.sources.user_csv import select_valid_records, parse_lines


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("silver_users_transform", 0),
        ("users_detail", 0),
        ("api_request_validation", 0),
        ("city_stats", 1),
        ("top_cities", 1),
        ("monthly_signups", 1),
        ("tenure_band_mix", 1),
        ("silver_snapshot_diff", 1),
    ],
)
def test_single_scan_and_no_extra_shuffles(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)


def test_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("approx_city_salary_percentiles")
    assert "ReadSchema: struct<cidade:string,salario:double>" in plan
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(cidade\).*GreaterThan\(salario", plan
    )


def test_top_cities_per_state_applies_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_cities_per_state"))


@pytest.mark.parametrize(
    "name", ["salary_histogram", "email_domain_stats", "city_typo_match", "city_counts"]
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_text_is_parsed_once(spark, data_dir, plan_of):
    responses = read_table(spark, data_dir, "api_responses")
    files = read_table(spark, data_dir, "landing_files")
    assert (
        get_physical_plan(silver_records(unpack_responses(responses))).count(
            "parseJson"
        )
        == 1
    )
    assert (
        get_physical_plan(rejected_responses(unpack_responses(responses))).count(
            "parseJson"
        )
        == 1
    )
    assert (
        get_physical_plan(select_valid_records(parse_lines(files))).count("from_csv")
        == 1
    )
    assert plan_of("monthly_signups").count("as timestamp)) ") == 1


def test_synthetic_users_are_not_shuffled_and_reuse_one_broadcast(spark, data_dir):
    users = QUERIES["invented_daily_users"](spark, data_dir)
    users.collect()
    plan = get_physical_plan(users).partition("== Initial Plan ==")[0]
    assert "Exchange" not in plan.partition("Generate")[0]
    assert len(re.findall("- BroadcastExchange", plan)) == 1
