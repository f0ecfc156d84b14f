import json
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from userlake.cli import main
from userlake.plans.etl import RejectedResponsesError
from userlake.registry import QUERIES
from userlake.sources.filesystem import list_partition_values
from userlake.sources.landing import LandingArea
from userlake.streaming.ingest import LandingIngest

RECORDS_OPTION = "--records {data}/raw_users.parquet"
RESPONSES_OPTION = "--responses {data}/api_responses.parquet"

OUTPUT_STAGE_BY_COMMAND = {
    "ingest-csv --files {data}/landing_files.parquet": "landed_users",
    "answer-requests --requests {data}/api_requests.parquet --lists {data}": "responses",
    f"ingest-json {RESPONSES_OPTION}": "raw",
    f"etl {RESPONSES_OPTION} --stage gold --infer-schema": "gold",
    f"api-to-catalog {RESPONSES_OPTION} --database from_the_command_line": "silver_summary",
    f"publish-silver {RECORDS_OPTION} --database from_collected_records": "silver",
    f"dashboard {RECORDS_OPTION}": "dashboard_kpi",
    f"dashboard {RESPONSES_OPTION}": "dashboard_top_cities",
    f"validate {RECORDS_OPTION}": "rejected_records",
    f"load-increments {RECORDS_OPTION}": "silver_records",
    f"refresh-city-stats {RECORDS_OPTION}": "city_stats_by_load",
    f"upsert {RECORDS_OPTION} {RESPONSES_OPTION}": "records_without_id",
    f"history {RECORDS_OPTION}": "user_history",
    f"resolve-identities {RECORDS_OPTION}": "persons",
    f"impute-salaries {RECORDS_OPTION} --cutoff 2024-12-01": "predicted_salaries",
    f"forecast {RECORDS_OPTION} --cutoff 2024-03-09": "signup_forecast",
    f"synthesize {RECORDS_OPTION}": "synthetic_users",
    "stream monthly-signups --source {data}/raw_users.parquet": "live_monthly_signups",
    "query top_cities --data {data}": "top_cities",
}


@pytest.fixture
def run(awkward_dir, lake):
    return lambda command: main(
        [*command.format(data=awkward_dir).split(), "--destination", lake.root]
    )


@pytest.mark.parametrize(
    "command", OUTPUT_STAGE_BY_COMMAND, ids=lambda command: command.split()[0]
)
def test_command_writes_output_stage(run, lake, command):
    run(command)
    assert not lake.read(OUTPUT_STAGE_BY_COMMAND[command]).isEmpty()


def test_daily_partitions_are_landed_reported_and_ingested(spark, run, lake, capsys):
    area = LandingArea(spark, lake.root)
    run("land --lists {data} --days 2025-06-01 2025-06-02")
    assert capsys.readouterr().out.split() == [
        area.location(day) for day in area.days()
    ]
    run(
        "land --lists {data} --batches {data}/daily_batches.parquet --days 2025-05-02 --seed 1"
    )
    run(f"ingest-csv --csv --files {lake.root}")
    users_per_day = Counter(row.run_date for row in lake.read("landed_users").collect())
    assert users_per_day == {
        date(2025, 5, 2): 10,
        date(2025, 6, 1): 100,
        date(2025, 6, 2): 100,
    }

    run("upload --runs {data}/daily_runs.parquet --users {data}/daily_users.parquet")
    run("backfill --runs {data}/daily_runs.parquet --lists {data}")
    assert len(area.days()) == 3 + 7


def test_json_files_are_loaded_and_registered_in_catalog(spark, run, lake, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps([{"id": 1, "data_cadastro": "2024-12-30"}], indent=2)
    )
    run(
        f"etl --json arrays --responses {tmp_path}/*.json --as-of 2025-01-01 --format orc --strict"
    )
    main(
        [
            "register",
            "--database",
            "saved_files",
            "--location",
            lake.location("silver"),
            "--format",
            "orc",
        ]
    )
    assert spark.sql(
        "SELECT id, idade_empresa_dias FROM saved_files.users_silver"
    ).collect() == [(1, 2)]

    (tmp_path / "error.json").write_text('{"detail": "made up for the test"}')
    with pytest.raises(RejectedResponsesError):
        run(f"etl --json arrays --responses {tmp_path}/*.json --strict")


@pytest.mark.parametrize("command", ["etl", "etl --infer-schema", "dashboard"])
def test_strict_dates_fails_on_unparseable_signup_timestamp(run, tmp_path, command):
    (tmp_path / "users.jsonl").write_text('{"id": 1, "data_cadastro": "ontem"}')
    with pytest.raises(PySparkException, match="ontem"):
        run(f"{command} --json lines --responses {tmp_path}/users.jsonl --strict-dates")


def test_json_lines_are_parsed_independently(run, lake, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "users.jsonl").write_text('{"id": 1}\n\n{"id": 2\n{"id": 3}\n')
    run(f"ingest-json --json lines --responses {tmp_path}/users.jsonl")
    assert sorted(lake.read("raw").select("id").collect()) == [(1,), (3,)]
    assert lake.read("rejected_responses").count() == 1


def test_runs_are_exported_as_csv(spark, run, lake):
    run("export-csv --users {data}/daily_users.parquet")
    assert list_partition_values(spark, lake.root, "run_id") == [
        "1",
        "2",
        "3",
        "4",
        "6",
        "7",
        "99",
    ]


def test_landed_csv_files_are_streamed_exactly_once(run, lake):
    for day, n_users in (("2025-06-01", 3), ("2025-06-02", 5)):
        run(f"land --lists {{data}} --days {day} --n-users {n_users}")
        run(f"stream landing-ingest --csv --source {lake.root}")
    totals = LandingIngest(lake).result().select("run_date", "n_good", "n_bad")
    assert sorted(totals.collect()) == [
        (date(2025, 6, 1), 3, 0),
        (date(2025, 6, 2), 5, 0),
    ]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES.values())
