"""Tests for the batch jobs on raw records: validation, incremental loads and the dashboard."""

import os

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_input_df,
    raw_user,
    collect_sorted_rows,
    interrupt_next_call,
    parse_utc,
    write_table,
)
from userlake.plans import increments
from userlake.plans.dashboard import publish_dashboard
from userlake.plans.quarantine import load_validated
from userlake.registry import QUERIES
from userlake.sources.keyed_table import KeyedTable
from userlake.sources.load_log import LoadLog
from userlake.sources.tables import table_path

Q4_TIMESTAMP = parse_utc("2024-11-01")

RECORDS = [
    raw_user(1, id=1, cidade="A", salario=10.0),
    raw_user(2, id=2, cidade="A", salario=30.0),
    raw_user(2, id=2, cidade="A", salario=30.0),
    raw_user(
        3,
        id=1,
        cidade="B",
        salario=50.0,
        fetched_at=Q4_TIMESTAMP,
        arrived_at=Q4_TIMESTAMP,
    ),
    raw_user(
        4,
        id=2,
        cidade="late and older",
        fetched_at=parse_utc("2024-07-01"),
        arrived_at=Q4_TIMESTAMP,
    ),
]
EXPECTED_CITY_STATS = [
    ("2024-Q3", "A", 2, 20.0),
    ("2024-Q4", "A", 1, 30.0),
    ("2024-Q4", "B", 1, 50.0),
]


def test_quarantined_records_stay_unchanged(spark, lake):
    invalid = raw_user(2, nome="ANA  luz", email="Two@@Signs", data_cadastro="ontem")
    silver, quarantine = load_validated(
        create_input_df(spark, "raw_users", [raw_user(1, nome="ANA"), invalid] * 2),
        lake,
    )
    assert silver.select("record_id", "nome", "estado").collect() == [(1, "Ana", "SP")]
    assert_same_rows(
        quarantine.drop("failed_checks"), create_input_df(spark, "raw_users", [invalid])
    )
    assert quarantine.first().failed_checks == "email,data_cadastro"


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes records to a new file in the source directory and returns that directory."""
    source = tmp_path / "arrived 100%"

    def write_batch(records=()):
        if records:
            write_table(
                source / f"{len(list(source.glob('*')))}[a].parquet",
                "raw_users",
                records,
            )
        return str(source)

    return write_batch


def test_incremental_load_handles_interruptions_and_late_arriving_records(
    lake, deliver, monkeypatch
):
    def load(records=()):
        return sorted(
            row.record_id
            for row in increments.load_silver_increments(
                deliver(records), lake
            ).collect()
        )

    deliver(RECORDS[:4])
    for after in (False, True):
        interrupt_next_call(monkeypatch, LoadLog, "mark_done", after)
        with pytest.raises(InterruptedError):
            load()
    q3_mtimes = get_file_mtimes(
        f"{lake.location(increments.SILVER_RECORDS)}/load_quarter=2024-Q3"
    )
    assert load() == [1, 2, 3]
    assert load(RECORDS) == [1, 2, 3, 4]

    final_mtimes = get_file_mtimes(lake.root)
    assert q3_mtimes and q3_mtimes.items() <= final_mtimes.items()
    assert load() == [1, 2, 3, 4]
    assert get_file_mtimes(lake.root) == final_mtimes


def test_city_stats_refresh_is_incremental_and_idempotent(lake, deliver, monkeypatch):
    def refresh(records=()):
        return collect_sorted_rows(
            increments.refresh_city_stats(deliver(records), lake)
        )

    assert refresh(RECORDS[:3]) == EXPECTED_CITY_STATS[:1]
    deliver(RECORDS[3:])
    for after in (False, True):
        interrupt_next_call(monkeypatch, KeyedTable, "upsert", after)
        with pytest.raises(InterruptedError):
            refresh()
    assert refresh() == EXPECTED_CITY_STATS
    assert refresh([*RECORDS, raw_user(5, cidade="C", salario=1.0)]) == [
        *EXPECTED_CITY_STATS,
        ("2024-Q4", "C", 1, 1.0),
    ]


@pytest.mark.parametrize(
    "users_after",
    [
        lambda source, lake: increments.load_silver_increments(source, lake).count(),
        lambda source, lake: increments.refresh_city_stats(source, lake)
        .first()
        .total_usuarios,
    ],
    ids=["silver", "city statistics"],
)
def test_loads_equal_sized_batches_and_skips_processed_files(
    lake, deliver, users_after
):
    assert users_after(deliver([raw_user(i) for i in range(100)]), lake) == 100
    for path, mtime_ns in get_file_mtimes(deliver()).items():
        # Deliberately corrupt the file, preserving its size and mtime, so that rereading it would fail.
        path.write_bytes(bytes(path.stat().st_size))
        os.utime(path, ns=(mtime_ns, mtime_ns))
    assert users_after(deliver([raw_user(i) for i in range(100, 200)]), lake) == 200

    final_mtimes = get_file_mtimes(lake.root)
    assert users_after(deliver(), lake) == 200
    assert get_file_mtimes(lake.root) == final_mtimes


def test_city_totals_reflect_user_updates_without_floating_point_drift(spark, lake):
    totals = increments.CityTotals(lake)
    salaries = [1.7e308, 1.7e308, 99_999_999.9, 5e-324, None, *[0.1] * 95]
    totals.apply(
        create_input_df(
            spark,
            "raw_users",
            [raw_user(i, cidade="A", salario=x) for i, x in enumerate(salaries)],
        )
    )
    bucket_mtimes = get_file_mtimes(f"{totals.users.location}/side=0")
    totals.apply(
        create_input_df(
            spark,
            "raw_users",
            [raw_user(100 + i, id=i, cidade="B", salario=None) for i in range(4)],
        )
    )
    assert collect_sorted_rows(totals.figures()) == [("A", 96, 0.1), ("B", 4, None)]
    assert not any("/keyed/" in path for path in totals.figures().inputFiles())
    assert {
        path for path in get_file_mtimes(totals.users.location) if "side=" in str(path)
    } == set(bucket_mtimes)


def test_dashboard_writes_each_section_as_a_table(spark, awkward_dir, lake):
    publish_dashboard(table_path(awkward_dir, "raw_users"), lake)
    sections = {
        "detail": "users_detail",
        "kpi": "salary_kpis",
        "histogram": "salary_histogram",
        "top_cities": "top_cities",
        "monthly": "monthly_signups",
        "city_stats": "city_stats",
    }
    for section, query in sections.items():
        assert_same_rows(
            lake.read(f"dashboard_{section}"), QUERIES[query](spark, awkward_dir)
        )

    published_mtimes = get_file_mtimes(lake.root)
    with pytest.raises(PySparkException, match="not an ISO 8601 date"):
        publish_dashboard(table_path(awkward_dir, "raw_users"), lake, strict_dates=True)
    assert get_file_mtimes(lake.root) == published_mtimes


def test_dashboard_warns_and_writes_nothing_for_empty_or_missing_input(
    empty_dir, lake, caplog
):
    for source in (table_path(empty_dir, "raw_users"), f"{empty_dir}/absent"):
        assert publish_dashboard(source, lake) is None
    assert caplog.text.count("there is no dashboard") == 2
    assert not get_file_mtimes(lake.root)
