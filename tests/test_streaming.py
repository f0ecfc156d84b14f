from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    raw_user,
    collect_sorted_rows,
    interrupt_next_call,
    parse_utc,
    write_table,
)
from userlake.defaults import AS_OF
from userlake.duckdb_sql import load_sql
from userlake.sources.tables import read_parquet_stream, table_path
from userlake.streaming.figures import (
    CityStats,
    FailureBursts,
    MonthlySignups,
    PeriodKpis,
)
from userlake.streaming.ingest import LandingIngest, LatestUsers, RecordDedup, SilverEtl

JOBS = {
    "stream_silver_etl": lambda lake: SilverEtl(lake, AS_OF),
    "stream_latest_users": lambda lake: LatestUsers(lake, AS_OF),
    "stream_record_dedup": RecordDedup,
    "stream_landing_ingest": LandingIngest,
    "stream_city_stats": CityStats,
    "stream_five_minute_kpis": PeriodKpis,
    "stream_monthly_signups": MonthlySignups,
    "stream_api_failure_bursts": FailureBursts,
}

SIDE_TABLES = {
    "stream_silver_etl": {
        SilverEtl.quarantine: ("response_objects", "objects IS NULL")
    },
    "stream_landing_ingest": {
        LandingIngest.name: ("landed_lines", "is_good"),
        LandingIngest.quarantine: ("landed_lines", "NOT is_good"),
    },
}


def catch_up(job, source):
    return job.catch_up(
        read_parquet_stream(
            job.lake.spark, str(source), job.input_table, files_per_batch=1
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_reference_sql_after_restarts_and_batch_replay(
    awkward_dir, lake, tmp_path, monkeypatch, name
):
    job = JOBS[name](lake)
    source = tmp_path / "arriving"
    rows = pq.read_table(table_path(awkward_dir, job.input_table)).to_pylist()
    write_table(source / "0.parquet", job.input_table, rows[0::3])
    catch_up(job, source)

    write_table(source / "1.parquet", job.input_table, rows[1::3])
    write_table(source / "2.parquet", job.input_table, rows[2::3])
    interrupt_next_call(monkeypatch, job, "store", after=True)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        catch_up(job, source)

    conn = connect_duckdb(awkward_dir)
    assert_same_rows(catch_up(JOBS[name](lake), source), conn.sql(load_sql(name)))
    for stage, (sql_name, condition) in SIDE_TABLES.get(name, {}).items():
        assert lake.read(stage).count() == len(
            conn.sql(load_sql(sql_name)).filter(condition)
        )

    final_mtimes = get_file_mtimes(lake.root)
    catch_up(JOBS[name](lake), source)
    assert get_file_mtimes(lake.root) == final_mtimes


def test_small_batches_are_visible_immediately_and_defer_compaction(lake, tmp_path):
    def ingest_batch(file_name, records):
        write_table(tmp_path / "arriving" / file_name, "raw_users", records)
        users = catch_up(job, tmp_path / "arriving")
        return sorted(users.select("id", "record_id").collect()), any(
            "/waiting/" in f for f in users.inputFiles()
        )

    job = LatestUsers(lake)
    unchanged = [(i, i) for i in range(3, 40)]
    assert ingest_batch("0.parquet", [raw_user(i) for i in range(1, 40)]) == (
        [(1, 1), (2, 2), *unchanged],
        False,
    )
    changes = [raw_user(100, id=1), raw_user(-5, id=2), raw_user(101, id=0)]
    assert ingest_batch("1.parquet", changes) == (
        [(0, 101), (1, 100), (2, 2), *unchanged],
        True,
    )
    assert ingest_batch("2.parquet", [raw_user(102, id=0)]) == (
        [(0, 102), (1, 100), (2, 2), *unchanged],
        False,
    )


def test_late_failure_merges_two_bursts_in_running_stream(lake, tmp_path):
    def ingest_failures(file_name, *times):
        failures = [(0, parse_utc(f"2024-12-01T{time}"), 500, None) for time in times]
        write_table(tmp_path / file_name, "api_responses", failures)
        Path(source, file_name).hardlink_to(tmp_path / file_name)
        query.processAllAvailable()
        return [row[-1] for row in collect_sorted_rows(job.result())]

    job = FailureBursts(lake)
    source = tmp_path / "arriving"
    source.mkdir()
    query = job.start(
        read_parquet_stream(lake.spark, str(source), job.input_table),
        interval="1 second",
    )
    try:
        assert ingest_failures(
            "early.parquet", "10:00:00", "10:10:00", "10:15:00.000001"
        ) == [1, 1, 1]
        assert ingest_failures("late.parquet", "10:05:00") == [3, 1]
    finally:
        query.stop()
