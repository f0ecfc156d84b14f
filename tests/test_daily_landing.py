import csv
import io
from collections import Counter
from datetime import date

import pytest

from tests.awkward_tables import INVALID_CSV_LINES, VALID_CSV_LINES, HEADER, TEXTS
from tests.support import (
    with_failing_column,
    get_file_mtimes,
    create_input_df,
    parse_utc,
)
from userlake.plans import daily_landing
from userlake.plans.landing_ingest import REJECTED_LINES, ingest_landed_files
from userlake.sources.landing import LandingArea
from userlake.sources.tables import read_table
from userlake.sources.user_csv import format_csv_record

FIRST, SECOND = date(2025, 5, 1), date(2025, 5, 2)


@pytest.fixture
def area(spark, tmp_path):
    return LandingArea(spark, str(tmp_path))


def count_users_per_day(users):
    return Counter(row.run_date for row in users.collect())


def test_rerun_overwrites_only_requested_partition(spark, words, area, tmp_path):
    locations = daily_landing.land_batches(
        create_input_df(spark, "daily_batches", [(1, FIRST, 5), (2, SECOND, 7)]),
        words,
        area,
    )
    assert locations == {
        day: f"file:{tmp_path}/users/run_date={day}" for day in (FIRST, SECOND)
    }
    mtimes_before = get_file_mtimes(locations[FIRST])

    rerun_batches = create_input_df(
        spark, "daily_batches", [(1, FIRST, 1), (2, SECOND, 3)]
    )
    assert list(
        daily_landing.land_batches(rerun_batches, words, area, days=[SECOND])
    ) == [SECOND]
    assert count_users_per_day(area.read()) == {FIRST: 5, SECOND: 3}
    assert get_file_mtimes(locations[FIRST]) == mtimes_before
    assert all(
        path.read_text().startswith(HEADER + "\n") for path in tmp_path.rglob("*.csv")
    )


@pytest.mark.parametrize(
    ("orders", "days"),
    [([(2, SECOND, 0)], None), ([(2, SECOND, 0)], [SECOND]), ([], [SECOND])],
)
def test_rerun_without_users_clears_partition(spark, words, area, orders, days):
    daily_landing.land_batches(
        create_input_df(spark, "daily_batches", [(1, FIRST, 5), (2, SECOND, 7)]),
        words,
        area,
    )
    mtimes_before = get_file_mtimes(area.location(FIRST))
    assert list(
        daily_landing.land_batches(
            create_input_df(spark, "daily_batches", orders), words, area, days
        )
    ) == [SECOND]
    assert (
        count_users_per_day(area.read()),
        get_file_mtimes(area.location(FIRST)),
    ) == ({FIRST: 5}, mtimes_before)


def test_later_upload_overwrites_partition_only_on_success(spark, area):
    users = create_input_df(
        spark,
        "daily_users",
        [
            (run_id, "Ana", "a@b.test", 30, "F", "X", FIRST)
            for run_id in (1, 1, 2, 2, 3)
        ],
    )
    runs = [
        (1, FIRST, 1, parse_utc("2025-05-01")),
        (2, SECOND, 1, parse_utc("2025-05-02")),
        (3, FIRST, 2, parse_utc("2025-05-02T09:00")),
    ]
    daily_landing.upload_runs(
        create_input_df(spark, "daily_runs", runs[:2]), users, area
    )
    with pytest.raises(Exception, match="planned failure"):
        daily_landing.upload_runs(
            create_input_df(spark, "daily_runs", runs[2:]),
            with_failing_column(users, "name"),
            area,
        )
    assert count_users_per_day(area.read()) == {FIRST: 2, SECOND: 2}
    daily_landing.upload_runs(
        create_input_df(spark, "daily_runs", runs[2:]), users, area
    )
    assert count_users_per_day(area.read()) == {FIRST: 2, SECOND: 1}


def test_backfill_writes_only_missing_partitions_and_is_idempotent(
    spark, awkward_dir, words, area
):
    runs = read_table(spark, awkward_dir, "daily_runs")
    daily_landing.upload_runs(runs, read_table(spark, awkward_dir, "daily_users"), area)
    mtimes_after_upload = get_file_mtimes(area.folder)
    assert list(daily_landing.backfill(runs, words, area)) == [
        date(2025, 3, day) for day in (2, 3, 5, 6)
    ]
    mtimes_after_backfill = get_file_mtimes(area.folder)
    assert mtimes_after_upload.items() < mtimes_after_backfill.items()
    assert daily_landing.backfill(runs, words, area) == {}
    assert get_file_mtimes(area.folder) == mtimes_after_backfill


def test_exported_files_match_reference_csv_writer(spark, tmp_path):
    rows = [
        (run_id, text, text, 30, "F", text, FIRST) for run_id, text in enumerate(TEXTS)
    ]
    users = create_input_df(spark, "daily_users", rows)
    daily_landing.export_runs(users, str(tmp_path))
    for run_id, record in users.select("run_id", format_csv_record()).collect():
        expected = io.StringIO()
        csv.writer(expected).writerow(rows[run_id][1:])
        assert record + "\r\n" == expected.getvalue()
        (path,) = tmp_path.glob(f"run_id={run_id}/*.csv")
        assert path.read_bytes() == f"{HEADER}\n{record}\n".encode()


def test_reingesting_partition_overwrites_users_and_rejected_lines(spark, lake):
    def ingest(*files):
        rows = [
            (file_id, day, parse_utc("2025-05-03"), "\n".join([HEADER, *lines]))
            for file_id, day, lines in files
        ]
        return count_users_per_day(
            ingest_landed_files(create_input_df(spark, "landing_files", rows), lake)
        )

    def read_rejected_lines():
        return sorted(
            lake.read(REJECTED_LINES).select("file_id", "line_no", "line").collect()
        )

    assert ingest(
        (1, FIRST, [VALID_CSV_LINES[0], INVALID_CSV_LINES[1]]),
        (2, SECOND, VALID_CSV_LINES),
    ) == {FIRST: 1, SECOND: 4}
    assert read_rejected_lines() == [(1, 3, INVALID_CSV_LINES[1])]
    assert ingest((3, SECOND, ["", INVALID_CSV_LINES[2]])) == {FIRST: 1}
    assert ingest((4, FIRST, VALID_CSV_LINES)) == {FIRST: 4}
    assert read_rejected_lines() == [(3, 3, INVALID_CSV_LINES[2])]


def test_long_quoted_field_is_not_truncated(spark, lake):
    line = '"' + 'a""' * 50_000 + '",a@b.test,30,F,X,2024-06-01'
    files = create_input_df(
        spark,
        "landing_files",
        [(1, FIRST, parse_utc("2025-05-01"), f"{HEADER}\n{line}")],
    )
    assert ingest_landed_files(files, lake).first().name == 'a"' * 50_000
