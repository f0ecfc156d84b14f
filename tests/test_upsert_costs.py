"""Test that upserts avoid redundant scans of the target table and produce the same rows on every code path."""

import json
from pathlib import Path

import pytest

from tests.costs import measured, generate_raw_records
from tests.support import (
    with_failing_column,
    create_input_df,
    raw_user,
    parse_utc,
    write_table,
)
from userlake.plans.current_users import (
    current_users_table,
    merge_responses,
    seed_current_users,
)
from userlake.session import estimated_bytes
from userlake.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from userlake.sources.tables import read_path, read_parquet_stream
from userlake.streaming.ingest import LatestUsers

EARLIER = parse_utc("2024-07-01")
STORED = parse_utc("2024-08-01")
LATER = parse_utc("2024-09-01")


def responses(spark, *batches):
    """Build a DataFrame with one mock API response per (fetch timestamp, user IDs) pair."""
    bodies = (
        (ts, json.dumps([{"id": user_id, "nome": "New"} for user_id in ids]))
        for ts, ids in batches
    )
    return create_input_df(
        spark,
        "api_responses",
        [(i, ts, 200, body) for i, (ts, body) in enumerate(bodies)],
    )


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, value string")


def list_bucket_dirs(table):
    return {Path(path).parent.name for path in table.read().inputFiles()}


def newer_or_stored(stored, new):
    return stored.join(new, "id", "left_anti").union(new)


@pytest.mark.parametrize("bucket_bytes", [20_000, 1 << 30])
def test_large_merge_scans_target_table_once(
    spark, lake, tmp_path, set_conf, as_if_large, bucket_bytes
):
    set_conf(BUCKET_BYTES_SETTING, str(bucket_bytes))
    seed_current_users(generate_raw_records(spark, 5000), lake)
    with measured(spark, tmp_path) as metrics:
        users = merge_responses(
            responses(spark, (EARLIER, range(100)), (LATER, range(4500, 5200))), lake
        )
    actions = dict(users.groupBy("action").count().collect())
    assert actions == {"stale": 100, "kept": 4400, "updated": 500, "inserted": 200}
    assert metrics.read_rows < 1.1 * 5000


@pytest.mark.parametrize("n_stored", [40, 400], ids=["rewritten", "waiting"])
def test_merge_handles_edge_cases_consistently_across_table_sizes(
    spark, lake, n_stored
):
    def merge(*batches):
        users = merge_responses(responses(spark, *batches), lake).collect()
        assert sorted(user.id for user in users) == list(range(-1, n_stored))
        return {
            user.id: (user.nome, user.action)
            for user in users
            if user.action != "kept" or user.email is None
        }

    fetched_at_expr = "if(record_id = 4, null, timestamp'2024-08-01T00:00:00Z')"
    seed_current_users(
        generate_raw_records(spark, n_stored, fetched_at=fetched_at_expr), lake
    )
    assert merge((LATER, [-1, 0])) == {-1: ("New", "inserted"), 0: ("New", "updated")}
    unchanged = dict.fromkeys([-1, 0], ("New", "kept"))
    assert merge() == merge((LATER, [None])) == unchanged

    updated = dict.fromkeys([2, 3, 4], ("New", "updated"))
    merged = merge((EARLIER, [1, 4]), (STORED, [2, 2, None]), (None, [3]))
    assert merged == unchanged | updated | {1: ("Ana Luz", "stale")}
    table = current_users_table(lake)
    assert table.version() == 3
    assert any("/waiting/" in path for path in table.read().inputFiles()) == (
        n_stored == 400
    )
    assert table.read().filter("id = -1").select("action", "merge_no").collect() == [
        ("inserted", 2)
    ]


@pytest.mark.parametrize("keeps_others", [False, True])
@pytest.mark.parametrize("order, winner", [((), "new"), (("value",), "old")])
def test_single_pass_merge_handles_failures_null_keys_and_ordering(
    spark, lake, keeps_others, order, winner
):
    stored = create_key_value_df(spark, (None, "old"), (1, "old"))
    changes = create_key_value_df(spark, (None, "new"), (1, "new"), (2, None))
    table = KeyedTable(lake, "things", "id", stored.schema, order)
    table.merge(stored, newer_or_stored, keeps_others)
    with pytest.raises(Exception, match="planned failure"):
        table.merge(
            changes,
            lambda old, new: newer_or_stored(old, with_failing_column(new, "value")),
            keeps_others,
        )
    assert table.read().orderBy("id").collect() == [(None, "old"), (1, "old")]

    table.merge(changes, newer_or_stored, keeps_others)
    assert table.read().orderBy("id").collect() == [
        (None, "old"),
        (1, winner),
        (2, None),
    ]


def test_initial_load_derives_buckets_from_file_size_without_counting_rows(
    spark, lake, tmp_path, set_conf
):
    source = tmp_path / "records.parquet"
    job = LatestUsers(lake)
    write_table(source, "raw_users", [raw_user(i, id=i % 500) for i in range(1000)])
    set_conf(BUCKET_BYTES_SETTING, str(source.stat().st_size // 4 + 1))
    with measured(spark, tmp_path) as stream_metrics:
        job.catch_up(read_parquet_stream(spark, str(source), "raw_users"))
    with measured(spark, tmp_path) as seed_metrics:
        seed_current_users(read_path(spark, str(source), "raw_users"), lake)
    assert (
        (stream_metrics.stages, stream_metrics.read_rows)
        == (seed_metrics.stages, seed_metrics.read_rows)
        == (3, 1000)
    )
    for table in (job.table, current_users_table(lake)):
        assert (table.read().count(), len(list_bucket_dirs(table))) == (500, 4)
        assert table.rows_for(spark.range(7, 8)).select("email").collect() == [
            ("user507@mail.example",)
        ]


def test_initial_load_of_unknown_size_falls_back_to_row_count(spark, lake):
    df = create_key_value_df(spark, *((i, "old") for i in range(20)))
    table = KeyedTable(lake, "things", "id", df.schema)
    table.upsert(df, estimated_bytes(df))
    assert (table.read().count(), len(list_bucket_dirs(table))) == (20, 1)


@pytest.mark.parametrize(
    "records", [[], [raw_user(1, id=None)]], ids=["no rows", "no ids"]
)
def test_initial_load_without_users_leaves_table_empty(spark, lake, tmp_path, records):
    source = tmp_path / "arriving"
    job = LatestUsers(lake)
    for batch_id, (batch, expected) in enumerate(
        [(records, []), ([raw_user(2, nome=None)] * 2, [(2, None)])]
    ):
        write_table(source / f"{batch_id}.parquet", "raw_users", batch)
        job.catch_up(read_parquet_stream(spark, str(source), "raw_users"))
        seed_current_users(read_path(spark, str(source), "raw_users"), lake)
        for table in (job.table, current_users_table(lake)):
            assert (table.version(), table.read().select("id", "nome").collect()) == (
                batch_id,
                expected,
            )


def test_subsequent_batch_and_read_each_scan_target_table_once(
    spark, lake, tmp_path, as_if_large
):
    job = LatestUsers(lake)
    job.store(generate_raw_records(spark, 5000), 0)
    with measured(spark, tmp_path) as rewrite_metrics:
        job.store(generate_raw_records(spark, 600, nome="'New'"), 1)
    job.store(generate_raw_records(spark, 100, nome="'Newer'"), 2)
    with measured(spark, tmp_path) as read_metrics:
        name_counts = dict(job.result().groupBy("nome").count().collect())
    assert name_counts == {"Ana Luz": 4400, "New": 500, "Newer": 100}
    assert rewrite_metrics.read_rows < 1.1 * 5600
    assert read_metrics.read_rows == 5100


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("n_others", [0, 200], ids=["rewritten", "waiting"])
def test_upsert_prefers_highest_rank_then_latest_write_including_nulls(
    spark, lake, set_conf, broadcast_limit, n_others
):
    def create_ranked_df(value, ranks):
        rows = [(key, rank, value) for key, rank in ranks.items()]
        return spark.createDataFrame(rows, "id long, rank int, value string")

    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    stored = create_ranked_df(
        "old",
        {None: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: None, 6: None}
        | dict.fromkeys(range(9, 9 + n_others)),
    )
    table = KeyedTable(lake, "things", "id", stored.schema, ["rank"])
    table.upsert(stored)
    table.upsert(
        create_ranked_df(
            "new", {None: 2, 1: 0, 2: 1, 3: 2, 4: None, 5: 0, 6: None, 7: None, 8: 1}
        )
    )
    table.upsert(create_ranked_df(None, {3: 1, 8: 1}))
    rows = table.read().select("id", "value").orderBy("id").collect()
    assert rows[:9] == list(
        zip(
            [None, *range(1, 9)],
            ["old", "old", "new", "new", "old", "new", "new", "new", None],
        )
    )
    assert len(rows) == 9 + n_others
