from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import with_failing_column, get_file_mtimes, interrupt_next_call
from userlake import session
from userlake.sources import filesystem
from userlake.sources.catalog import register_table
from userlake.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from userlake.sources.lake import Lake


def values(spark, ids, value):
    return spark.range(ids.start, ids.stop).withColumn("value", F.lit(value))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_entire_stage_even_with_empty_input(
    spark, tmp_path, table_format
):
    lake = Lake(spark, str(tmp_path), table_format)
    lake.replace("other", spark.range(2))
    for n_rows in (9, 4, 0, 1):
        assert lake.replace("silver", spark.range(n_rows)) == n_rows
        assert sorted(lake.read("silver").collect()) == [(i,) for i in range(n_rows)]
    assert lake.read("other").count() == 2


def test_failed_replace_leaves_stage_unchanged(spark, lake):
    lake.replace("silver", spark.range(9))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(Exception, match="planned failure"):
        lake.replace("silver", with_failing_column(spark.range(4), "id"))
    assert get_file_mtimes(lake.root) == mtimes_before


@pytest.mark.parametrize("stage", ["", "..", "a/b"])
def test_stage_name_validation_prevents_path_traversal(spark, lake, stage):
    with pytest.raises(ValueError):
        lake.replace(stage, spark.range(1))
    assert not get_file_mtimes(lake.root)


def test_lake_rejects_glob_pattern_in_root_path(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Lake(spark, str(tmp_path / "{lake}"))


def test_registered_table_reflects_overwrites(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake 100%"))
    lake.replace("silver", spark.range(9))
    name = register_table(spark, "following", lake.location("silver"))
    mtimes_before = get_file_mtimes(lake.root)
    assert (
        register_table(spark, "following", lake.location("silver"))
        == name
        == "following.users_silver"
    )
    assert (spark.table(name).count(), get_file_mtimes(lake.root)) == (9, mtimes_before)
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"

    lake.replace("silver", spark.range(4))
    assert (
        spark.table(register_table(spark, "following", lake.location("silver"))).count()
        == 4
    )

    lake.replace("elsewhere", spark.range(1))
    with pytest.raises(ValueError, match="is registered for"):
        register_table(spark, "following", lake.location("elsewhere"))
    with pytest.raises(ValueError, match="plain SQL name"):
        register_table(spark, "a; DROP", lake.location("silver"))


def test_register_table_updates_schema_after_overwrite(spark, lake):
    for df in (spark.range(1), values(spark, range(1), "new").drop("id")):
        lake.replace("silver", df)
        assert (
            spark.table(
                register_table(spark, "reshaped", lake.location("silver"))
            ).collect()
            == df.collect()
        )


@pytest.fixture
def table(spark, lake, set_conf):
    set_conf(BUCKET_BYTES_SETTING, "2000")
    df = values(spark, range(100), "old")
    table = KeyedTable(lake, "things", "id", df.schema)
    table.upsert(df)
    return table


def test_small_upserts_are_visible_immediately_and_defer_compaction(spark, lake, table):
    table.upsert(values(spark, range(1000), "old"))
    mtimes_before = get_file_mtimes(table.location)
    reopened = KeyedTable(lake, "things", "id", table.schema)
    reopened.merge(values(spark, range(25), "new"), lambda _, new: new)
    (new_file,) = (
        path
        for path in get_file_mtimes(table.location).keys() - mtimes_before
        if path.suffix == ".parquet"
    )
    assert spark.read.parquet(str(new_file)).count() == 25

    expected = dict.fromkeys(range(1000), "old") | dict.fromkeys(range(25), "new")
    for ids, value in (
        (range(20, 30), "newer"),
        (range(0), "none"),
        (range(950, 1020), "many"),
        (range(1), "last"),
    ):
        reopened.upsert(values(spark, ids, value))
        expected |= dict.fromkeys(ids, value)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert any("waiting" in path for path in table.read().inputFiles()) == (
            value != "many"
        )
    assert table.version() == 6


def test_bucket_count_grows_with_table_and_key_lookup_reads_one_bucket(spark, table):
    initial_file_count = len(table.read().inputFiles())
    table.upsert(values(spark, range(2000), "new"))
    assert len(table.read().inputFiles()) > 3 * initial_file_count
    matched = table.rows_for(spark.range(7, 8))
    assert (matched.collect(), len(matched.inputFiles())) == ([(7, "new")], 1)


def test_interrupted_merge_exposes_no_partial_writes(spark, table, monkeypatch):
    changes = values(spark, range(50, 150), "new")
    with pytest.raises(Exception, match="planned failure"):
        table.merge(changes, lambda _, new: with_failing_column(new, "value"))
    interrupt_next_call(monkeypatch, filesystem, "write_text")
    with pytest.raises(InterruptedError):
        table.upsert(changes)
    # Simulate a pointer file truncated by an interrupted write.
    Path(table.location.removeprefix("file:"), "_pointer_0.json").write_text(
        '{"version": 2, "si'
    )
    assert table.read().groupBy("value").count().collect() == [("old", 100)]

    table.upsert(changes)
    assert sorted(table.read().groupBy("value").count().collect()) == [
        ("new", 100),
        ("old", 50),
    ]


def test_scratch_folder_uses_cluster_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={session.CHECKPOINT_SETTING: checkpoint_dir}
        )

    assert session.scratch_folder(make_cluster_session("hdfs:///shared/")).startswith(
        "hdfs:///shared/userlake-"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.scratch_folder(make_cluster_session(None))


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert session.scratch_folder(
        SimpleNamespace(sparkContext=context, conf={})
    ).startswith(checkpoint_dirs[0])
    assert Path(checkpoint_dirs[0]).parent == tmp_path
