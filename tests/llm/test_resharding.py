from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import get_file_mtimes, collect_sorted_rows
from userlake.llm.flow import plan_min_cost_transfers
from userlake.llm.resharding import ShardedCorpus, reshard, row_size

SIZES = st.lists(st.integers(0, 60), min_size=1, max_size=9)


def write_corpus(spark, path, docs):
    docs.write.parquet(str(path))
    return ShardedCorpus.from_parquet(spark, str(path))


def assert_corpus_complete(spark, corpus, docs):
    """Assert that every row appears exactly once and each shard has contiguous slots and its recorded size."""
    corpus_df = corpus.read(spark)
    assert collect_sorted_rows(corpus_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    for stats in (
        corpus_df.groupBy("shard")
        .agg(F.sort_array(F.collect_list("slot")), F.sum(row_size()))
        .collect()
    ):
        assert (
            stats[1] == list(range(len(stats[1])))
            and stats[2] == corpus.shard_sizes()[stats.shard]
        )


@settings(max_examples=200, deadline=None, database=None)
@given(SIZES, SIZES, st.integers(1, 3))
def test_transfers_minimise_total_and_cross_zone_bytes(sizes, capacities, n_zones):
    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    zones = {shard: str(shard % n_zones) for shard in range(9)}
    transfers = plan_min_cost_transfers(dict(enumerate(sizes)), capacities, zones)

    excess = Counter(dict(enumerate(sizes)))
    excess.subtract(dict(enumerate(capacities)))
    assert sum(transfer.size for transfer in transfers) == (+excess).total()
    min_cross_zone_bytes = sum(
        max(sum(excess[shard] for shard in range(zone, 9, n_zones)), 0)
        for zone in range(n_zones)
    )
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == min_cross_zone_bytes
    )
    for source, target, size in transfers:
        excess.update({source: -size, target: size})
    assert not +excess


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers({0: 10}, [4, 5])


def test_single_file_is_split_into_requested_shard_sizes(spark, tmp_path, as_if_large):
    docs = create_documents_df(
        spark, [generate_text(seed, seed % 20) for seed in range(1000)], partitions=1
    )
    corpus = write_corpus(spark, tmp_path / "old table %20", docs)
    capacities = corpus.capacities([1, 1, 2, 0.5])
    resharded = reshard(spark, corpus, capacities, str(tmp_path / "new"))
    assert_corpus_complete(
        spark, ShardedCorpus.load(spark, str(tmp_path / "new")), docs
    )
    (max_row_size,) = docs.agg(F.max(row_size())).first()
    assert all(
        abs(resharded.shard_sizes()[shard] - size) <= max_row_size
        for shard, size in enumerate(capacities)
    )


def test_changing_shard_count_rewrites_only_affected_files(spark, tmp_path):
    docs = create_documents_df(
        spark, [generate_text(seed, 10) for seed in range(900)], partitions=9
    )
    nine_shards = write_corpus(spark, tmp_path / "nine", docs)
    mtimes_before = get_file_mtimes(tmp_path / "nine")
    three_shards = reshard(
        spark, nine_shards, nine_shards.capacities([1] * 3), str(tmp_path / "three")
    )
    four_shards = reshard(
        spark, three_shards, three_shards.capacities([1] * 4), str(tmp_path / "four")
    )
    assert_corpus_complete(spark, four_shards, docs)
    assert (
        set(nine_shards.files[:3]) <= set(four_shards.files)
        and get_file_mtimes(tmp_path / "nine") == mtimes_before
    )
    assert sum(transfer.size for transfer in four_shards.transfers) == pytest.approx(
        four_shards.capacities([1] * 4)[3], rel=0.01
    )
    overprovisioned = reshard(spark, four_shards, [10**9] * 4, str(tmp_path / "same"))
    assert (overprovisioned.files, overprovisioned.transfers) == (four_shards.files, ())
    with pytest.raises(FileExistsError):
        reshard(spark, four_shards, [10**9], str(tmp_path / "nine"))


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, text) for text in EDGE_CASE_TEXTS * 2]], ids=len
)
def test_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, rows):
    docs = with_extra_columns(
        create_documents_df(spark, rows),
        "shard",
        "_metadata",
        "origin",
        "entry",
        "uri",
        "size",
    )
    corpus = write_corpus(spark, tmp_path / "old", docs)
    assert_corpus_complete(
        spark,
        reshard(spark, corpus, corpus.capacities([1] * 8), str(tmp_path / "new")),
        docs,
    )
