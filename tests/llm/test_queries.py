"""Tests for the built-in queries and the corpus pipeline on the sample corpus."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.llm.test_mixing import assert_on_target
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_neighbours import recall_against_brute_force
from tests.llm.test_repeated_passages import brute_force_removal
from tests.llm.test_token_files import encode_with_reference
from tests.support import assert_same_rows
from userlake.duckdb_sql import load_sql
from userlake.llm import queries
from userlake.llm.__main__ import main
from userlake.session import materialize_table


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def test_language_id_accuracy_on_holdout(spark, data_dir):
    actual = collect_by_id(queries.language_id(spark, data_dir))
    langs = read_column_by_id(data_dir, "documents", "lang")
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in langs
    }
    assert (
        np.mean(
            [
                row[1] == langs[doc_id] and not row[3]
                for doc_id, row in actual.items()
                if row[0]
            ]
        )
        > 0.97
    )


def test_quality_scores_accuracy_on_holdout(spark, data_dir, texts):
    actual = collect_by_id(queries.quality_scores(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", "quality")
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in texts
    }
    assert (
        np.mean(
            [
                actual[doc_id][2] == label
                for doc_id, label in labels.items()
                if actual[doc_id][0]
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.repeated_passages, queries.embedding_duplicates],
)
def test_exact_queries_match_duckdb_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    assert_same_rows(query(spark, data_dir), connection.sql(load_sql(query.__name__)))


def test_nearest_embeddings(spark, data_dir):
    vectors = np.array(
        list(read_column_by_id(data_dir, "embeddings", "embedding").values())
    )
    neighbours_df = queries.nearest_embeddings(spark, data_dir)
    assert (
        recall_against_brute_force(neighbours_df, vectors, range(0, len(vectors), 100))
        >= 0.9
    )


def test_token_files(spark, data_dir, texts):
    expected, offset = {}, 0
    for doc_id, ids in zip(
        texts, encode_with_reference(queries.WORD_TOKENIZER, texts.values())
    ):
        expected[doc_id], offset = (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        ), offset + len(ids)
    assert collect_by_id(queries.token_files(spark, data_dir)) == expected


def test_balanced_shards(spark, data_dir, texts):
    actual = collect_by_id(queries.balanced_shards(spark, data_dir))
    shard_sizes = Counter()
    for doc_id, text in texts.items():
        assert actual[doc_id][:3] == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "bytes",
        )
        shard_sizes[actual[doc_id][3]] += actual[doc_id][0]
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.06 * min(shard_sizes.values())


def test_source_mix(spark, data_dir):
    assert_on_target(queries.source_mix(spark, data_dir).collect())


def test_sentence_pieces_from_cli(lake, data_dir, texts):
    main(["sentence_pieces", "--data", data_dir, "--destination", lake.root])
    round_trip_df = (
        lake.read("sentence_pieces").select("doc_id", "round_trip").distinct()
    )
    assert collect_by_id(round_trip_df) == dict.fromkeys(texts, (True,))


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir):
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_table(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, cleaned = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[1:4]
    )

    labels = read_column_by_id(data_dir, "labels", "quality")
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        > 0.98
    )
    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, (*_, is_kept) in brute_force_clusters(filtered, 80).items()
        if is_kept
    }
    remaining_texts = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (kept_bytes, _) in brute_force_removal(deduplicated).items()
    }
    assert cleaned == {doc_id: text for doc_id, text in remaining_texts.items() if text}
    mixed_rows = stage_dfs[4].collect()
    assert all(
        row.text == cleaned[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {copy_counts[doc_id] for doc_id in cleaned} >= {0, 1, 2}
    assert (
        Counter(
            row.doc_id
            for row in stage_dfs[5]
            .filter("sample = 0 AND round_trip")
            .drop("ids")
            .collect()
        )
        == copy_counts
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(20, generate_text(1))] * 2,
            (None, generate_text(2)),
        ],
    ],
    ids=len,
)
def test_pipeline_handles_edge_case_rows_extra_columns_and_empty_tables(
    spark, tmp_path, rows
):
    docs = with_extra_columns(
        create_documents_df(spark, rows), "score", "kept", "size", "row", "ids"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).filter("sample = 0").collect()
    assert Counter(row.doc_id for row in encoded) == Counter(
        {doc_id for doc_id, text in rows if (text or "").strip()}
    )
    assert all(
        row.round_trip and row.score == row.kept == row.size == row.row == "mine"
        for row in encoded
    )
