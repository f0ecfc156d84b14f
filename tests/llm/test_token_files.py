import shutil
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from userlake.llm.token_files import (
    SequenceFile,
    read_manifest,
    read_token_documents,
    write_token_files,
)
from userlake.llm.tokenizing import TextEncoder, resolve_vocabulary_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = (
    [generate_text(seed, seed, "bb") for seed in range(60)]
    + EDGE_CASE_TEXTS
    + ['""!" it\'s é\x1c\x85.', generate_text(0, 30_000)]
)


def encode_with_reference(tokenizer, texts):
    encodings = Tokenizer.from_file(
        str(resolve_vocabulary_path(tokenizer))
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids + [1] for encoding in encodings]


def read_token_ids(spark, directory):
    rows = read_token_documents(spark, str(directory)).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows]
    ).tolist()[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("tokenizer, length", [(WORDS, 2048), (WORDS, 1), (BYTES, 17)])
def test_round_trip_preserves_order_and_matches_reference_tokenizer(
    spark, tmp_path, tokenizer, length
):
    output_dir = tmp_path / "token files"
    write_token_files(
        create_documents_df(spark, TEXTS),
        str(output_dir),
        tokenizer,
        end_id=1,
        sequence_length=length,
    )
    assert read_token_ids(spark, output_dir) == list(
        enumerate(encode_with_reference(tokenizer, TEXTS))
    )


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, TEXTS),
        str(tmp_path),
        WORDS,
        end_id=1,
        sequence_length=32,
    )
    files = [
        SequenceFile(tmp_path / row.file)
        for row in read_manifest(spark, str(tmp_path)).sort("part").collect()
    ]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before and not any(
        ids.flags.owndata for ids, _ in sequences
    )
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(32, 32)}
    unpadded = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert unpadded.tolist() == list(
        chain.from_iterable(encode_with_reference(WORDS, TEXTS))
    )


def test_handles_null_and_duplicate_ids_large_end_id_and_extra_columns(spark, tmp_path):
    docs = with_extra_columns(
        create_documents_df(spark, [(2, "a"), (None, "b"), (2, "a"), (-1, None)]),
        "part",
        "ids",
    )
    write_token_files(docs, str(tmp_path), WORDS, end_id=70_000)
    (a_id, _), (b_id, _) = encode_with_reference(WORDS, ["a", "b"])
    assert read_token_ids(spark, tmp_path) == [
        (None, [b_id, 70_000]),
        (-1, [70_000]),
        (2, [a_id, 70_000]),
        (2, [a_id, 70_000]),
    ]


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    write_token_files(create_documents_df(spark, ["a"]), str(tmp_path), WORDS, end_id=1)
    shutil.copy(next(tmp_path.glob("*.arrows")), tmp_path / "tokens-000000-lost.arrows")
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, ["b"]), str(tmp_path), WORDS, end_id=1
        )
    assert read_token_ids(spark, tmp_path) == list(
        enumerate(encode_with_reference(WORDS, ["a"]))
    )


def test_empty_table_writes_no_token_files(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), WORDS, end_id=1)
    assert read_token_ids(spark, tmp_path) == [] and not list(tmp_path.glob("*.arrows"))


def test_word_cache_is_used_only_when_exact_and_tolerates_eviction(monkeypatch):
    monkeypatch.setattr("userlake.llm.tokenizing._MAX_REMEMBERED_WORDS", 20)
    encoder = TextEncoder(resolve_vocabulary_path(WORDS).read_text())
    assert (
        encoder.by_word
        and not TextEncoder(resolve_vocabulary_path(BYTES).read_text()).by_word
    )
    actual = [
        encoder.encode(pa.array([text], pa.utf8())).to_pylist()[0] + [1]
        for text in TEXTS
    ]
    assert actual == encode_with_reference(WORDS, TEXTS)
