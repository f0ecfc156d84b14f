import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows
from userlake.llm.repeated_passages import (
    remove_repeated_passages,
    without_repeated_passages,
)
from userlake.llm.suffix_sort import suffix_ranks


def brute_force_removal(texts, window_size=50):
    """Return the remaining bytes and the removed spans for each document id."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removed_mask = [False] * len(data)
        for start in (start for start, window in enumerate(windows) if window in seen):
            removed_mask[start : start + window_size] = [True] * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, [(run[0], run[-1] + 1) for run in runs]
    return results


def run_passage_removal(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return {
        row.doc_id: (row.kept_bytes, [tuple(span) for span in row.removed_spans])
        for row in rows
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a" * 30, b"ab" * 9, b"\0", b"\xff", b"b"]), min_size=1),
    st.integers(8, 70),
)
def test_suffix_ranks_match_sorted_positions(chunks, depth):
    data = b"".join(chunks) * 2 + bytes(depth)
    suffixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = suffix_ranks(np.frombuffer(data, np.uint8), np.arange(len(suffixes)), depth)
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@pytest.mark.parametrize(
    "min_bytes, block_bytes", [(50, 4 << 20), (50, 9000), (8, 50_000), (130, 50_000)]
)
def test_removal_matches_brute_force(spark, min_bytes, block_bytes):
    rng = random.Random(0)
    shared_text = generate_text("common", 60, "bb")
    texts = [
        f"{generate_text(seed, 20)} {shared_text[rng.randrange(200) :][: rng.randrange(300)]}{seed}"
        for seed in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(1, 300, "cc"), seed, seed % 5)
        for seed in range(20)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "".join(rng.choices("ab", [30, 1], k=rng.randrange(400))) for _ in range(20)
    ]
    texts += [
        generate_text("long", 40_000),
        generate_text("other", 500) + generate_text("long", 40_000)[-999:],
        generate_text("self", 30) * 3,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = run_passage_removal(
        create_documents_df(spark, list(texts_by_id.items())),
        min_bytes=min_bytes,
        block_bytes=block_bytes,
    )
    assert actual == brute_force_removal(texts_by_id, min_bytes)


def test_matches_require_fifty_bytes_and_do_not_cross_documents(spark):
    text = generate_text(1)
    rows = [
        text[:100],
        f"<{text[:49]}>",
        f"[{text[:50]}]",
        text[100:130],
        text[130:160],
        text[100:160],
    ]
    actual = run_passage_removal(create_documents_df(spark, rows, partitions=1))
    assert [actual[doc_id][1] for doc_id in range(6)] == [[], [], [(1, 51)], [], [], []]


def test_partial_utf8_characters_are_dropped_from_text(spark):
    passage = generate_text(1)[:60]
    rows = (
        remove_repeated_passages(
            create_documents_df(spark, [f"é{passage}é", f"<ũ{passage}è>"])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (rows[1].kept_bytes, rows[1].text) == (b"<\xc5\xa8>", "<>")


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    text = generate_text(1)
    rows = [(None, text + "!"), (4, text), (4, text), (9, text), (1, None), (2, "")]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "kept_bytes", "row", "block"
    )
    cleaned_df = without_repeated_passages(docs)
    assert cleaned_df.columns == docs.columns and remove_repeated_passages(
        docs
    ).count() == len(rows)
    expected = [(1, None), (2, ""), (4, text), (4, text), (None, "!")]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text", "kept_bytes")) == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_tables_and_texts_shorter_than_window(spark):
    assert run_passage_removal(create_documents_df(spark, [])) == {}
    assert run_passage_removal(create_documents_df(spark, [None, "short"])) == {
        0: (b"", []),
        1: (b"short", []),
    }
