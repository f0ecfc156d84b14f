import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, with_extra_columns
from tests.support import get_physical_plan, collect_sorted_rows
from userlake.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix, word_count

SOURCES = ["hot"] * 12 + ["B", "a", "a", "é", "z", "z", None]
ROWS = [
    (i, "w " * (1 + i * 7 % 40), "aa", SOURCES[i % len(SOURCES)]) for i in range(950)
]


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * uncapped[source] > 3 * sizes[source]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_on_target(plan_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        expected_copies = row.target / row.source_size if row.size else 0
        assert (
            math.floor(expected_copies) <= row.copies <= math.ceil(expected_copies) <= 3
        )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def build_mix_plan(docs, **options):
    return plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), word_count("text"), **options
    )


def test_sources_are_within_one_document_of_target_on_all_code_paths(spark, request):
    plan_df = build_mix_plan(create_documents_df(spark, ROWS))
    assert_on_target(plan_df.collect())
    assert not any(
        keyword in get_physical_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(
        build_mix_plan(create_documents_df(spark, ROWS[::-1], partitions=7))
    ) == collect_sorted_rows(plan_df)


def test_different_seeds_sample_different_documents(spark):
    docs = create_documents_df(spark, ROWS)
    assert collect_sorted_rows(build_mix_plan(docs, seed=1)) != collect_sorted_rows(
        build_mix_plan(docs, seed=2)
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, "a b", "aa", "same")
    ] * 300
    plan_rows = build_mix_plan(
        create_documents_df(spark, rows + [(2, None, None, "empty")] + ROWS)
    ).collect()
    assert len(plan_rows) == len(rows) + 1 + len(ROWS)
    assert all(row.size == len((row.text or "").encode().split()) for row in plan_rows)
    assert_on_target(plan_rows)


def test_mix_upsamples_full_rows_and_skips_unweighted_sources(spark):
    docs = with_extra_columns(
        create_documents_df(spark, ROWS),
        "size",
        "copies",
        "row",
        "slice",
        "plan",
        "col",
    )
    weights_df = spark.createDataFrame(
        [("B", 1), ("B", 1), (None, 5), ("a", 0), ("z", None)],
        "source string, weight int",
    )
    weighted_df = docs.where("source = 'B' OR source IS NULL")
    assert collect_sorted_rows(mix_sources(docs, weights_df)) == collect_sorted_rows(
        weighted_df.union(weighted_df).union(weighted_df)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_empty_mix(spark, texts):
    plan_df = build_mix_plan(create_documents_df(spark, texts))
    assert (
        plan_df.count() == len(texts)
        and plan_df.where(F.col("copies") + F.col("target") != 0).isEmpty()
    )
