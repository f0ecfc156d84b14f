import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows
from userlake.llm.gumbel_search import sample_without_replacement
from userlake.llm.piece_lattice import Lattice, PieceModel
from userlake.llm.sentence_pieces import decode_ids, sample_segmentations
from userlake.llm.tokenizing import resolve_vocabulary_path

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(MODEL_FILE), smoothing=0.1)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_path(MODEL_FILE)))


def enumerate_segmentations(model, processor, text):
    """Return the probability of every segmentation of the text into vocabulary pieces."""

    def segment(suffix):
        if not suffix:
            return [()]
        prefixes = (
            (end, processor.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        )
        return [
            (piece_id, *tail)
            for end, piece_id in prefixes
            if piece_id != processor.unk_id()
            for tail in segment(suffix[end:])
        ]

    weights = {
        ids: math.exp(model.log_weights[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(model, text, n_trials, k):
    return sample_without_replacement(
        Lattice(model, pa.array([text] * n_trials)), np.arange(n_trials), k
    )


def test_k_above_segmentation_count_returns_each_segmentation_once(model, library):
    expected = enumerate_segmentations(model, library, "the  été")
    (samples,) = draw(model, "the  été", 1, len(expected) + 3)
    assert len(samples) == len(expected) and {
        sample.log_inclusion for sample in samples
    } == {0}
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)


def test_draws_follow_sampling_without_replacement_and_inclusion_weights_are_unbiased(
    model, library
):
    probs = enumerate_segmentations(model, library, "to a")
    n_trials = 8000
    trials = draw(model, "to a", n_trials, 3)
    first_counts, second_counts = (
        Counter(tuple(trial[rank].ids) for trial in trials) for rank in (0, 1)
    )
    weighted_counts = Counter()
    for sample in (sample for trial in trials for sample in trial):
        weighted_counts[tuple(sample.ids)] += math.exp(
            sample.log_prob - sample.log_inclusion
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        observed = (
            np.array([first_counts[ids], second_counts[ids], weighted_counts[ids]])
            / n_trials
        )
        assert observed == pytest.approx([prob, second_draw_prob, prob], abs=0.02)


def test_long_unsplittable_span_is_normalised_over_all_segmentations(model, library):
    text = "a" * 1500 + "thether" * 300
    prefixed_text, log_totals = f"▁{text}", [0.0]
    for end in range(1, len(prefixed_text) + 1):
        last_pieces = (
            (start, library.piece_to_id(prefixed_text[start:end]))
            for start in range(max(end - 16, 0), end)
        )
        path_scores = [
            log_totals[offset] + model.log_weights[piece_id]
            for offset, piece_id in last_pieces
            if piece_id != library.unk_id()
        ]
        log_totals.append(np.logaddexp.reduce(path_scores))
    samples = [sample for trial in draw(model, text, 40, 2) for sample in trial]
    assert all(
        sample.log_prob
        == pytest.approx(model.log_weights[sample.ids].sum() - log_totals[-1])
        for sample in samples
    )
    assert set.intersection(
        *(set(model.lengths[sample.ids].cumsum()) for sample in samples)
    ) == {len(prefixed_text)}


def test_batched_and_sequential_sampling_match(model, monkeypatch):
    def sample_token_ids():
        return [
            sample.ids.tolist()
            for trial in draw(model, f"{generate_text(3)} {'ла' * 20}", 5, 3)
            for sample in trial
        ]

    batched = sample_token_ids()
    monkeypatch.setattr("userlake.llm.piece_lattice._STEPS_TOGETHER", 1)
    monkeypatch.setattr("userlake.llm.piece_lattice._NODES_AT_ONCE", 5)
    assert sample_token_ids() == batched


def test_samples_are_distinct_and_decode_to_original_text(spark, model, library):
    texts = (
        [generate_text(seed, 50, "bb") for seed in range(20)]
        + EDGE_CASE_TEXTS
        + [" a  b ", "ла" * 3000, generate_text(1, 30_000)]
    )
    samples_df = sample_segmentations(
        create_documents_df(spark, texts), model, samples=3
    )
    rows = samples_df.withColumn("again", decode_ids("ids", model)).collect()
    assert all(
        row.round_trip
        and row.again == library.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )
    assert all(
        row.log_prob <= 1e-9 and -math.inf < row.log_inclusion <= 0 for row in rows
    )
    counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    assert counts.total() == len(rows) and [
        counts[doc_id] for doc_id in (0, 20, 21, len(texts) - 1)
    ] == [3, 1, 1, 3]


def test_samples_are_deterministic_for_seed_and_key(spark, model):
    def collect_samples(rows, partitions, seed=0):
        samples_df = sample_segmentations(
            create_documents_df(spark, rows, partitions), model, seed=seed
        )
        return collect_sorted_rows(
            samples_df.filter("doc_id = 7").drop("doc_id").distinct()
        )

    baseline = collect_samples([(7, generate_text(7))], 1)
    assert baseline == collect_samples(
        [generate_text(seed) for seed in range(30)] + [(7, generate_text(7))], 4
    )
    assert baseline != collect_samples([(7, generate_text(7))], 1, seed=1)


def test_handles_null_keys_extra_columns_and_empty_tables(spark, model):
    docs = with_extra_columns(
        create_documents_df(spark, [(None, "some words")]), "ids", "Sample", "row_seed"
    )
    assert collect_sorted_rows(
        sample_segmentations(docs, model).select("sample", "row_seed")
    ) == [(0, "mine"), (1, "mine")]
    assert sample_segmentations(create_documents_df(spark, []), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 264, 2],), ([None, -1, 99_999, 0, 258],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(decode_ids("ids", model)).collect()] == [
        None,
        "",
        "a",
        "�" * 5,
    ]
