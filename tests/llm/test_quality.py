import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from userlake.llm.arrays import concat_ranges, flatten_text_bytes
from userlake.llm.byte_cnn import FILTER_BYTES, ByteCNN, count_chunks, extract_chunks
from userlake.llm.quality import fit_quality_model, quality_score


def generate_low_quality_text(seed, n_words=60):
    # Synthetic text, deliberately corrupted for the tests.
    return (
        generate_text(seed, n_words).upper().replace(" ", "!! ")
        if seed % 2
        else generate_text(seed, n_words).replace(" ", " | ")
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def score_texts(spark, network, texts):
    scores_by_id = collect_by_id(
        create_documents_df(spark, texts).select(
            "doc_id", quality_score("text", network)
        )
    )
    return [scores_by_id[i][0] for i in range(len(texts))]


def fit(spark, partitions):
    rows = [
        (i, generate_text(i) if i % 3 else generate_low_quality_text(i))
        for i in range(150)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(150)]
    docs = with_extra_columns(
        create_documents_df(spark, rows + [(None, "x"), (200, None)], partitions),
        "quality",
        "chunks",
    )
    edge_case_labels = [(None, 1), (3, None), (4, 7), (999, 0), (1, 1), (200, 1)]
    return fit_quality_model(
        docs,
        create_labels_df(spark, labels + edge_case_labels),
        examples_per_class=40,
        steps=150,
    )


@pytest.fixture(scope="module")
def network(spark):
    return fit(spark, partitions=3)


def test_classifies_unseen_texts(spark, network):
    assert (
        min(
            score_texts(
                spark, network, [generate_text(1000 + seed) for seed in range(30)]
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                network,
                [generate_low_quality_text(1000 + seed) for seed in range(30)],
            )
        )
        < 0.3
    )


def test_long_low_quality_text_scores_low_despite_clean_prefix(spark, network):
    assert (
        score_texts(
            spark,
            network,
            [generate_text(1, 1000) + generate_low_quality_text(1, 30_000)],
        )[0]
        < 0.3
    )


def test_edge_case_texts_get_valid_probabilities_and_null_scores_as_empty(
    spark, network
):
    scores = score_texts(spark, network, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert (
        score_texts(spark, network, []) == []
        and len(score_texts(spark, network, [None])) == 1
    )


def test_training_is_independent_of_partitioning(spark, network):
    assert all(map(np.array_equal, fit(spark, partitions=7), network))


@pytest.mark.parametrize(
    "known, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, share):
    constant_model = fit_quality_model(
        create_documents_df(spark, ["a", "b"]), create_labels_df(spark, known)
    )
    assert score_texts(spark, constant_model, ["", generate_text(1)]) == pytest.approx(
        [share] * 2
    )


@pytest.mark.parametrize("length", [4, 63, 64, 65, 112, 113, 250])
def test_chunks_cover_every_convolution_window(length):
    data, offsets = flatten_text_bytes(
        pa.array([b"before", bytes(range(length)), b"after"])
    )
    chunk_counts = count_chunks(np.array([length]))
    chunks = extract_chunks(
        data, offsets, np.ones(chunk_counts[0], int), concat_ranges(0, chunk_counts)
    )
    assert set(chunks[:, FILTER_BYTES - 1 :].ravel()) - {256} == set(
        range(FILTER_BYTES - 1, length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteCNN(
        *(rng.normal(0, 0.2, weight.shape) for weight in ByteCNN.untrained())
    )
    data = rng.integers(0, 256, 3 * 64).astype(np.uint8)
    targets = np.array([0.0, 1.0, 1.0])

    def compute_loss(weights):
        probabilities = ByteCNN(*weights).probabilities(data, np.arange(4) * 64)
        return -np.mean(
            np.log(np.where(targets == 1, probabilities, 1 - probabilities))
        )

    for layer, gradient in enumerate(
        network.gradients(data.reshape(3, 64).astype(np.uint16), targets)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_weights = [
            weight + delta if i == layer else weight for i, weight in enumerate(network)
        ]
        assert compute_loss(perturbed_weights) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
