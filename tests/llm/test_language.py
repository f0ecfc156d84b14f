import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import get_physical_plan
from userlake.llm.language import MAX_CENTROIDS, fit_language_model, identify_language

TRAINING_ROWS = [
    (0, generate_text(seed, 5 + seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(120)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (1, "123", "dd"), (2, generate_text(0), None)]
    return fit_language_model(
        create_documents_df(spark, TRAINING_ROWS + invalid_rows),
        examples_per_language=50,
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_language(create_documents_df(spark, texts), model)
    return collect_by_id(
        predictions_df.select(
            "doc_id", "nearest_lang", "detected_lang", "rejected", "score"
        )
    )


def test_detects_language_of_unseen_texts(spark, model):
    langs = [lang for lang in SYLLABLES for _ in range(20)]
    predictions = predict_languages(
        spark,
        model,
        [generate_text(1000 + i, 30, lang) for i, lang in enumerate(langs)],
    )
    assert [predictions[i][:3] for i in range(len(langs))] == [
        (lang, lang, False) for lang in langs
    ]


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES)
    assert all(1 < model.languages.count(lang) <= 4 for lang in SYLLABLES)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_text_far_from_all_centroids(spark, model):
    russian = (
        "съешь же ещё этих мягких французских булок да выпей чаю в чащах юга жил бы цитрус "
        * 5
    )
    nearest, detected, rejected, _ = predict_languages(spark, model, [russian])[0]
    assert nearest in SYLLABLES and (detected, rejected) == ("und", True)


def test_long_text_is_not_truncated(spark, model):
    assert (
        predict_languages(spark, model, ["- " * 300_000 + generate_text(1, 200, "cc")])[
            0
        ][0]
        == "cc"
    )


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    predictions = predict_languages(spark, model, EDGE_CASE_TEXTS)
    for i, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            predictions[i] != ("und", "und", True, 0.0)
        ) == has_letter and 0 <= predictions[i][3] <= 1


def test_training_is_independent_of_partitioning(spark, model):
    retrained = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS[::-1], partitions=7),
        examples_per_language=50,
    )
    assert np.array_equal(retrained.centroids, model.centroids) and np.array_equal(
        retrained.radii, model.radii
    )


def test_trains_on_identical_texts_and_breaks_ties_alphabetically(spark):
    rows = [(1, "same words", lang) for lang in ("zz", "yy")] * 200
    tied_model = fit_language_model(
        create_documents_df(spark, rows), examples_per_language=2
    )
    assert (
        tied_model.languages == ("yy", "zz")
        and predict_languages(spark, tied_model, ["same words"])[0][0] == "yy"
    )


def test_handles_empty_input(spark, model):
    assert predict_languages(spark, model, []) == {}
    assert predict_languages(
        spark, fit_language_model(create_documents_df(spark, [])), ["word"]
    ) == {0: ("und", "und", True, 0.0)}


def test_preserves_extra_columns_unless_overwritten_by_output(spark, model):
    docs = with_extra_columns(
        create_documents_df(spark, [(1, generate_text(1))] * 2),
        "SCORE",
        "fields",
        "a.b",
    )
    rows = identify_language(docs, model).collect()
    assert [(row.fields, row["a.b"], row.score > 0) for row in rows] == [
        ("mine", "mine", True)
    ] * 2


def test_prediction_udf_is_evaluated_once(spark, model):
    plan = get_physical_plan(
        identify_language(create_documents_df(spark, ["word"]), model)
    )
    assert plan.count("verdicts(") == 1


def test_raises_when_centroid_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="centroids"):
        fit_language_model(
            create_documents_df(spark, TRAINING_ROWS),
            centroids_per_language=MAX_CENTROIDS,
        )
