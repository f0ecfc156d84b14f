"""Nearest-centroid language identification.

Each text is encoded as a unit-length TF-IDF vector of hashed byte n-grams. Each language is represented by
several spherical k-means centroids, since a single mean may not capture all of its styles. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that centroid is unusually far.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.llm.arrays import iter_text_bytes
from userlake.llm.frames import with_struct_fields

UNDETERMINED = "und"

# Limits the size of the model, which is serialized with every task.
MAX_CENTROIDS = 4096

_FEATURE_HASH_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
# For each n-gram length from 1 to 3: the mask that extracts it from a 4-byte window, and its hash multiplier.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BYTES_PER_CHUNK = 1 << 18
# Integer weights keep sums deterministic regardless of aggregation order.
_WEIGHT_PER_TEXT = 1 << 16

# Texts with few distinct n-grams are far from every centroid, so each power-of-two size bucket has its own radius.
_NUM_SIZE_BUCKETS = _FEATURE_HASH_BITS + 2
_TEXTS_PER_RADIUS = 20
_MIN_DEVIATION = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, centroids (one per column), each centroid's language, and each size bucket's rejection radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    tolerance: float = 4.0,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns of ``docs_df``.

    Document frequencies and rejection radii are computed from all rows. Only clustering uses a sample, of at most
    ``examples_per_language`` distinct texts. Each radius is ``tolerance`` standard deviations above the mean
    cosine distance of the training texts. Rows with a null language or no letters are ignored;
    if no rows remain, the model has no languages.
    """
    train_df = docs_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = dict(train_df.groupBy("lang").count().take(MAX_CENTROIDS + 1))
    if len(lang_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"these languages need more than {MAX_CENTROIDS} centroids")
    if not lang_counts:
        return LanguageModel(
            np.ones(_NUM_FEATURES),
            np.zeros((_NUM_FEATURES, 0)),
            (),
            np.ones(_NUM_SIZE_BUCKETS),
        )

    idf = _compute_idf(train_df, lang_counts)
    sample_df = _sample_vectors(train_df, lang_counts, idf, examples_per_language)

    def fit_centroids(group: pa.Table) -> pa.Table:
        lang_centroids = _spherical_kmeans(
            group.sort_by("draw"), centroids_per_language
        )
        return pa.table(
            {"lang": group["lang"][:1], "centres": [lang_centroids.tobytes()]}
        )

    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centres binary")
        .collect()
    )
    centroids_by_lang = {
        lang: np.frombuffer(packed, np.float32).reshape(-1, _NUM_FEATURES)
        for lang, packed in centroid_rows
    }
    centroids = np.ascontiguousarray(np.concatenate(list(centroids_by_lang.values())).T)
    languages = tuple(
        lang
        for lang, lang_centroids in centroids_by_lang.items()
        for _ in lang_centroids
    )
    return LanguageModel(
        idf,
        centroids,
        languages,
        _compute_rejection_radii(train_df, idf, centroids, tolerance),
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its cosine ``score``, ``rejected`` and ``detected_lang`` to each row, without a shuffle.

    ``detected_lang`` is the nearest language, or ``und`` if the text is rejected. Texts are never truncated.
    Ties resolve to the first language in code point order. A text that is null or has no letters is rejected
    with score 0 and ``und`` in both language columns, as is every text if the model has no languages.
    """

    def classify(text: bytes) -> tuple[str, float, bool, str]:
        if not text or not model.languages:
            return UNDETERMINED, 0.0, True, UNDETERMINED
        nearest, score, size_bucket = _find_nearest_centroid(
            text, model.idf, model.centroids
        )
        rejected = bool(1 - score > model.radii[size_bucket])
        return (
            model.languages[nearest],
            score,
            rejected,
            UNDETERMINED if rejected else model.languages[nearest],
        )

    @F.arrow_udf(
        "nearest_lang string, score double, rejected boolean, detected_lang string"
    )
    def classify_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "nearest_lang": pa.utf8(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "detected_lang": pa.utf8(),
        }
        return pa.array(
            [classify(text) for text in _iter_lowercase_texts(texts)], pa.struct(fields)
        )

    return with_struct_fields(
        docs_df, classify_batch(F.when(_has_letter(), F.col("text")))
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _iter_lowercase_texts(texts: pa.Array) -> Iterator[bytes]:
    return iter_text_bytes(pc.utf8_lower(texts))


def _count_ngrams(text: bytes) -> np.ndarray:
    padded = b" " + text.translate(_BLANK_NON_LETTERS) + b"   "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    counts = 0
    for start in range(0, len(windows), _BYTES_PER_CHUNK):
        hashes = (
            windows[start : start + _BYTES_PER_CHUNK].copy() & _NGRAM_MASKS
        ) * _NGRAM_MULTIPLIERS
        counts += np.bincount(
            (hashes >> (32 - _FEATURE_HASH_BITS)).ravel(), minlength=_NUM_FEATURES
        )
    return counts


def _compute_tfidf_vector(
    text: bytes, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and L2-normalized TF-IDF weights of a text."""
    counts = _count_ngrams(text)
    features = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[features])) * idf[features]
    return features, (weights / np.sqrt(weights @ weights)).astype(np.float32)


def _find_nearest_centroid(
    text: bytes, idf: np.ndarray, centroids: np.ndarray
) -> tuple[int, float, int]:
    """Return the nearest centroid's index, its cosine similarity and the text's size bucket."""
    features, weights = _compute_tfidf_vector(text, idf)
    similarities = weights @ centroids.take(features, axis=0)
    nearest = int(similarities.argmax())
    return nearest, min(float(similarities[nearest]), 1.0), len(features).bit_length()


def _compute_idf(train_df: DataFrame, lang_counts: dict[str, int]) -> np.ndarray:
    """Compute IDF with equal weight per language, so the most common language is not underweighted in mixed texts."""
    total_weight = _WEIGHT_PER_TEXT * sum(lang_counts.values())
    lang_weights = {
        lang: max(total_weight // (len(lang_counts) * num_texts), 1)
        for lang, num_texts in lang_counts.items()
    }

    def sum_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text, lang in zip(
                _iter_lowercase_texts(batch["text"]), batch["lang"].to_pylist()
            ):
                sums[np.flatnonzero(_count_ngrams(text) > 0)] += lang_weights[lang]
        features = np.flatnonzero(sums)
        yield pa.record_batch({"feature": features, "weight": sums[features]})

    partial_sums_df = train_df.mapInArrow(
        sum_doc_frequencies, "feature long, weight long"
    )
    doc_frequencies = np.zeros(_NUM_FEATURES)
    for feature, weight in partial_sums_df.groupBy("feature").sum("weight").collect():
        doc_frequencies[feature] = weight
    return (
        np.log((_WEIGHT_PER_TEXT + total_weight) / (_WEIGHT_PER_TEXT + doc_frequencies))
        + 1
    )


def _sample_vectors(
    train_df: DataFrame, lang_counts: dict[str, int], idf: np.ndarray, sample_size: int
) -> DataFrame:
    """Return TF-IDF vectors for up to ``sample_size`` texts per language, selected by lowest hash."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = zip(
                *(
                    _compute_tfidf_vector(text, idf)
                    for text in _iter_lowercase_texts(batch["text"])
                )
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "draw": batch["draw"],
                    "features": list(features),
                    "weights": list(weights),
                }
            )

    lang_row_count = F.create_map(
        *(F.lit(item) for pair in lang_counts.items() for item in pair)
    )[F.col("lang")]
    hashed_df = train_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    return (
        hashed_df.filter(F.col("draw") * lang_row_count <= 2 * sample_size)
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") < sample_size)
        .select(*hashed_df.columns)
        # Guarantee one row per language: one with only a few distinct texts may have no hash in the sampled range.
        .unionByName(
            hashed_df.groupBy("lang").agg(
                F.min_by("text", "draw").alias("text"), F.min("draw").alias("draw")
            )
        )
        .mapInArrow(
            vectorize,
            "lang string, draw double, features array<long>, weights array<float>",
        )
    )


def _spherical_kmeans(table: pa.Table, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids to the table's vectors, iterating until mean similarity stops improving."""
    active_features, columns = np.unique(
        pc.list_flatten(table["features"]).to_numpy(), return_inverse=True
    )
    vectors = np.zeros((len(table), len(active_features)), np.float32)
    vectors[pc.list_parent_indices(table["features"]).to_numpy(), columns] = (
        pc.list_flatten(table["weights"]).to_numpy()
    )
    centroids, best_score = vectors[:k], 0.0
    while (
        score := (similarities := vectors @ centroids.T).max(axis=1).mean()
    ) > best_score + 1e-6:
        best_score = score
        assignments = similarities.argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    full_centroids = np.zeros((len(centroids), _NUM_FEATURES), np.float32)
    full_centroids[:, active_features] = centroids
    return full_centroids


def _compute_rejection_radii(
    train_df: DataFrame, idf: np.ndarray, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    @F.arrow_udf("score double, size_class int")
    def score_batch(texts: pa.Array) -> pa.Array:
        results = [
            _find_nearest_centroid(text, idf, centroids)[1:]
            for text in _iter_lowercase_texts(texts)
        ]
        return pa.array(
            results, pa.struct({"score": pa.float64(), "size_class": pa.int32()})
        )

    radius_expr = (
        1
        - F.avg("score")
        + tolerance * F.greatest(F.stddev_pop("score"), F.lit(_MIN_DEVIATION))
    )
    bucket_stats_df = (
        with_struct_fields(train_df, score_batch("text"))
        .groupBy("size_class")
        .agg(F.count("*"), radius_expr)
    )
    # A bucket with too few texts inherits the radius of the next smaller one; if there is none, it rejects nothing.
    radii = np.ones(_NUM_SIZE_BUCKETS)
    for size_bucket, num_texts, radius in sorted(bucket_stats_df.collect()):
        if num_texts >= _TEXTS_PER_RADIUS:
            radii[size_bucket:] = round(radius, 6)
    return radii
