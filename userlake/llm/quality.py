"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.llm.arrays import flatten_text_bytes
from userlake.llm.byte_cnn import CHUNK_BYTES, ByteCNN, count_chunks, extract_chunks
from userlake.llm.frames import broadcast_if_small
from userlake.session import cached

DEFAULT_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    chunks_per_example: int = 32,
    steps: int = 1000,
    seed: int = 0,
) -> ByteCNN:
    """Train a classifier to predict ``labels.quality`` (1 for good, 0 for bad) from ``docs.text``, joined on ``doc_id``.

    The network is fitted on a sample that depends only on ``seed``: at most ``examples_per_class`` documents
    per class, each with at most ``chunks_per_example`` chunks spaced evenly over its text. The output bias is then
    adjusted to the class priors across all labels. Invalid labels, null labels and null ids are ignored,
    and duplicate labels count once. If either class is missing, every text scores the smoothed fraction of good
    labels, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
    )
    network = ByteCNN.untrained(seed)
    with cached(valid_labels):
        class_counts = dict(valid_labels.groupBy("quality").count().collect())
        if len(class_counts) == 2:
            sample = _sample_training_examples(
                docs, valid_labels, examples_per_class, chunks_per_example, seed
            ).collect()
            examples = [
                np.frombuffer(row.chunks, np.uint16).reshape(-1, CHUNK_BYTES)
                for row in sample
            ]
            network.train(
                examples,
                np.array([row.quality for row in sample], np.float32),
                steps,
                seed,
            )
    prior_log_odds = math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    return network._replace(output_bias=network.output_bias + prior_log_odds)


def quality_score(text: Column | str, network: ByteCNN) -> Column:
    """Return the probability that a text is good. Texts are not truncated, and null is scored as an empty string."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(*flatten_text_bytes(texts)))

    return probability(text)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int, max_chunks: int, seed: int
) -> DataFrame:
    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        data, bounds = flatten_text_bytes(texts)
        packed = []
        for text_index, num_chunks in enumerate(count_chunks(np.diff(bounds))):
            chunk_indices = (
                np.linspace(0, num_chunks - 1, min(num_chunks, max_chunks))
                .round()
                .astype(int)
            )
            packed.append(
                extract_chunks(
                    data, bounds, np.full(len(chunk_indices), text_index), chunk_indices
                ).tobytes()
            )
        return pa.array(packed, pa.binary())

    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "quality"]
    negatives, positives = (
        labels.filter(F.col("quality") == label).orderBy(*sort_keys).limit(per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast_if_small(negatives.union(positives), 2 * per_class * 24), "doc_id"
        )
        .select("doc_id", "quality", sample_chunks("text").alias("chunks"))
        .orderBy(*sort_keys, "chunks")
        # Cap the sample size even if a sampled id is duplicated in the documents.
        .limit(2 * per_class)
    )
