"""Corpus pipeline from raw documents to sampled token ids: filter, deduplicate documents and passages, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.llm.mixing import assign_cyclic_weights, mix_sources
from userlake.llm.near_duplicates import drop_near_duplicates
from userlake.llm.piece_lattice import PieceModel
from userlake.llm.quality import DEFAULT_THRESHOLD, fit_quality_model, quality_score
from userlake.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from userlake.llm.repeated_passages import without_repeated_passages
from userlake.llm.sentence_pieces import sample_segmentations
from userlake.llm.tokenizing import resolve_vocabulary_path
from userlake.session import materialize_table
from userlake.sources.tables import table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 3 MB to limit executor memory usage, unless the session already sets a size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "3m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as an empty string. If none of the documents has a label, all are kept.
    """
    _set_default_arrow_batch_size(spark)
    model = fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.filter(quality_score("text", model) >= DEFAULT_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest id in each cluster.

    Texts without words and rows with a null id are kept unclustered. Rows with the same id are deduplicated.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 bytes or more from all but their first document, and recompute ``n_chars``.

    Documents with no text left afterwards are dropped. Null, empty and short texts pass through unchanged.
    """
    _set_default_arrow_batch_size(spark)
    return without_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to cyclic weights of 5, 2, 1 while preserving the total word count.

    Each document appears at most three times. Documents without words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with two distinct sampled segmentations; null or empty text yields one with no token ids."""
    _set_default_arrow_batch_size(spark)
    return sample_segmentations(
        docs, PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))
    )


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory.

    Extra columns are preserved through all stages, and empty input produces an empty result.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
