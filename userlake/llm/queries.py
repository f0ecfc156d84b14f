"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.llm.embedding_duplicates import cluster_embedding_duplicates
from userlake.llm.language import fit_language_model, identify_language
from userlake.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from userlake.llm.near_duplicates import NearDuplicateRule, cluster_near_duplicates
from userlake.llm.neighbours import build_index, find_nearest_neighbours
from userlake.llm.piece_lattice import PieceModel
from userlake.llm.quality import DEFAULT_THRESHOLD, fit_quality_model, quality_score
from userlake.llm.repeated_passages import remove_repeated_passages
from userlake.llm.resharding import ShardedCorpus, reshard, row_size
from userlake.llm.sentence_pieces import sample_segmentations
from userlake.llm.token_files import read_token_documents, write_token_files
from userlake.llm.tokenizing import resolve_vocabulary_path
from userlake.session import materialize_table, scratch_folder
from userlake.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as held out."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a similarity threshold of 85% on five-word shingles."""
    return cluster_near_duplicates(
        _read_table(spark, data_dir, "documents"), NearDuplicateRule(threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and flagging the rest as held out."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document stats and a hash of the kept bytes."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=50
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding the embedding itself."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings, k=10),
        embeddings.filter(F.col("vec_id") % 100 == 0),
        k=10,
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and token id checksum."""
    output_dir = scratch_folder(spark)
    write_token_files(
        _read_table(spark, data_dir, "documents"), output_dir, WORD_TOKENIZER, end_id=1
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight shards balanced by bytes and return each document's shard and slot."""
    corpus = ShardedCorpus.from_parquet(spark, table_path(data_dir, "documents"))
    resharded = reshard(
        spark, corpus, corpus.capacities([1] * 8), scratch_folder(spark)
    )
    return resharded.read(spark).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = _read_table(spark, data_dir, "documents")
    sizes = materialize_table(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        F.col("size"),
        share=1.0,
        max_copies=3,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document, each with its scores and a round-trip decoding check."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sample_segmentations(
        docs, PieceModel.load(resolve_vocabulary_path(PIECE_MODEL)), samples=2
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, matching within a label at a cosine similarity of at least 0.98."""
    return cluster_embedding_duplicates(
        _read_table(spark, data_dir, "embeddings"), min_cosine=0.98, within="label"
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
