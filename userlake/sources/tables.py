"""Readers for the input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from userlake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return read_path(spark, table_path(data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its age when discovered.

    A micro-batch holds up to ``files_per_batch`` files (16 per core by default), so a large backlog is
    processed and committed incrementally.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch
        or 16 * spark.sparkContext.defaultParallelism,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema of ``table``."""
    parent, separator, basename = path.rstrip("/").rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(f"{parent}{separator}{{{basename}}}")
    )
