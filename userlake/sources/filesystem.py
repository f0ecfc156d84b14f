"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "{}[]*?"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, or whether a glob pattern has any matches."""
    file_system, hadoop_path = _resolve(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of a directory, including its scheme."""
    if any(character in path for character in _GLOB_CHARACTERS):
        raise ValueError(f"Spark would read {path!r} as a pattern, not as one folder")
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(
        "\\" + character if character in "\\" + _GLOB_CHARACTERS else character
        for character in path
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return sorted partition values from the ``column=value`` subdirectory names, without reading their contents."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
