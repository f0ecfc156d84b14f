"""Read and write daily users as CSV: RFC 4180, UTF-8, a header line and LF line endings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from userlake.functions.dates import ISO_DATE
from userlake.schemas import DAILY_USER_SCHEMA
from userlake.session import empty_frame, spread
from userlake.sources import filesystem
from userlake.sources.lake import partition_overwrite_writer

_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "emptyValue": "",
    # The writer quotes a first field that starts with the comment character, so use one that needs quoting anyway.
    "comment": '"',
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "1000000",
}

_READ_OPTIONS = {**_CSV_DIALECT, "header": "true", "multiLine": "true"}

_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r]*+'
_FIELD_PATTERNS = {
    "age": r'\d{1,3}|"\d{1,3}"',
    "registration_date": f'{ISO_DATE}|"{ISO_DATE}"',
}
_VALID_LINE_PATTERN = (
    "^"
    + ",".join(
        f"(?:{_FIELD_PATTERNS.get(name, _TEXT_FIELD_PATTERN)})"
        for name in DAILY_USER_SCHEMA.names
    )
    + r"\z"
)

# Parse dates as strings: on some invalid dates the CSV parser fails the job instead of returning null.
_LINE_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.dataType == DateType() else f
        for f in DAILY_USER_SCHEMA
    ]
)


def format_csv_record() -> Column:
    """Serialize the daily user columns exactly as :func:`write_users` does, without the line ending."""

    def format_field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, DAILY_USER_SCHEMA.names))


def write_users(users: DataFrame, path: str, partition_by: str) -> None:
    """Write daily users partitioned by ``partition_by``, overwriting only the partitions present in ``users``."""
    output_df = users.select(partition_by, *DAILY_USER_SCHEMA.names)
    partition_overwrite_writer(output_df, partition_by).options(**_WRITE_OPTIONS).csv(
        path
    )


def write_empty_partition(spark: SparkSession, partition_path: str) -> None:
    """Overwrite one partition of the :func:`write_users` output with a header-only file."""
    empty_frame(spark, DAILY_USER_SCHEMA).write.mode("overwrite").options(
        **_WRITE_OPTIONS
    ).csv(partition_path)


def read_users(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_users`; ``schema`` includes the partition column and the user columns."""
    if not filesystem.exists(spark, path):
        return empty_frame(spark, schema)
    users = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .csv(path)
        .select(schema.names)
    )
    # The reader parses empty fields as null, but daily user string columns are never null.
    return users.fillna("")


def parse_lines(files: DataFrame) -> DataFrame:
    """Split the ``csv_text`` of landed files into lines and parse each line independently.

    Returns ``file_id``, ``run_date``, ``line_no`` (1-based), ``line``, ``kind`` and the user columns,
    which are meaningful only if ``kind`` is ``good``: six fields, an age of one to three digits and a
    valid date. The first line is the ``header``, later empty lines are dropped, and all other lines
    are ``bad``. Even an empty file yields a header row, so the header count equals the file count.
    """
    normalized_text = F.replace("csv_text", F.lit("\r\n"), F.lit("\n"))
    lines = (
        spread(files, "file_id")
        .select(
            "file_id",
            "run_date",
            F.posexplode(F.split(normalized_text, "\n")).alias("place", "line"),
        )
        .filter((F.col("place") == 0) | (F.col("line") != ""))
    )
    fields = F.when(
        F.col("line").rlike(_VALID_LINE_PATTERN),
        F.from_csv("line", _LINE_SCHEMA.simpleString(), _CSV_DIALECT),
    )
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("registration_date").isNotNull(), "good")
        .otherwise("bad")
    )
    return (
        # The generator blocks predicate pushdown, which would otherwise reparse the line for each filter.
        lines.select(
            "file_id",
            "run_date",
            (F.col("place") + 1).alias("line_no"),
            "line",
            F.inline(F.array(fields)),
        )
        .withColumn("registration_date", F.col("registration_date").try_cast("date"))
        .withColumn("kind", kind)
    )


def build_line_count_aggregates() -> list[Column]:
    """Build the ``n_files``, ``n_good`` and ``n_bad`` aggregate expressions for parsed lines."""
    kind_by_alias = {"n_files": "header", "n_good": "good", "n_bad": "bad"}
    return [
        F.count_if(F.col("kind") == kind).alias(alias)
        for alias, kind in kind_by_alias.items()
    ]


def select_valid_records(lines: DataFrame) -> DataFrame:
    """Return the user records from valid lines, with their file ID and run date."""
    return lines.filter(F.col("kind") == "good").select(
        "file_id", "run_date", *DAILY_USER_SCHEMA.names
    )


def select_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text of malformed lines, with their file ID, run date and line number."""
    return lines.filter(F.col("kind") == "bad").select(
        "file_id", "run_date", "line_no", "line"
    )
