"""Parse user records from the API's JSON responses.

A response is valid if its status is 200 and its body is a JSON array containing only objects. Bodies
are parsed into Spark's variant type because ``from_json`` is too permissive: it accepts a single
object as an array and coerces values of any type to strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from userlake.schemas import API_USER_SCHEMA, TABLE_SCHEMAS
from userlake.session import spread

HTTP_OK = 200

# Rejection reasons.
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# Schemas for the objects in a response body: the declared fields, all fields or only the id.
DECLARED_FIELDS = (
    f"struct<{', '.join(f'{name}: variant' for name in API_USER_SCHEMA.names)}>"
)
ALL_FIELDS = "map<string, variant>"
ID_ONLY = "struct<id: variant>"

# The variant parser rejects numbers over 1,000 digits, nesting over 1,000 levels, and very long keys and strings.
_MIN_PARSER_LIMIT = 1000
_STRICT_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}
# These two limits are not configurable.
_MAX_KEY_LENGTH = 50_000
_MAX_VARIANT_BYTES = 128 << 20

# Variant types accepted for each declared column type.
_ACCEPTED_VARIANTS = {
    LongType(): ["BIGINT"],
    DoubleType(): ["BIGINT", "DECIMAL", "DOUBLE"],
    StringType(): ["STRING"],
}


def fetch_failure_reason(status_code: Column) -> Column:
    """Return ``no_answer`` for a null status, ``http_error`` for a non-200 status, and null otherwise."""
    return F.when(status_code.isNull(), NO_ANSWER).when(
        status_code != HTTP_OK, HTTP_ERROR
    )


def parse_responses(
    responses: DataFrame, object_schema: str = DECLARED_FIELDS
) -> DataFrame:
    """Replace the ``body`` of valid responses with parsed ``objects``, and add a rejection ``reason`` to the rest.

    A valid body is never rejected for its size. If it exceeds the parser's limits, it is reparsed with those limits
    lifted and keys truncated to 50,000 characters. The job fails if the body still exceeds a hard limit.
    """
    # The parser stops after the first JSON value and ignores trailing content. To detect it, wrap the body in an
    # array with its own hash as a sentinel, which is the second element only if the body is a single value.
    sentinel = F.xxhash64("body")
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',[{"id":'), sentinel.cast("string"), F.lit("}]]")
    )
    failure = fetch_failure_reason(F.col("status_code"))
    parts = F.col("parts")
    schema = f"array<array<{object_schema}>>"
    parsed = F.coalesce(
        F.try_parse_json(wrapped).try_cast(schema),
        _parse_oversized_json(wrapped, schema),
    )
    is_single_value = F.get(F.get(parts, 1), 0)["id"].try_cast("bigint") == sentinel
    # Non-object elements do not match the schema and become null.
    only_objects = F.array_size(F.array_compact(F.get(parts, 0))) == F.array_size(
        F.get(parts, 0)
    )
    return (
        spread(responses, "response_id")
        # The generator blocks predicate pushdown, which would reparse the body for each filter.
        .withColumn("parts", F.explode(F.array(F.when(failure.isNull(), parsed))))
        .withColumn("objects", F.when(is_single_value & only_objects, F.get(parts, 0)))
        .withColumn(
            "reason", F.coalesce(failure, F.when(F.col("objects").isNull(), BAD_BODY))
        )
        .withColumn("body", F.when(F.col("objects").isNull(), F.col("body")))
        .drop("parts")
    )


def _parse_oversized_json(text: Column, schema: str) -> Column:
    key_start = r'[{,]\s*+"'
    long_key = rf'({key_start}[^"\\]{{{_MAX_KEY_LENGTH}}})[^"\\\x00-\x1f]++("\s*+:)'
    parsed = F.from_json(
        F.regexp_replace(text, long_key, "$1$2"), schema, _STRICT_UNLIMITED_JSON_OPTIONS
    )
    unescaped = F.regexp_replace(text, r"\\(u....|.)", "_")
    exceeds_limit = unescaped.rlike(long_key) & ~text.rlike(long_key) | (
        F.octet_length(text) > _MAX_VARIANT_BYTES
    )
    error_message = F.concat(
        F.lit("too large for the JSON parser: response "),
        F.col("response_id").cast("string"),
    )
    limit_error = F.when(exceeds_limit, F.raise_error(error_message))
    return F.when(
        F.octet_length(text) > _MIN_PARSER_LIMIT, F.coalesce(parsed, limit_error)
    )


def _variant_type(value: Column) -> Column:
    """Return a variant's type name without type parameters, e.g. ``DECIMAL`` or ``ARRAY``."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def _cast_variant(value: Column, data_type: DataType) -> Column:
    return F.when(
        _variant_type(value).isin(_ACCEPTED_VARIANTS[data_type]),
        value.try_cast(data_type),
    )


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per object with typed fields, or a single row if it has no objects.

    The result can feed both :func:`select_valid_records` and :func:`rejected_responses` from one parse.
    """
    responses = parse_responses(responses)
    objects = responses.select("*", F.posexplode_outer("objects").alias("pos", "user"))
    fields = (
        _cast_variant(F.col("user")[field.name], field.dataType).alias(field.name)
        for field in API_USER_SCHEMA
    )
    return objects.select(
        *TABLE_SCHEMAS["api_responses"].names, "reason", "pos", *fields
    )


def select_valid_records(unpacked: DataFrame) -> DataFrame:
    """Return one row per object in each valid response, keyed by ``response_id`` and array index ``pos``.

    Fields that are missing or do not match the declared type are null. Values are not cleaned.
    """
    return unpacked.filter(F.col("pos").isNotNull()).select(
        "response_id", "pos", *API_USER_SCHEMA.names, "fetched_at"
    )


def extract_records(responses: DataFrame) -> DataFrame:
    """Unpack responses and apply :func:`select_valid_records`, for callers that do not need rejected responses."""
    return select_valid_records(unpack_responses(responses))


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Filter parsed or unpacked responses to the rejected ones, with their original columns and ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *TABLE_SCHEMAS["api_responses"].names, "reason"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, integer (within 64 bits), float, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "integer",
        "DECIMAL": "float",
        "DOUBLE": "float",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    return F.map_from_arrays(F.lit(list(type_names)), F.lit(list(type_names.values())))[
        _variant_type(value)
    ]


def field_types(responses: DataFrame) -> DataFrame:
    """Return ``field_name`` and ``json_type`` for every top-level field of each object in a valid response."""
    # Variants store integers beyond 64 bits as fractional types, so check the raw text to identify them.
    as_text = F.when(
        F.col("body").rlike(r"\d{19}"),
        F.from_json("body", "array<map<string, string>>"),
    )
    parsed = parse_responses(
        responses.withColumn("as_text", F.coalesce(as_text, F.array())), ALL_FIELDS
    )
    objects = parsed.select(
        "response_id", "fetched_at", F.inline(F.arrays_zip("objects", "as_text"))
    )
    fields = objects.select(
        "response_id",
        "fetched_at",
        "as_text",
        F.explode("objects").alias("field_name", "value"),
    )
    is_big_integer = (F.col("json_type") == "float") & F.col("as_text")[
        F.col("field_name")
    ].rlike(r"^-?\d+$")
    return fields.withColumn("json_type", json_type(F.col("value"))).select(
        "response_id",
        "fetched_at",
        "field_name",
        F.when(is_big_integer, "integer")
        .otherwise(F.col("json_type"))
        .alias("json_type"),
    )


def read_json_files(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read JSON files into the ``api_responses`` schema, using the file modification time as ``fetched_at``.

    Each file is one response body. With ``lines``, the input is JSON Lines and each user object becomes
    its own response; these files are splittable, so they can be any size.
    """
    raw_df = spark.read.text(path, wholetext=not lines)
    response_id = F.xxhash64("_metadata.file_path")
    body = F.col("value")
    if lines:
        raw_df = raw_df.filter(F.trim(body) != "")
        response_id = F.monotonically_increasing_id()
        body = F.concat(F.lit("["), body, F.lit("]"))
    return raw_df.select(
        response_id.alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        body.alias("body"),
    )
