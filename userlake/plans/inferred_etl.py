"""The ETL for an API whose schema drifts: columns and types come from the responses themselves."""

import itertools
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from userlake.plans.etl import load_records, quarantine_responses
from userlake.plans.silver import DERIVED_COLUMNS, SILVER, to_silver
from userlake.schemas import API_USER_SCHEMA
from userlake.session import cached
from userlake.sources.api_json import ALL_FIELDS, json_type, parse_responses
from userlake.sources.lake import Lake

# The column that holds, as a JSON object, every value of a record that has no other place.
MISMATCHED_VALUES = "unfit_values"

# Beyond this many fields, nested ones included, keys are being used as data. No table can hold that, so the job fails.
MAX_FIELDS = 10_000

_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "float": DoubleType(),
}

# What the silver transform needs its inputs to be, whatever most records hold.
_TRANSFORM_INPUTS = {
    "nome": "string",
    "email": "string",
    "cidade": "string",
    "salario": "float",
    "data_cadastro": "string",
}


@dataclass(frozen=True)
class InferredField:
    """A JSON field, the type it is read as and the column it becomes."""

    name: str
    json_type: str
    column: str
    data_type: DataType


def _explode_objects(parsed: DataFrame) -> DataFrame:
    return parsed.select("response_id", F.posexplode("objects").alias("pos", "values"))


def infer_fields(parsed: DataFrame) -> list[InferredField]:
    """Every field of the objects of parsed responses, each with its most frequent type.

    Integers and fractions count together, and one fraction makes the column a double. Going by the
    majority keeps a few salaries sent as text from turning the whole column into text.
    """
    kind = F.col("json_type")
    layout = F.schema_of_variant_agg(
        F.when(kind.isin("array", "object"), F.col("value"))
    )
    votes = (
        _explode_objects(parsed)
        .select(F.explode("values").alias("name", "value"))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy(
            "name",
            F.when(kind.isin("integer", "float"), "number")
            .otherwise(kind)
            .alias("family"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("json_type").alias("json_type"),
            layout.alias("layout"),
        )
    )
    elected = F.max_by(
        F.struct("json_type", "layout"),
        F.struct(F.col("family") != "null", "n", "family"),
    )
    found = dict(votes.groupBy("name").agg(elected).take(MAX_FIELDS + 1))
    if sum(1 + layout.count(": ") for _, layout in found.values()) > MAX_FIELDS:
        raise ValueError(f"the responses hold more than {MAX_FIELDS} different fields")
    found |= {name: (kind, "") for name, kind in _TRANSFORM_INPUTS.items()}

    columns = {name: name for name in API_USER_SCHEMA.names if name in found}
    taken = {
        "response_id",
        "pos",
        "stage",
        MISMATCHED_VALUES,
        *API_USER_SCHEMA.names,
        *DERIVED_COLUMNS,
    }
    for name in sorted(found.keys() - columns):
        # Column names ignore case while JSON names do not, so a clash gets a numbered suffix.
        suffixed = (f"{name}_{number}" for number in itertools.count(2))
        columns[name] = next(
            c for c in itertools.chain([name], suffixed) if c and c.lower() not in taken
        )
        taken.add(columns[name].lower())
    return [
        InferredField(name, found[name][0], column, _column_type(*found[name]))
        for name, column in columns.items()
    ]


def _column_type(kind: str, layout: str) -> DataType:
    """The type for values of one JSON type; ``layout`` is their merged variant schema."""
    if kind not in ("array", "object"):
        return _PRIMITIVE_TYPES.get(kind, StringType())
    ddl = re.sub(
        r"(`[^`]*`)|(\w+): |OBJECT<",
        lambda m: m[1] or (f"`{m[2]}`: " if m[2] else "STRUCT<"),
        layout,
    )
    return _to_storable_type(DataType.fromDDL(ddl))


def _to_storable_type(data_type: DataType) -> DataType:
    """Nested values of mixed types stay text, and an object whose keys cannot name columns becomes a map."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType):
        if (
            not 0
            < len(data_type)
            == len({name.lower() for name in data_type.names if name})
        ):
            return MapType(StringType(), StringType())
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return data_type if data_type in _PRIMITIVE_TYPES.values() else StringType()


def extract_fields(parsed: DataFrame, fields: list[InferredField]) -> DataFrame:
    """One row per object with a column per field. Values of another type than their column go to ``unfit_values``."""
    expected = F.map_from_arrays(
        F.lit([field.name for field in fields]),
        F.lit([field.json_type for field in fields]),
    )

    def fits(name: Column, value: Column) -> Column:
        accepted = F.array(
            expected[name],
            F.replace(expected[name], F.lit("float"), F.lit("integer")),
            F.lit("null"),
        )
        return F.array_contains(accepted, json_type(value))

    unfit = F.map_filter("values", lambda name, value: ~fits(name, value))
    columns = (
        F.when(
            ~F.map_contains_key("unfit", f.name),
            F.col("values")[f.name].try_cast(f.data_type),
        ).alias(f.column)
        for f in fields
    )
    unfit_text = F.when(F.size("unfit") > 0, F.to_json("unfit")).alias(
        MISMATCHED_VALUES
    )
    return (
        _explode_objects(parsed)
        .withColumn("unfit", unfit)
        .select("response_id", "pos", *columns, unfit_text)
    )


def run_inferred_etl(
    responses: DataFrame,
    lake: Lake,
    stage: str = SILVER,
    as_of: date | None = None,
    strict: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Like :func:`userlake.plans.etl.run_etl`, but every field that the API sends reaches the table."""
    with cached(parse_responses(responses, ALL_FIELDS)) as parsed:
        quarantine_responses(parsed, lake, strict)
        records = extract_fields(parsed, infer_fields(parsed))
        return load_records(to_silver(records, as_of, strict_dates), lake, stage)
