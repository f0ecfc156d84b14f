"""Helpers for building inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from userlake.operators.skew import HOT_KEY_ROWS_SETTING
from userlake.schemas import TABLE_SCHEMAS

# Force small inputs through the large-input code paths: hot keys, many partitions and shuffle joins.
LARGE_INPUT_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw_user(record_id, **values):
    """Build a ``raw_users`` row from valid defaults, overridden by ``values``."""
    defaults = {
        "record_id": record_id,
        "id": record_id,
        "nome": "Ana Luz",
        "email": f"user{record_id}@mail.example",
        "cidade": "Santos/SP",
        "salario": 4000.0,
        "data_cadastro": "2024-03-01T10:00:00",
        "fetched_at": parse_utc("2024-08-01"),
        "arrived_at": parse_utc("2024-08-01"),
    }
    return defaults | values


def create_arrow_table(table_name, rows):
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts or tuples using the input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for detecting writes."""
    root = Path(str(directory).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def _normalise_result(result):
    table = (
        result.to_arrow_table()
        if isinstance(result, duckdb.DuckDBPyRelation)
        else result.toArrow()
    )
    schema = pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    return table.cast(schema)


def collect_sorted_rows(result):
    """Collect a Spark or DuckDB result as sorted tuples, with timestamps in UTC."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in _normalise_result(result).columns)),
        key=sort_key,
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that column names and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.columns == expected.columns
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_failing_column(df, column):
    """Replace ``column`` with an expression that fails any job that evaluates it."""
    always_true = F.spark_partition_id() >= 0
    return df.withColumn(
        column,
        F.when(always_true, F.raise_error("planned failure")).otherwise(F.col(column)),
    )


def interrupt_next_call(monkeypatch, target, name, after=False):
    """Patch a function so its next call raises ``InterruptedError``; with ``after``, the original runs first."""
    original = getattr(target, name)

    def interrupt(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("planned stop")

    monkeypatch.setattr(target, name, interrupt)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]
