"""DataFrame helpers shared by the operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.operators.skew import lookup
from userlake.session import materialize_table

MAX_BROADCAST_BYTES = 32 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``size`` bytes for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its ``size`` in bytes is within the limit; otherwise leave it to shuffle."""
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a numeric lookup table that has at most one row per join key.

    The lookup table is materialized and counted. A small one is broadcast; a large one uses a skew join on hot keys.
    """
    lookup_df = materialize_table(lookup_df)
    if lookup_df.count() * 8 * (len(lookup_df.columns) + 2) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return lookup(df, lookup_df, join_keys, how)


def explode_tiles(part: Column, num_parts: Column) -> Column:
    """Generate one ``(low, high)`` row for each pairing of ``part`` with parts 0 to ``num_parts - 1`` of its group.

    A group too large for one task is split into parts, and each task compares one pair of parts (a tile).
    """

    def make_tile(other_part: Column) -> Column:
        return F.struct(
            F.least(part, other_part).alias("low"),
            F.greatest(part, other_part).alias("high"),
        )

    return F.inline(F.transform(F.sequence(F.lit(0), num_parts - 1), make_tile))
