"""Row expansion operators: numbered row copies and date spines."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_ROWS = 100
_CHUNKS_PER_BLOCK = 10_000
_ROWS_PER_TASK = 2_000_000


def repeat_rows(
    df: DataFrame,
    count_col: str,
    index_col: str,
    keys: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in the new column ``index_col``.

    Spark would size tasks by the small input, so the input is repartitioned for the output row count
    before exploding, and the output is never shuffled. With ``split``, rows are first expanded into
    chunks and range-partitioned by ``keys``, which spreads a large repeat count across tasks. Disable it
    only for bounded counts: a row's copies stay in one partition, and grouping by ``keys`` needs no shuffle.
    """
    df = df.filter(F.col(count_col) > 0).withColumn(index_col, F.lit(1).cast("long"))
    total_rows = df.agg(F.sum(count_col)).first()[0] or 0
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / _ROWS_PER_TASK),
    )

    def explode_range(rows: DataFrame, width: int, step: int) -> DataFrame:
        last_index = F.least(F.col(index_col) + (width - 1), F.col(count_col))
        return rows.withColumn(
            index_col, F.explode(F.sequence(F.col(index_col), last_index, F.lit(step)))
        )

    if not split:
        return explode_range(df.repartition(n_partitions, *keys), total_rows, 1)
    block_rows = _CHUNK_ROWS * _CHUNKS_PER_BLOCK
    chunks = explode_range(
        explode_range(df, total_rows, block_rows), block_rows, _CHUNK_ROWS
    )
    return explode_range(
        chunks.repartitionByRange(n_partitions, *keys, index_col), _CHUNK_ROWS, 1
    )


def calendar_days(df: DataFrame, day_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``day_col``, inclusive."""
    return df.agg(F.sequence(F.min(day_col), F.max(day_col)).alias(day_col)).select(
        F.explode(day_col).alias(day_col)
    )
