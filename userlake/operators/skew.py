"""Data skew handling: detect hot keys and join without shuffling their rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.userlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

TASK_ROWS_SETTING = "spark.userlake.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Any key outside the top 2,000 has at most 0.05% of the rows, which a regular shuffle can handle.
MAX_HOT_KEYS = 2_000

# Expected number of sampled rows for a key right at the hot-key threshold.
_EXPECTED_SAMPLE_HITS = 100


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the ``keys`` columns, stored as hashes.

    They affect only the execution path of a row, never its result, so an estimate is sufficient.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def condition(self) -> Column:
        """Return a predicate that is true for rows with a hot key and false for all others."""
        return F.xxhash64(*self.keys).isin(*self.hashes)


NO_HOT_KEYS = HotKeys((), ())


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    min_partitions: int = 1,
) -> HotKeys:
    """Estimate the hot keys by sampling the key columns in a single scan.

    A key is hot if it has more rows than the average shuffle partition, and at least
    ``spark.userlake.hotKeyRows``, below which splitting costs more than it saves. The scan is skipped if
    ``max_rows``, a known upper bound on the row count, is below that threshold. The assumed partition
    count is the greater of the session's shuffle partitions and ``min_partitions``.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if max_rows is not None and max_rows < threshold:
        return NO_HOT_KEYS
    min_sample_hits = min(threshold, _EXPECTED_SAMPLE_HITS)
    # The rollup adds a grand total row with a null key.
    counts = dict(
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(min_sample_hits / threshold, seed=0)
        .rollup("key_hash")
        .count()
        .filter(F.col("count") >= min_sample_hits)
        .orderBy(F.desc("count"), "key_hash")
        .take(MAX_HOT_KEYS + 1)
    )
    hits_per_partition = counts.pop(None, 0) / max(
        int(conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return HotKeys(
        tuple(keys),
        tuple(
            key_hash for key_hash, count in counts.items() if count > hits_per_partition
        ),
    )


def partition_by_key(
    rows: DataFrame, key: str, max_rows: int, fan_out: int = 1
) -> tuple[DataFrame, HotKeys]:
    """Return the non-hot rows repartitioned by ``key``, and the hot keys, whose rows the caller must handle.

    Windows and aggregations whose keys include ``key`` then need no further shuffle. Partitions are sized to about
    ``spark.userlake.taskRows`` rows, assuming up to ``max_rows`` input rows that each expand into ``fan_out`` rows.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(max_rows * fan_out / rows_per_task),
    )
    hot = find_hot_keys(rows, [key], max_rows, n_partitions)
    return (rows.filter(~hot.condition()) if hot else rows).repartition(
        n_partitions, key
    ), hot


def reduce_groups(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    max_rows: int,
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``aggregate`` after :func:`partition_by_key`. Its grouping keys must always include ``key``.

    This suits data where most groups are small: map-side aggregation saves little there, and needs a hash table
    for a whole input split, which spills. Only rows with hot keys are aggregated before the shuffle.
    """
    partitioned_df, hot = partition_by_key(rows, key, max_rows, fan_out)
    return (
        aggregate(partitioned_df).union(aggregate(rows.filter(hot.condition())))
        if hot
        else aggregate(partitioned_df)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` (inner or left) to a lookup ``table`` of any size that has at most one row per join key.

    Rows with a hot key avoid the shuffle through a broadcast join with at most ``MAX_HOT_KEYS``
    lookup rows; the rest use a regular join. Pass ``hot`` if the hot keys are already known.
    """
    keys = list(keys)
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise ValueError(
            f"both sides must have the same types for {keys}, or their hashes would differ"
        )
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(table, keys, how)
    is_hot = hot.condition()
    non_hot_df = rows.filter(~is_hot).join(table.filter(~is_hot), keys, how)
    return non_hot_df.unionByName(
        rows.filter(is_hot).join(F.broadcast(table.filter(is_hot)), keys, how)
    )
