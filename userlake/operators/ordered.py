"""Skew-aware window functions over ordered groups of any size.

A Spark window sorts each group in one task. :func:`with_window_measures` does that only for non-hot
keys. Rows with hot keys are range-partitioned; the window runs within each partition, and a table with
one summary row per partition and key supplies the contribution of the other partitions.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from userlake.operators.skew import HotKeys, find_hot_keys
from userlake.session import materialize


@dataclass(frozen=True)
class Measure:
    """A window calculation that can be computed per range partition and then merged."""

    value: Column
    # (value, window) -> the result for each row of the window
    over: Callable[[Column, WindowSpec], Column]
    # (value, sort key) -> a partial aggregate of the group's values in one partition
    summarise: Callable[[Column, Column], Column]
    # (result within the partition, result over the partition summaries) -> result over the whole group
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Measure:
    """Return a measure for the sum over the group's preceding rows (0 for the first row)."""
    return Measure(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows(window)), F.lit(0)
        ),
        summarise=lambda v, _: F.sum(v),
        merge=operator.add,
    )


def group_sum(value: Column) -> Measure:
    """Return a measure for the sum over the whole group."""
    return Measure(
        value,
        over=lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarise=lambda v, _: F.sum(v),
        merge=lambda _, group_total: group_total,
    )


def min_before(value: Column) -> Measure:
    """Return a measure for the minimum over the group's preceding rows (null for the first row)."""
    return Measure(
        value,
        over=lambda v, window: F.min(v).over(_preceding_rows(window)),
        summarise=lambda v, _: F.min(v),
        merge=F.least,
    )


def last_before(value: Column) -> Measure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return Measure(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarise=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        merge=F.coalesce,
    )


def next_row(*columns: str) -> Measure:
    """Return a measure for the next row's ``columns`` as a struct (null for the group's last row)."""
    return Measure(
        F.struct(*columns),
        over=lambda v, window: F.lead(v).over(window),
        summarise=F.min_by,
        merge=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column per measure, computed over a window partitioned by ``keys`` in ascending ``order_by`` order.

    ``order_by`` must be unique within a group. With no keys, the whole table is treated as one hot group.
    Pass ``hot`` if the hot keys are already known or are cheaper to detect upstream.
    """
    if not keys:
        return _compute_measures_in_slices(
            df.withColumn("_group", F.lit(0)), ["_group"], order_by, measures
        ).drop("_group")
    hot = find_hot_keys(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    measure_cols = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    if not hot:
        return df.withColumns(measure_cols)
    is_hot = hot.condition()
    non_hot_df = df.filter(~is_hot).withColumns(measure_cols)
    return non_hot_df.unionByName(
        _compute_measures_in_slices(df.filter(is_hot), keys, order_by, measures)
    )


def _compute_measures_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    # Spark resamples range boundaries on every evaluation, so materialize to keep the partitions stable.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("_range", *keys).alias("_slice")

    # At most one row per shuffle partition plus one per hot key, regardless of input size.
    summary_df = partitioned_df.groupBy("_range", *keys).agg(
        *(
            measure.summarise(measure.value, F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    carry = F.struct(
        *(
            measure.over(F.col(name), summary_window).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_df = summary_df.select(join_key, carry.alias("_carry"))

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return (
        # Keep one task per range; hash partitioning would put several ranges in the same task.
        partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), "_range"
        )
        .select(
            "*",
            join_key,
            *(
                measure.over(measure.value, local_window).alias(name)
                for name, measure in measures.items()
            )
        )
        .join(F.broadcast(carry_df), "_slice")
        .withColumns(
            {
                name: measure.merge(F.col(name), F.col("_carry")[name])
                for name, measure in measures.items()
            }
        )
        .drop("_range", "_slice", "_carry")
    )
