"""Exact ranks and quantiles per group, without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.operators.ordered import group_sum, with_window_measures, sum_before
from userlake.operators.skew import HotKeys, find_hot_keys


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    hot: HotKeys | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with the counts that determine its rank.

    ``n_equal`` counts rows with that value, ``n_below`` rows with a smaller value, and ``n_group`` all rows
    in the group. Counts are weighted by the ``weight`` column, if given. Ties are aggregated before the
    shuffle, so even a very frequent value is reduced to one row.
    """
    if keys and hot is None:
        hot = find_hot_keys(df, keys)
    counts_df = df.groupBy(*keys, value_col).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n_equal")
    )
    n_equal = F.col("n_equal")
    return with_window_measures(
        counts_df,
        keys,
        [value_col],
        {"n_below": sum_before(n_equal), "n_group": group_sum(n_equal)},
        hot,
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`rank_values` output to the value at a zero-based ``position`` in the sorted group."""
    return F.max(F.when(F.col("n_below") <= position, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`rank_values` output to a linearly interpolated percentile."""
    scaled_position = (F.col("n_group") - 1) * percent
    position = F.call_function("div", scaled_position, F.lit(100))
    lower = value_at(value_col, position)
    upper = value_at(value_col, position + 1)
    weight = F.max(scaled_position % 100) / 100
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def quantile_grid(
    ranked_df: DataFrame, keys: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Return ``quantiles``, the midpoints of ``n_bins`` equal-frequency bins, per group of :func:`rank_values`."""

    def count_midpoints_before(position: Column) -> Column:
        return F.call_function(
            "div", 2 * n_bins * position + F.col("n_group") - 1, 2 * F.col("n_group")
        )

    n_midpoints = count_midpoints_before(
        F.col("n_below") + F.col("n_equal")
    ) - count_midpoints_before(F.col("n_below"))
    midpoints = F.collect_list(F.array_repeat(value_col, n_midpoints.cast("int")))
    return (
        ranked_df.filter(n_midpoints > 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.flatten(midpoints)).alias("quantiles"))
    )
