"""User change tracking: version history (SCD Type 2) and snapshot diffs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions.dates import parse_timestamp
from userlake.functions.text import clean_email
from userlake.operators.ordered import (
    group_sum,
    last_before,
    next_row,
    with_window_measures,
    sum_before,
)
from userlake.operators.records import RECORD_ORDER, deduplicate_records
from userlake.operators.skew import find_hot_keys
from userlake.sources.lake import Lake

USER_HISTORY = "user_history"


def build_user_versions(records: DataFrame) -> DataFrame:
    """Collapse a user's consecutive records with the same email, city and salary into versions with validity periods."""
    records_with_id = records.filter(F.col("id").isNotNull())
    hot = find_hot_keys(records_with_id, ["id"])
    # In struct comparisons, null equals null and NaN equals NaN.
    tracked_values = F.struct(
        clean_email(F.col("email")).alias("email"), "cidade", "salario"
    )
    numbered_df = with_window_measures(
        deduplicate_records(records_with_id, "id").select(
            "id", *RECORD_ORDER, tracked_values.alias("values")
        ),
        ["id"],
        RECORD_ORDER,
        {
            "previous": last_before(F.col("values")),
            "place": sum_before(F.lit(1)),
            "end": group_sum(F.lit(1)),
        },
        hot,
    )
    version_starts = numbered_df.filter(
        ~F.col("values").eqNullSafe(F.col("previous"))
    ).drop("previous")
    versions = with_window_measures(
        version_starts,
        ["id"],
        ["place"],
        {"n_earlier": sum_before(F.lit(1)), "next": next_row("fetched_at", "place")},
        hot,
    )
    return versions.select(
        "id",
        (F.col("n_earlier") + 1).cast("int").alias("version_no"),
        "values.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.place", "end") - F.col("place")).alias("n_records"),
    )


def write_user_history(records: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the output of :func:`build_user_versions`."""
    return lake.publish(USER_HISTORY, build_user_versions(records))


def snapshot_diff(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each user's latest record fetched before ``cutoff`` with the latest one fetched at or after it.

    ``change_kind`` is ``added``, ``removed``, ``changed`` or ``same``. Differences that the silver
    transform normalizes, such as letter case or timestamp format, are ignored.
    """
    normalizers = {
        "nome": F.lower,
        "email": clean_email,
        "cidade": lambda city: city,
        "salario": lambda salary: salary,
        "data_cadastro": parse_timestamp,
    }

    def get_latest(in_snapshot: Column) -> Column:
        return F.max_by(
            F.struct(*normalizers), F.when(in_snapshot, F.struct(*RECORD_ORDER))
        )

    # Compute both snapshots in one aggregation to avoid a second shuffle and a join.
    is_old = F.col("fetched_at") < F.lit(cutoff)
    records_by_user = records.filter(F.col("id").isNotNull()).groupBy("id")
    snapshots = records_by_user.agg(
        get_latest(is_old).alias("old"), get_latest(~is_old).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changed_cols = (
        F.when(~normalize(old[name]).eqNullSafe(normalize(new[name])), name)
        for name, normalize in normalizers.items()
    )
    diff_df = snapshots.withColumn(
        "names",
        F.when(old.isNotNull() & new.isNotNull(), F.concat_ws(",", *changed_cols)),
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.col("names") == "", "same")
    )
    return diff_df.select(
        "id",
        change_kind.otherwise("changed").alias("change_kind"),
        F.nullif("names", F.lit("")).alias("changed_columns"),
    )
