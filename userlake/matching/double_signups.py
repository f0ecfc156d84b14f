"""Detect likely duplicate sign-ups: same city, same day, and names within an edit distance of one.

Matches are counted without generating pairs, so the cost is linear rather than quadratic in the number
of users with the same name. Each user is assigned a few match keys shared only with its matches, and a
running count per key, ordered by ``id``, gives the number of earlier users with that key.

Users are partitioned by city and day, so keys are generated and counted without another shuffle.
Keys are distributed across tasks only for hot (city, day) blocks that are too large for a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.dates import parse_utc_date
from userlake.operators.edit_distance import EDIT_KEY, generate_one_edit_keys
from userlake.operators.ordered import min_before, with_window_measures, sum_before
from userlake.operators.records import get_latest_records
from userlake.operators.skew import NO_HOT_KEYS, HotKeys, partition_by_key, lookup
from userlake.session import materialize, materialize_table

# A 128-bit hash of city, day and name.
_NAME_KEY = ["name_high", "name_low"]

# With only two segments, a common given name would be enough to make two names match candidates.
_NAME_SEGMENTS = 3


def find_duplicate_signups(records: DataFrame) -> DataFrame:
    """Return each current user who matches users with a lower id, with the lowest such id and the match count."""
    users = materialize_table(
        get_latest_records(records, "nome", "cidade", "data_cadastro")
        .filter((F.col("nome") != "") & (F.col("cidade") != ""))
        .select(
            "id",
            "cidade",
            parse_utc_date(F.col("data_cadastro")).alias("day"),
            F.lower("nome").alias("name"),
        )
        # Store the day as an integer because Spark refuses to write dates before 1582 to Parquet.
        .withColumn("day", F.unix_date("day"))
    )
    signups = users.filter(F.col("day").isNotNull()).withColumn(
        "block", F.xxhash64("cidade", "day")
    )
    partitioned, hot_keys = partition_by_key(
        signups, "block", users.count(), 2 * _NAME_SEGMENTS
    )
    matches = _count_earlier_matches(
        _build_keys_within_partitions(partitioned), [*EDIT_KEY, "block"], NO_HOT_KEYS
    )
    if not hot_keys:
        return matches
    return matches.unionByName(
        _count_earlier_matches(
            _build_keys_across_partitions(signups.filter(hot_keys.condition())),
            EDIT_KEY,
        )
    )


def _build_keys_within_partitions(users: DataFrame) -> DataFrame:
    """Build match keys for candidate users. No shuffle is needed if ``users`` is partitioned by ``block``."""
    candidates = (
        users.withColumn("remnant", F.explode(F.array(*_segment_deletion_hashes())))
        .withColumn(
            "n_users", F.count("*").over(Window.partitionBy("remnant", "block"))
        )
        .filter(F.col("n_users") > 1)
        .select(*users.columns, F.length("name").alias("n_gaps"))
        .distinct()
    )
    return generate_one_edit_keys(
        candidates, "name", ["id", "block", "n_gaps"], scope=["cidade", "day"]
    )


def _build_keys_across_partitions(users: DataFrame) -> DataFrame:
    """Build match keys for candidate users, scaling to any number of users with the same city, day and name."""
    users = users.withColumns(
        {key: F.xxhash64(F.lit(key), "cidade", "day", "name") for key in _NAME_KEY}
    )
    keys = materialize(
        _keys_per_name(users.groupBy(*_NAME_KEY, "cidade", "day", "name").count())
    )
    return materialize(
        lookup(users, keys, _NAME_KEY).select("id", "n_gaps", F.inline("keys"))
    )


def _count_earlier_matches(
    keyed_users: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the lowest id and the count of each user's earlier matches on ``keys``."""
    is_shortened = F.col("role") == "shortened"
    running_measures = {
        "n_any": sum_before(F.lit(1)),
        "first_any": min_before(F.col("id")),
        "n_whole": sum_before((~is_shortened).cast("int")),
        "first_whole": min_before(F.when(~is_shortened, F.col("id"))),
    }
    # Two equal "shortened" keys do not imply a match, and an identical name is counted again for every "gap" key.
    n_matches = (
        F.when(is_shortened, F.col("n_whole"))
        .when(
            F.col("role") == "whole",
            F.col("n_any") - F.col("n_whole") * F.col("n_gaps"),
        )
        .otherwise(F.col("n_any"))
    )
    first_id = F.when(is_shortened, F.col("first_whole")).otherwise(F.col("first_any"))
    return (
        with_window_measures(keyed_users, keys, ["id"], running_measures, hot_keys)
        .filter(first_id.isNotNull())
        .groupBy("id")
        .agg(F.min(first_id).alias("first_id"), F.sum(n_matches).alias("n_matches"))
    )


def _segment_deletion_hashes() -> list[Column]:
    """Return hashes of the city, day and name, with each name segment deleted in turn.

    A single edit affects only one segment of the shorter name, so matching names share at least one hash.
    Each name is segmented twice: once as the shorter name of a pair and once as the longer.
    """
    hashes = []
    for shorter_len in (F.length("name"), F.length("name") - 1):
        for segment in range(_NAME_SEGMENTS):
            start, end = (
                F.floor(shorter_len * n / _NAME_SEGMENTS).cast("int")
                for n in (segment, segment + 1)
            )
            prefix = F.left("name", start)
            suffix = F.right("name", shorter_len - end)
            hashes.append(
                F.xxhash64("cidade", "day", shorter_len, F.lit(segment), prefix, suffix)
            )
    return hashes


def _find_unmatchable_names(names: DataFrame) -> DataFrame:
    """Find names with no shared deletion hash. They cannot match a different name, so they need no edit keys."""
    deletion_hashes = _segment_deletion_hashes()
    return (
        names.select(*_NAME_KEY, F.explode(F.array(*deletion_hashes)).alias("remnant"))
        .groupBy("remnant")
        .agg(
            *(F.min(key).alias(key) for key in _NAME_KEY), F.count("*").alias("n_names")
        )
        .filter(F.col("n_names") == 1)
        .groupBy(_NAME_KEY)
        .agg((F.count("*") == len(deletion_hashes)).alias("is_loner"))
        .filter("is_loner")
    )


def _keys_per_name(names: DataFrame) -> DataFrame:
    """Collect ``keys`` for each distinct candidate name: its "whole" key plus any keys shared with another name."""
    is_exact_only = F.col("is_loner").isNotNull()
    role = F.col("role")
    names = materialize(
        names.join(_find_unmatchable_names(names), _NAME_KEY, "left").filter(
            ~is_exact_only | (F.col("count") > 1)
        )
    )
    exact_match_keys = names.filter(is_exact_only).select(
        *_NAME_KEY, F.lit("whole"), *_NAME_KEY
    )
    return (
        generate_one_edit_keys(
            names.filter(~is_exact_only), "name", _NAME_KEY, scope=["cidade", "day"]
        )
        # Names are distinct here, so the rows per key are bounded by the alphabet size and name length.
        .withColumn("n_names", F.count("*").over(Window.partitionBy(*EDIT_KEY)))
        .filter((role == "whole") | (F.col("n_names") > 1))
        .drop("n_names")
        .union(exact_match_keys)
        .groupBy(_NAME_KEY)
        .agg(
            F.collect_list(F.struct(role, *EDIT_KEY)).alias("keys"),
            F.count_if(role == "gap").alias("n_gaps"),
        )
    )
