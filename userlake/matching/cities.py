"""Match ``cidade`` values against the city reference table. Each distinct spelling is matched only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions.text import fold
from userlake.operators.edit_distance import fuzzy_join
from userlake.reports.cities import rows_per_city

MAX_TYPOS = 2


def repair_states(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each spelling by city name, ignoring case and accents. The state code is only a tiebreaker.

    ``status`` is ``matched`` (with ``city_id`` and ``state_code``), ``ambiguous`` or ``unknown``.
    """
    parts = F.split("cidade", "/| - ", 2)
    spellings = rows_per_city(users).withColumns(
        {"name": fold(F.trim(F.get(parts, 0))), "code": fold(F.trim(F.get(parts, 1)))}
    )
    reference = cities.withColumns(
        {"name": fold(F.col("city_name")), "code": fold(F.col("state_code"))}
    )
    match_summary = F.struct(
        F.count("*").alias("n"), F.min(F.struct("city_id", "state_code")).alias("city")
    )
    candidates = F.coalesce("in_state", "anywhere")
    city = F.when(candidates.n == 1, candidates.city)
    status = (
        F.when(candidates.n == 1, "matched")
        .when(candidates.n > 1, "ambiguous")
        .otherwise("unknown")
    )
    return (
        spellings.join(
            reference.groupBy("name", "code").agg(match_summary.alias("in_state")),
            ["name", "code"],
            "left",
        )
        .join(
            reference.groupBy("name").agg(match_summary.alias("anywhere")),
            "name",
            "left",
        )
        .select(
            "cidade",
            "n_rows",
            status.alias("status"),
            city.city_id.alias("city_id"),
            city.state_code.alias("state_code"),
        )
    )


def suggest_cities(
    users: DataFrame, cities: DataFrame, max_typos: int = MAX_TYPOS
) -> DataFrame:
    """Suggest the closest ``Name/ST`` within ``max_typos`` edits, ignoring case, for spellings with no exact match."""
    labels = cities.select(
        "city_id", F.concat_ws("/", "city_name", "state_code").alias("suggestion")
    )
    unmatched = rows_per_city(users).join(
        labels.select(F.col("suggestion").alias("cidade")), "cidade", "left_anti"
    )
    matches = fuzzy_join(
        unmatched.withColumn("spelling", F.lower("cidade")),
        "spelling",
        labels.withColumn("label", F.lower("suggestion")),
        "label",
        max_typos,
    )
    nearest = matches.groupBy("cidade", "n_rows").agg(
        F.min(F.struct("distance", "city_id", "suggestion")).alias("best")
    )
    return unmatched.join(nearest, ["cidade", "n_rows"], "left").select(
        "cidade", "n_rows", "best.city_id", "best.suggestion", "best.distance"
    )
