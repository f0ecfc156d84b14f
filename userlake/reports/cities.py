"""Reports by city. City values are matched exactly, and rows with a null city are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.salary import mean_salary
from userlake.functions.text import state_code
from userlake.operators.ordered import with_window_measures, sum_before

TOP_CITIES = 10


def filter_with_city(users: DataFrame) -> DataFrame:
    """Return the rows with a non-null city."""
    return users.filter(F.col("cidade").isNotNull())


def rows_per_city(users: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``) for each ``cidade``."""
    return filter_with_city(users).groupBy("cidade").agg(F.count("*").alias("n_rows"))


def aggregate_city_stats(users: DataFrame) -> DataFrame:
    """Compute the mean salary, non-null ID count and total row count (``n_rows``) per city."""
    aggregates = (
        mean_salary(),
        F.count("id").alias("total_usuarios"),
        F.count("*").alias("n_rows"),
    )
    return filter_with_city(users).groupBy("cidade").agg(*aggregates)


def city_stats(users: DataFrame) -> DataFrame:
    """Compute the mean salary and non-null ID count per city."""
    return aggregate_city_stats(users).drop("n_rows")


def city_counts(users: DataFrame) -> DataFrame:
    """Return each city's row ``count`` and rank (``place``) by descending count, breaking ties by name."""
    cities = rows_per_city(users).withColumn("rarity", -F.col("n_rows"))
    ranked = with_window_measures(
        cities, [], ["rarity", "cidade"], {"n_ahead": sum_before(F.lit(1))}
    )
    return ranked.select(
        "cidade", F.col("n_rows").alias("count"), (F.col("n_ahead") + 1).alias("place")
    )


def rank_top_cities(cities: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """Return ``place``, ``cidade`` and ``n_rows`` for the top ``k`` pre-aggregated cities, breaking ties by name."""
    sort_key = F.struct((-F.col("n_rows")).alias("rarity"), "cidade", "n_rows")
    return (
        cities.orderBy(F.desc("n_rows"), "cidade")
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("leaders"))
        .select(F.posexplode("leaders").alias("n_ahead", "city"))
        .select((F.col("n_ahead") + 1).alias("place"), "city.cidade", "city.n_rows")
    )


def top_cities(users: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """Return the top ``k`` cities by row count."""
    return rank_top_cities(rows_per_city(users), k).withColumnRenamed("n_rows", "count")


def top_cities_per_state(users: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """Return the top ``k`` cities per state with their ``share`` of the state's rows."""
    cities = rows_per_city(users).withColumn("estado", state_code(F.col("cidade")))
    # Spark also applies the rank limit before the shuffle, so no task receives all of a state's cities.
    city_rank = F.row_number().over(
        Window.partitionBy("estado").orderBy(F.desc("n_rows"), "cidade")
    )
    top_ranked = cities.withColumn("place", city_rank).filter(F.col("place") <= k)
    # Safe to broadcast: state codes are two uppercase letters or empty, so there are at most 677 rows.
    state_totals = cities.groupBy("estado").agg(F.sum("n_rows").alias("n_state"))
    return top_ranked.join(F.broadcast(state_totals), "estado").select(
        "estado",
        "place",
        "cidade",
        "n_rows",
        (F.col("n_rows") / F.col("n_state")).alias("share"),
    )
