"""Generate synthetic users that follow the city and salary distributions of the collected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.defaults import SEED
from userlake.functions.draws import DeterministicRandom
from userlake.functions.salary import finite_or_null
from userlake.operators.expand import repeat_rows
from userlake.operators.ordered import with_window_measures, sum_before
from userlake.operators.quantiles import quantile_grid, rank_values
from userlake.operators.skew import find_hot_keys
from userlake.reports.cities import filter_with_city
from userlake.reports.salaries import filter_with_salary
from userlake.session import materialize

FITTED_DISTRIBUTIONS = "fitted_distributions"

# A city with m records samples from its own distribution with probability m / (m + POOLED_RECORDS),
# and from the pooled distribution otherwise.
POOLED_RECORDS = 5

N_QUANTILES = 100

# Maximum relative jitter, applied to salaries unique to one record to avoid reproducing them exactly.
_SALARY_JITTER = 0.02


def fit_distributions(records: DataFrame) -> DataFrame:
    """Compute ``n_users``, ``n_before`` (total users in preceding cities) and salary ``quantiles`` per ``cidade``.

    The row with a null ``cidade`` holds the pooled distribution. Each city is weighted in the pool by how much it
    will sample from it, so the mixtures sum to the overall distribution. Quantiles are exact, so the fit does not
    depend on how the records are partitioned.
    """
    valid = (
        filter_with_salary(filter_with_city(records))
        .filter(F.col("salario") > 0)
        .select("record_id", "cidade", "salario")
    )
    ranked = materialize(
        rank_values(
            valid.distinct(), ["cidade"], "salario", find_hot_keys(valid, ["cidade"])
        )
    )

    def scaled_pool_weight(n_records: Column) -> Column:
        return F.floor(1000 * n_records * _pooled_share("n_group"))

    weight = scaled_pool_weight(
        F.col("n_below") + F.col("n_equal")
    ) - scaled_pool_weight(F.col("n_below"))
    pooled = rank_values(
        ranked.withColumn("given", weight).filter(F.col("given") > 0),
        [],
        "salario",
        weight="given",
    )
    city_counts = ranked.filter(F.col("n_below") == 0).select(
        "cidade", F.col("n_group").alias("n_users")
    )
    return (
        with_window_measures(
            city_counts, [], ["cidade"], {"n_before": sum_before(F.col("n_users"))}
        )
        .join(quantile_grid(ranked, ["cidade"], "salario", N_QUANTILES), "cidade")
        .unionByName(
            quantile_grid(pooled, [], "salario", N_QUANTILES), allowMissingColumns=True
        )
    )


def _pooled_share(count_col: str) -> Column:
    return POOLED_RECORDS / (F.col(count_col) + POOLED_RECORDS)


def synthesize_users(distributions: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate each city's users, numbered globally from 1, with salaries sampled between adjacent quantiles."""
    pooled = distributions.filter(F.col("cidade").isNull()).select("quantiles").scalar()
    rng = DeterministicRandom(seed, "synthetic_no")
    use_pooled = rng.fraction("pooled") < _pooled_share("n_users")
    per_city = F.col("quantiles")
    bounds = F.slice(
        F.when(use_pooled, pooled).otherwise(per_city),
        rng.between("interval", 1, N_QUANTILES - 1),
        2,
    )
    lower, upper = F.col("ends")[0], F.col("ends")[1]

    def count_matches(quantiles: Column) -> Column:
        return N_QUANTILES - F.size(F.array_remove(quantiles, lower))

    # If a city has fewer records than quantiles, a single record can span several quantiles.
    is_identifying = (
        count_matches(per_city) <= F.ceil(N_QUANTILES / F.col("n_users"))
    ) & (count_matches(pooled) < 2)
    fraction = rng.fraction("within")
    jittered = F.when(
        (lower == upper) & is_identifying,
        lower * (1 + _SALARY_JITTER * (2 * fraction - 1)),
    )
    salary = F.round(
        F.coalesce(finite_or_null(jittered), lower + (upper - lower) * fraction), 2
    )
    return (
        repeat_rows(distributions, "n_users", "user_no", ["n_before"])
        .withColumn("synthetic_no", F.col("n_before") + F.col("user_no"))
        .withColumn("ends", bounds)
        .select(
            "synthetic_no", "cidade", F.greatest(salary, F.lit(0.01)).alias("salario")
        )
    )
