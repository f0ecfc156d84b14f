"""Refit the salary bands to the observed salary distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions.salary import BAND_LABELS, BAND_LIMITS, salary_band
from userlake.reports.salaries import filter_with_salary
from userlake.session import materialize

REFIT_ITERATIONS = 10


def refit_bands(users: DataFrame, max_iterations: int = REFIT_ITERATIONS) -> DataFrame:
    """Return each band's upper limit, count and mean after up to ``max_iterations`` of one-dimensional k-means.

    Starting from the default limits, each iteration moves every limit to the midpoint of the two adjacent
    band means. A limit is left unchanged if either band is empty.
    """
    # Iterate over distinct salaries, which are far fewer than the input rows.
    salary_counts = materialize(filter_with_salary(users).groupBy("salario").count())

    def aggregate_bands(limits: Sequence[float]) -> DataFrame:
        return salary_counts.groupBy(
            salary_band(F.col("salario"), limits=limits).alias("faixa_salario")
        ).agg(
            F.sum("count").alias("n_salaries"),
            (F.sum(F.col("salario") * F.col("count")) / F.sum("count")).alias(
                "salario_medio"
            ),
        )

    limits = list(BAND_LIMITS)
    for _ in range(max_iterations):
        means = {
            band.faixa_salario: band.salario_medio
            for band in aggregate_bands(limits).collect()
        }
        new_limits = [
            (
                (means[lower] + means[upper]) / 2
                if lower in means and upper in means
                else limit
            )
            for lower, upper, limit in zip(BAND_LABELS, BAND_LABELS[1:], limits)
        ]
        if new_limits == limits:
            break
        limits = new_limits

    upper_limits = F.map_from_arrays(F.lit(list(BAND_LABELS)), F.lit([*limits, None]))
    bands = users.sparkSession.range(1).select(
        F.explode(upper_limits).alias("faixa_salario", "upper_limit")
    )
    return bands.join(aggregate_bands(limits), "faixa_salario", "left").fillna(
        0, ["n_salaries"]
    )
