"""Cluster cities by user count and mean salary, the two axes of the dashboard's city chart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.defaults import SEED
from userlake.operators.kmeans import kmeans_labels
from userlake.reports.cities import city_stats
from userlake.session import materialize

N_SEGMENTS = 5


def segment_cities(
    users: DataFrame, n_segments: int = N_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Assign a ``segment`` to each city with salary data, numbering segments by ascending mean salary.

    User count is log-transformed, and both features are standardized to give them equal weight.
    """
    cities = materialize(city_stats(users).filter(F.col("salario_medio").isNotNull()))
    # Scale by the maximum absolute salary so that squaring cannot overflow.
    (max_abs_salary,) = cities.agg(F.max(F.abs("salario_medio"))).first()
    axes = {
        "x": F.log1p("total_usuarios"),
        "y": F.col("salario_medio") / (max_abs_salary or 1),
    }
    moments = cities.select(
        [
            F.array(F.avg(axes[name]), F.stddev_pop(axes[name])).alias(name)
            for name in axes
        ]
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = moments[name]
        return (axes[name] - mean) / stddev if stddev else F.lit(0.0)

    points = cities.withColumns({name: standardize(name) for name in axes})
    segment = kmeans_labels(points, n_segments, seed)
    return points.select(
        "cidade", "total_usuarios", "salario_medio", segment.alias("segment")
    )
