"""Salary banding, non-finite value handling and currency formatting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary bands in ascending order, with inclusive upper bounds in BRL. The last band is unbounded.
BAND_LABELS = ("Baixo", "Médio", "Alto", "Muito Alto")
BAND_LIMITS = (3000.0, 6000.0, 10000.0)

CURRENCY_PREFIX = "R$ "

# Scaling down by a power of two prevents salary sums from overflowing without losing precision.
_OVERFLOW_SCALE = 2.0**64


def is_finite(amount: Column) -> Column:
    """Return false for NaN and infinite values. Uses two comparisons to allow Parquet predicate pushdown."""
    return (amount > -math.inf) & (amount < math.inf)


def finite_or_null(amount: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(amount), amount)


def is_missing(amount: Column) -> Column:
    """Return true for null and NaN."""
    return amount.isNull() | F.isnan(amount)


def salary_band(
    amount: Column,
    missing_label: str = BAND_LABELS[-1],
    limits: Sequence[float] = BAND_LIMITS,
) -> Column:
    """Return the first band whose upper bound is at least ``amount``.

    Missing salaries default to the top band, as consumers of the silver table expect.
    Pass ``missing_label`` to label those rows separately.
    """
    band = F.when(is_missing(amount), missing_label)
    for label, limit in zip(BAND_LABELS, limits):
        band = band.when(amount <= limit, label)
    return band.otherwise(BAND_LABELS[-1])


def format_currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``R$ 1,234.50``, using half-even rounding."""
    return F.concat(F.lit(CURRENCY_PREFIX), F.format_number(amount, 2))


def mean_salary() -> Column:
    """Return the mean of the finite ``salario`` values, aliased as ``salario_medio``."""
    return (
        F.avg(finite_or_null(F.col("salario")) * (1 / _OVERFLOW_SCALE))
        * _OVERFLOW_SCALE
    ).alias("salario_medio")


def salary_aggregates() -> list[Column]:
    """Return the ``salario_medio``, ``salario_max`` and ``salario_min`` aggregates over finite salaries."""
    amount = finite_or_null(F.col("salario"))
    return [
        mean_salary(),
        F.max(amount).alias("salario_max"),
        F.min(amount).alias("salario_min"),
    ]
