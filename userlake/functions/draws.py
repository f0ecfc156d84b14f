"""Seeded random values derived from row keys, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


class DeterministicRandom:
    """Generates independent random values for rows identified by ``key_columns``.

    Each value is a hash of the seed, the row key and a per-draw ``salt``. Unlike ``rand(seed)``,
    the result does not depend on partitioning, so a retried task produces the same rows.
    """

    def __init__(self, seed: int, *key_columns: str):
        self._seed = seed
        self._identity = key_columns

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._identity)

    def index(self, salt: str, size: int) -> Column:
        """Return a uniform random integer in ``[0, size)``."""
        return F.pmod(self._bits(salt), F.lit(size)).cast("int")

    def between(self, salt: str, min_value: int, max_value: int) -> Column:
        """Return a uniform random integer from ``min_value`` to ``max_value``, inclusive."""
        return self.index(salt, max_value - min_value + 1) + min_value

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Sample uniformly from a small list of literals."""
        return F.lit(list(options))[self.index(salt, len(options))]

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in ``[0, 1)``."""
        return (
            F.shiftrightunsigned(self._bits(salt), 64 - _DOUBLE_PRECISION_BITS)
            / 2.0**_DOUBLE_PRECISION_BITS
        )
