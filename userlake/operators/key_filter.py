"""Bloom filter for pruning rows before a shuffle when their key cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.session import materialize_table

# Filter size in 64-bit words. Caps the broadcast at about 20 MB regardless of the number of keys.
_N_WORDS = 1 << 19


def _word_index(key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(_N_WORDS))


def _bits(key: str) -> Column:
    positions = (
        F.shiftright(F.xxhash64(key), offset).bitwiseAND(63).cast("int")
        for offset in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return first_bit.bitwiseOR(second_bit)


class KeyFilter:
    """A Bloom filter built from the column ``key`` of ``keys_df``. Probe keys must have the same data type.

    There are no false negatives, but false positives increase as the filter fills up, so an exact check must follow.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        words = keys_df.groupBy(_word_index(key).alias("_word")).agg(
            F.bit_or(_bits(key)).alias("_bits")
        )
        self._words = materialize_table(words)

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column ``output_col`` indicating whether the row's ``key`` might be in the filter."""
        might_contain = F.col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
        joined = df.withColumn("_word", _word_index(key)).join(
            F.broadcast(self._words), "_word", "left"
        )
        return joined.select(*df.columns, might_contain.alias(output_col))

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return self.mark(df, key, "_passes").filter("_passes").drop("_passes")
