"""Lists of names, email domains and cities used to generate synthetic users."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.functions.draws import DeterministicRandom
from userlake.functions.text import fold
from userlake.operators.ordered import with_window_measures, sum_before
from userlake.operators.skew import NO_HOT_KEYS, find_hot_keys
from userlake.sources.tables import read_table

_VOCABULARY_KINDS = ("given_name", "family_name", "mail_domain")

# Broadcast the lookup table up to this size. Larger tables use a shuffle join on uniformly sampled keys.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 64


class WordLists:
    """A single lookup table of all word lists, sampled by random index so that every join reuses one broadcast.

    ``vocabulary`` supplies one list per ``kind`` plus a ``<kind>_ascii`` variant containing only
    lowercase ASCII letters. ``cities`` supplies ``city_name`` and ``city_label`` (``Name/ST``).
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        cities: DataFrame,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        ascii_word = F.coalesce(
            F.nullif(F.regexp_replace(fold(F.col("word")), "[^a-z]", ""), F.lit("")),
            F.lit("x"),
        )
        word_variants = F.create_map(
            "kind", "word", F.concat("kind", F.lit("_ascii")), ascii_word
        )
        city_label = F.concat_ws("/", "city_name", "state_code")
        city_variants = F.create_map(
            F.lit("city_name"), "city_name", F.lit("city_label"), city_label
        )
        entries = (
            vocabulary.filter(F.col("kind").isin(*_VOCABULARY_KINDS))
            .select(
                F.col("word_id").alias("entry_id"),
                F.explode(word_variants).alias("kind", "word"),
            )
            .union(cities.select("city_id", F.explode(city_variants)))
        )

        n_bytes = F.sum(F.octet_length("word") + _BYTES_PER_ENTRY).alias("n_bytes")
        list_stats = (
            entries.groupBy("kind").agg(F.count("*").alias("size"), n_bytes).collect()
        )
        self._sizes = {row.kind: row.size for row in list_stats}
        self._starts = dict(
            zip(self._sizes, itertools.accumulate(self._sizes.values(), initial=0))
        )
        can_broadcast = sum(row.n_bytes for row in list_stats) <= broadcast_bytes

        list_offset = F.map_from_arrays(
            F.lit(list(self._starts)), F.lit(list(self._starts.values()))
        )[F.col("kind")]
        hot_keys = NO_HOT_KEYS if can_broadcast else find_hot_keys(entries, ["kind"])
        ranked = with_window_measures(
            entries, ["kind"], ["entry_id"], {"place": sum_before(F.lit(1))}, hot_keys
        )
        lookup = ranked.select((list_offset + F.col("place")).alias("_entry"), "word")
        self._entries = F.broadcast(lookup) if can_broadcast else lookup

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "WordLists":
        """Load the word lists from the ``vocabulary`` and ``cities`` tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "vocabulary"),
            read_table(spark, data_dir, "cities"),
        )

    def draw(
        self, rows: DataFrame, rng: DeterministicRandom, **kind_by_column: str
    ) -> DataFrame:
        """For each ``column=kind`` argument, add a column sampled uniformly from that kind's word list."""
        for column, kind in kind_by_column.items():
            if kind not in self._sizes:
                raise ValueError(f"there is no {kind} to draw from")
            with_join_key = rows.withColumn(
                "_entry",
                rng.index(column, self._sizes[kind]).cast("long") + self._starts[kind],
            )
            rows = with_join_key.join(
                self._entries.withColumnRenamed("word", column), "_entry", "left"
            )
        return rows.drop("_entry")
