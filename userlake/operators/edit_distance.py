"""Edit-distance string matching using equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDIT_KEY = ("key_high", "key_low")


def generate_one_edit_keys(
    df: DataFrame, text_col: str, id_cols: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Generate 128-bit blocking keys shared by non-empty strings that are one edit apart within a ``scope``.

    ``id_cols`` must uniquely identify each row. They are returned with ``EDIT_KEY`` and the key's ``role``:

    * ``whole``: the full string, which matches the ``shortened`` keys of longer strings;
    * ``shortened``: the string with one code point deleted, which matches the ``whole`` key of the result;
    * ``gap``: the string with one position masked, which matches strings that differ only at that position.

    A string's key is the XOR of the hashes of its (position, character) pairs. Prefix XORs give each
    additional key in constant time, so the cost is linear in the string length.
    """
    position = F.col("position")
    character = F.col("character")
    window = Window.partitionBy(*id_cols).orderBy("position")
    prefix, full = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )

    def build_role_keys(key: str) -> Column:
        char_hash, shifted_hash = (
            F.xxhash64(F.lit(key), pos, character) for pos in (position, position - 1)
        )
        whole = F.bit_xor(char_hash).over(full)
        suffix_hash = (
            F.bit_xor(shifted_hash)
            .over(full)
            .bitwiseXOR(F.bit_xor(shifted_hash).over(prefix))
        )
        shortened = (
            F.bit_xor(char_hash)
            .over(prefix)
            .bitwiseXOR(char_hash)
            .bitwiseXOR(suffix_hash)
        )
        gap = whole.bitwiseXOR(char_hash).bitwiseXOR(F.xxhash64(F.lit(key), position))
        return F.array(
            *(variant.bitwiseXOR(F.col(key)) for variant in (whole, shortened, gap))
        )

    # Deleting any character in a run of identical characters gives the same string, so emit that key only once.
    is_run_start = ~character.eqNullSafe(F.lag(character).over(window))
    roles = F.array(
        F.when(position == 0, "whole"), F.when(is_run_start, "shortened"), F.lit("gap")
    )
    scope_hashes = (F.xxhash64(F.lit(key), *scope).alias(key) for key in EDIT_KEY)
    return (
        df.select(*id_cols, *scope_hashes, text_col)
        .select(
            *id_cols,
            *EDIT_KEY,
            F.posexplode(F.split(text_col, "")).alias("position", "character")
        )
        .select(
            *id_cols,
            roles.alias("role"),
            *(build_role_keys(key).alias(key) for key in EDIT_KEY)
        )
        .select(*id_cols, F.inline(F.arrays_zip("role", *EDIT_KEY)))
        .filter(F.col("role").isNotNull())
    )


def fuzzy_join(
    queries: DataFrame,
    query_col: str,
    entries: DataFrame,
    entry_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows whose strings are within ``max_distance`` edits, adding their Levenshtein ``distance``.

    Each entry is split into ``max_distance + 1`` segments. In any match, at least one segment is unchanged
    and its shift is bounded (Li et al., "Pass-Join", VLDB 2012), so each query probes a fixed number of
    substrings regardless of its length. Results are not deduplicated: a pair appears once per shared segment.
    """
    n_segments = max_distance + 1

    def hash_segment(
        text_col: str, entry_length: Column, segment_idx: Column, shift: Column
    ) -> Column:
        start, end = (
            F.floor(entry_length * i / n_segments).cast("int")
            for i in (segment_idx, segment_idx + 1)
        )
        return F.xxhash64(
            entry_length,
            segment_idx,
            F.substr(text_col, start + shift + 1, end - start),
        )

    probes = [
        [length_diff, segment_idx, shift]
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_idx in range(n_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_distance - segment_idx
    ]
    length_diff, segment_idx, shift = (F.col("_signature")[i] for i in range(3))
    query_signatures = queries.withColumn(
        "_signature", F.explode(F.lit(probes))
    ).withColumn(
        "_signature",
        hash_segment(query_col, F.length(query_col) - length_diff, segment_idx, shift),
    )
    entry_signatures = entries.withColumn(
        "_signature", F.explode(F.lit(list(range(n_segments))))
    ).withColumn(
        "_signature",
        hash_segment(entry_col, F.length(entry_col), F.col("_signature"), F.lit(0)),
    )
    return (
        query_signatures.join(entry_signatures, "_signature")
        .drop("_signature")
        .withColumn("distance", F.levenshtein(query_col, entry_col, max_distance))
        .filter(F.col("distance") >= 0)
    )
