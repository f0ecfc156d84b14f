"""Account observations extracted from records, with names normalized to two spell-corrected tokens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.functions.dates import parse_timestamp
from userlake.functions.text import city_name_key, fold, mail_address
from userlake.operators.edit_distance import EDIT_KEY, generate_one_edit_keys
from userlake.operators.key_filter import KeyFilter
from userlake.operators.skew import find_hot_keys, lookup, reduce_groups
from userlake.session import materialize_table, spread

# A word is treated as a typo if a similar word is at least this many times as frequent.
_TYPO_RATIO = 10
# Lower threshold for words used by only one account.
_TYPO_RATIO_OF_SINGLE_USE = 3


def tokenize_name(name: Column) -> Column:
    """Split a name into normalized tokens, given name first. Drop titles and quoted nicknames but keep initials."""
    cleaned = F.regexp_replace(fold(name), r'"[^"]*"|\b\p{L}{2,4}\.', " ")
    given_first = F.regexp_replace(cleaned, r"(?s)^([^,]*),(.*)", "$2 $1")
    return F.regexp_extract_all(given_first, F.lit(r"[\p{L}\p{N}]+"), 0)


def learn_spellings(occurrences: DataFrame) -> DataFrame:
    """Return the likely ``spelling`` and an ``is_rare`` flag for each ``word``, given one row per occurrence.

    Two words are similar if they match after deleting at most one character from each. A word is corrected to
    its most frequent similar word if that word is far more frequent. Initials are never corrected.
    """
    words = materialize_table(
        occurrences.groupBy("word").count().withColumn("word_id", F.xxhash64("word"))
    )
    keys = generate_one_edit_keys(
        words.filter(F.length("word") > 1), "word", ["word_id", "count"]
    )
    # Words are distinct, so the window partition size is bounded by the alphabet size and word length.
    most_frequent = F.max(F.struct("count", "word_id")).over(
        Window.partitionBy(*EDIT_KEY)
    )
    min_ratio = F.when(F.col("count") == 1, _TYPO_RATIO_OF_SINGLE_USE).otherwise(
        _TYPO_RATIO
    )
    typos = (
        keys.filter(F.col("role") != "gap")
        .withColumn("leader", most_frequent)
        .groupBy("word_id", "count")
        .agg(F.max("leader").alias("leader"))
        .filter(F.col("leader.count") >= min_ratio * F.col("count"))
        .select("word_id", F.col("leader.word_id").alias("leader_id"))
    )
    corrections = typos.join(
        words.select("word_id", "word").toDF("leader_id", "correction"), "leader_id"
    )
    is_rare = (F.col("count") == 1) & F.col("correction").isNull()
    return words.join(corrections, "word_id", "left").select(
        "word",
        F.coalesce("correction", "word").alias("spelling"),
        is_rare.alias("is_rare"),
    )


def _words_by_account(names: DataFrame) -> DataFrame:
    """Return one row per account and distinct ``word``, plus one null-word row per account.

    For accounts with no name, the null-word row carries the account ID in ``nameless_id``.
    """
    words = names.withColumn("word", F.explode(F.array("given", "family", F.lit(None))))
    return (
        words.groupBy("id", "word")
        .agg(F.when(F.count("given") == 0, F.col("id")).alias("nameless_id"))
        .drop("id")
    )


def extract_observations(records: DataFrame) -> tuple[DataFrame, int]:
    """Return the observations in ``records`` and the number of distinct accounts.

    An observation is a record's ``id``, ``given``, ``family``, ``has_rare_word``, ``address``, ``city`` and
    ``signed_up``. Single-word names have an empty ``family``. Both name parts are empty only if the account has
    no name in any record; other records without a name are dropped. The result is read from materialized tables
    without a shuffle.
    """
    words = F.col("words")
    observations = materialize_table(
        spread(
            records.filter(F.col("id").isNotNull()).select(
                "id", "nome", "email", "cidade", "data_cadastro"
            ),
            "id",
        )
        .withColumn("words", tokenize_name(F.col("nome")))
        .select(
            "id",
            F.get(words, 0).alias("given"),
            F.when(F.size(words) > 1, F.element_at(words, -1)).alias("family"),
            F.lit(False).alias("has_rare_word"),
            mail_address(F.col("email")).alias("address"),
            F.nullif(city_name_key(F.col("cidade")), F.lit("")).alias("city"),
            F.unix_seconds(parse_timestamp(F.col("data_cadastro"))).alias("signed_up"),
        )
        # Sorting by name greatly improves compression of this table and its downstream shuffles.
        .sortWithinPartitions("family", "given", "id")
    )
    names = observations.select("id", "given", "family")
    account_words = materialize_table(
        reduce_groups(names, "id", _words_by_account, observations.count(), fan_out=3)
    )
    n_accounts = account_words.filter(F.col("word").isNull()).count()
    unnamed_ids = account_words.select(F.col("nameless_id").alias("id")).dropna()
    unnamed = lookup(observations.filter(F.col("given").isNull()), unnamed_ids, ["id"])

    named = observations.filter(F.col("given").isNotNull())
    occurrences = account_words.select("word").dropna()
    is_typo_or_rare = (F.col("spelling") != F.col("word")) | F.col("is_rare")
    spellings = materialize_table(learn_spellings(occurrences).filter(is_typo_or_rare))

    # Most names contain only common words, so they need no correction and can skip the join.
    bloom_filter = KeyFilter(spellings, "word")
    flagged = bloom_filter.mark(
        bloom_filter.mark(named, "given", "odd_given"), "family", "odd_family"
    )
    is_candidate = F.col("odd_given") | F.col("odd_family")
    unchanged, candidates = (
        flagged.filter(cond).select(named.columns)
        for cond in (~is_candidate, is_candidate)
    )
    corrected_and_unnamed = materialize_table(
        _correct_spellings(candidates, spellings).unionByName(unnamed)
    )
    return (
        unchanged.unionByName(corrected_and_unnamed).fillna("", ["given", "family"]),
        n_accounts,
    )


def _correct_spellings(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace given and family names with their matches in ``spellings`` and update ``has_rare_word``."""
    df = materialize_table(df)
    n_rows = df.count()
    for part, hot_keys in {
        part: find_hot_keys(df, [part], n_rows) for part in ("given", "family")
    }.items():
        updates = {
            part: F.coalesce("spelling", part),
            "has_rare_word": F.greatest("has_rare_word", "is_rare"),
        }
        df = lookup(
            df, spellings.withColumnRenamed("word", part), [part], "left", hot_keys
        ).withColumns(updates)
        df = df.drop("spelling", "is_rare")
    return df
