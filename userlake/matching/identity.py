"""Entity resolution: link accounts that belong to the same person and merge them into golden records.

Candidate pairs come from sorted-neighbourhood blocking: account observations are grouped by each blocking key
and sorted so that likely duplicates are adjacent. Only adjacent rows are compared, on name, address, city and
sign-up time, so the cost is linear in the number of records and block sizes need no cap.

A pair is linked if unrelated people are unlikely to agree as closely by chance. Shared attributes alone are
not enough, because household members share them too: the names must also be compatible. The matching model is
learned from the records without labels:

* which rare words are misspellings of common given and family names,
* the frequency of each name, address and (city, day) combination,
* how often each agreement pattern comes from a true duplicate account.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions.dates import SECONDS_PER_DAY, parse_timestamp
from userlake.functions.salary import is_finite
from userlake.functions.text import clean_name, mail_address, state_code
from userlake.matching.addresses import assign_account_groups
from userlake.matching.sightings import extract_observations
from userlake.operators.key_filter import KeyFilter
from userlake.operators.ordered import next_row, with_window_measures
from userlake.operators.records import RECORD_ORDER
from userlake.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    partition_by_key,
    lookup,
    reduce_groups,
)
from userlake.session import materialize_table
from userlake.sources.lake import Lake

log = logging.getLogger(__name__)

PERSONS = "persons"
PERSON_ACCOUNTS = "person_accounts"

MIN_PROBABILITY = 0.8

# Smoothing pseudo-count added to the account total, so that a small table does not inflate name frequencies.
_UNSEEN_ACCOUNTS = 1000

# Probability that two people with the same name have addresses differing by a single non-digit character.
_SIMILAR_ADDRESS_PROBABILITY = 1e-4

_MINUTES_APART = 10

_EM_ITERATIONS = 100


def _full_name(observation: Column) -> Column:
    return F.concat(observation.given, observation.family)


def _name_signature(observation: Column) -> Column:
    """Hash the name's sorted characters, so that joining or reordering its words gives the same signature."""
    return F.xxhash64(
        F.lit("letters"), F.sort_array(F.split(_full_name(observation), ""))
    )


def _initial_surname_key(observation: Column) -> Column:
    return F.xxhash64(
        F.lit("initial"), F.left(observation.given, F.lit(1)), observation.family
    )


def _address_key(observation: Column) -> Column:
    return F.when(
        observation.address.isNotNull(),
        F.xxhash64(F.lit("address"), observation.address),
    )


def _city_day_key(observation: Column) -> Column:
    return F.xxhash64(
        F.lit("city"),
        observation.city,
        F.floor(observation.signed_up / SECONDS_PER_DAY),
    )


def _count_by_mailbox(observations: DataFrame, n_observations: int) -> DataFrame:
    """Return a partial ``count`` per mailbox for each name and address ``trait``. ``is_address`` flags the latter.

    Names are counted by distinct address, so one person's many accounts do not inflate a name's frequency. Addresses
    are counted by distinct account and dropped if they have only one. All counts share a single shuffle by mailbox.
    """
    a = F.col("a")
    mailbox = F.col("mailbox")
    name = F.struct("given", "family")
    trait_holders = [
        (_name_signature(name), mailbox),
        (_initial_surname_key(name), mailbox),
        (mailbox, F.col("id")),
    ]
    entries = F.array(
        *(
            F.struct(trait.alias("trait"), holder.alias("holder"))
            for trait, holder in trait_holders
        )
    )

    def count_traits(df: DataFrame) -> DataFrame:
        return (
            df.select(mailbox, F.inline(entries))
            .distinct()
            .groupBy(mailbox, "trait")
            .count()
        )

    accounts = observations.select(
        F.coalesce(_address_key(a), a.id).alias("mailbox"),
        "a.id",
        "a.given",
        "a.family",
    )
    counts = reduce_groups(
        accounts, "mailbox", count_traits, n_observations, len(trait_holders)
    )
    counts = counts.select(
        "trait", "count", (F.col("trait") == mailbox).alias("is_address")
    )
    return counts.filter(~F.col("is_address") | (F.col("count") > 1))


def _count_trait_frequencies(
    pair_traits: DataFrame,
    observations: DataFrame,
    n_observations: int,
    mailbox_counts: DataFrame,
) -> DataFrame:
    """Return the frequency of each ``trait`` in ``pair_traits``, if above two. A few other traits may be included."""
    a = F.col("a")
    trait_filter = KeyFilter(pair_traits, "trait")
    signups = trait_filter.keep(
        observations.select(_city_day_key(a).alias("trait"), "a.id"), "trait"
    )
    city_day_counts = reduce_groups(
        signups,
        "trait",
        lambda df: df.distinct().groupBy("trait").count(),
        n_observations,
    )
    name_address_counts = (
        trait_filter.keep(mailbox_counts, "trait")
        .groupBy("trait")
        .agg(F.sum("count").alias("count"))
    )
    return materialize_table(
        city_day_counts.union(name_address_counts).filter("count > 2")
    )


def _build_candidate_pairs(
    observations: DataFrame, n_observations: int, shared_addresses: DataFrame
) -> DataFrame:
    """Pair each observation ``a`` with the next observation ``b`` in each of its blocks."""
    a = F.col("a")
    by_name = observations.withColumn("block", _name_signature(a))
    by_address = observations.withColumn("block", _address_key(a)).filter(
        a.address.isNotNull()
    )
    # Most addresses belong to a single account and cannot produce a pair, so filter them out early.
    by_address = materialize_table(
        KeyFilter(shared_addresses, "trait").keep(by_address, "block")
    )
    name_pairs = _pair_neighbours_in_blocks(
        by_name, n_observations, a.address, F.reverse(a.address)
    )
    address_pairs = _pair_neighbours_in_blocks(
        by_address, by_address.count(), _full_name(a), F.concat(a.family, a.given)
    )
    return name_pairs.union(address_pairs)


def _pair_neighbours_in_blocks(
    observations: DataFrame, n_observations: int, *sort_keys: Column
) -> DataFrame:
    """Pair adjacent rows in each ``block``, with one pass per sort key and one by sign-up time within each city.

    All passes share a single shuffle of the block.
    """
    a = F.col("a")
    passes = [*((F.lit(""), sort_key) for sort_key in sort_keys), (a.city, F.lit(""))]
    pass_keys = [
        F.struct(
            F.when(scope.isNotNull(), F.xxhash64("block", F.lit(n), scope)).alias(
                "pass"
            ),
            sort_key.alias("order"),
        )
        for n, (scope, sort_key) in enumerate(passes)
    ]
    tiebreaker = F.xxhash64(
        a.family, a.given, a.id, a.has_rare_word, a.address, a.city, a.signed_up
    )

    def pair_adjacent_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        exploded = (
            df.distinct()
            .select(
                a,
                "block",
                F.inline(F.array(*pass_keys)),
                a.signed_up.alias("time"),
                tiebreaker.alias("tie"),
            )
            .filter(F.col("pass").isNotNull())
        )
        with_next = with_window_measures(
            exploded,
            ["pass", "block"],
            ["order", "time", "tie"],
            {"next": next_row("a")},
            hot_keys,
        )
        return with_next.select(a, F.col("next.a").alias("b")).filter(
            F.col("a.id") != F.col("b.id")
        )

    partitioned, hot_keys = partition_by_key(
        observations, "block", n_observations, len(passes)
    )
    pairs = pair_adjacent_rows(partitioned, NO_HOT_KEYS)
    return (
        pairs.union(
            pair_adjacent_rows(observations.filter(hot_keys.condition()), hot_keys)
        )
        if hot_keys
        else pairs
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that may be the same person, with their agreement pattern (``kind``) and shared ``traits``."""
    a, b = F.col("a"), F.col("b")

    def is_one_edit_apart(left: Column, right: Column) -> Column:
        return F.levenshtein(left, right, 1) == 1

    def extract_digits(observation: Column) -> Column:
        return F.regexp_replace(observation.address, r"\D", "")

    name_variants = (
        F.array(_full_name(side), F.concat(side.family, side.given)) for side in (a, b)
    )
    name = (
        F.when((a.given == "") | (b.given == ""), "no name")
        .when(F.arrays_overlap(*name_variants), "same name")
        .when(
            (_initial_surname_key(a) == _initial_surname_key(b))
            & (F.least(F.length(a.given), F.length(b.given)) == 1),
            "initial",
        )
        # If both spellings are common, such as Mario and Maria, treat them as different names rather than a typo.
        .when(
            (a.has_rare_word | b.has_rare_word)
            & is_one_edit_apart(_full_name(a), _full_name(b)),
            "similar name",
        )
    )
    is_similar_address = is_one_edit_apart(a.address, b.address) & (
        extract_digits(a) == extract_digits(b)
    )
    address = F.when(a.address == b.address, "same address").when(
        is_similar_address, "similar address"
    )
    gap_seconds = F.when(a.city == b.city, F.abs(a.signed_up - b.signed_up))
    have_time_of_day = (a.signed_up % SECONDS_PER_DAY != 0) & (
        b.signed_up % SECONDS_PER_DAY != 0
    )
    time = F.when(
        (gap_seconds <= 60 * _MINUTES_APART) & have_time_of_day, "city and minutes"
    )
    time = time.when(gap_seconds < SECONDS_PER_DAY, "city and day")
    compared = (
        pairs.withColumn("name", name)
        .dropna(subset="name")
        .withColumns({"address": address, "time": time})
    )

    name = F.col("name")
    address = F.col("address")
    time = F.col("time")
    has_enough_evidence = (
        F.when(name == "same name", address.isNotNull() | time.isNotNull())
        .when(name == "no name", (address == "same address") & time.isNotNull())
        .otherwise(address == "same address")
    )
    name_trait = (
        F.when(name == "initial", _initial_surname_key(a))
        .when(b.given == "", _name_signature(b))
        .otherwise(_name_signature(a))
    )
    address_trait = F.when(address == "same address", _address_key(a))
    traits = F.array(
        name_trait, address_trait, F.when(time.isNotNull(), _city_day_key(a))
    )
    window_days = F.when(
        time == "city and minutes", 2 * 60 * _MINUTES_APART / SECONDS_PER_DAY
    ).when(time.isNotNull(), 2)
    similar_address_factor = F.when(
        address == "similar address", _SIMILAR_ADDRESS_PROBABILITY
    )
    return compared.filter(has_enough_evidence).select(
        F.greatest(a.id, b.id).alias("a"),
        F.least(a.id, b.id).alias("b"),
        F.concat_ws(", ", name, address, time).alias("kind"),
        F.array_compact(traits).alias("traits"),
        (window_days.otherwise(1) * similar_address_factor.otherwise(1)).alias(
            "factor"
        ),
    )


def _with_random_match_probability(
    pair_traits: DataFrame, trait_counts: DataFrame, n_accounts: int
) -> DataFrame:
    """Compute ``chance``, the probability of an equally close random match, from one row per agreement and trait."""
    with_counts = lookup(pair_traits, trait_counts, ["trait"], "left")
    frequency = F.coalesce(F.col("count") - 1, F.lit(1)) / (
        n_accounts + _UNSEEN_ACCOUNTS
    )
    expected_matches = (
        (n_accounts + _UNSEEN_ACCOUNTS) * F.col("factor") * F.product(frequency)
    )
    scored = with_counts.groupBy(pair_traits.drop("trait").columns).agg(
        (-F.expm1(-expected_matches)).alias("chance")
    )
    return scored.groupBy("a", "b", "kind").agg(F.min("chance").alias("chance"))


def _link_probability(
    prior: Column | float, random_match_prob: Column | np.ndarray
) -> Column | np.ndarray:
    """Apply Bayes' rule to get the match probability from the prior duplicate rate and random match probability."""
    return prior / (prior + (1 - prior) * random_match_prob)


def _estimate_duplicate_rates(
    candidates: DataFrame, n_accounts: int
) -> dict[str, float]:
    """Estimate the fraction of accounts with a true duplicate per agreement pattern, by expectation-maximisation."""
    # Round log probabilities to one decimal place, which leaves at most a few hundred buckets per pattern.
    bucket = F.exp(F.round(F.log("chance"), 1))
    histogram = sorted(
        candidates.groupBy("kind", bucket).agg(2 * F.count("*")).collect()
    )
    rates = {}
    for kind in sorted({row.kind for row in histogram}):
        random_match_probs, counts = np.array(
            [row[1:] for row in histogram if row.kind == kind]
        ).T
        rate = 0.5
        for _ in range(_EM_ITERATIONS):
            rate = min(
                float(counts @ _link_probability(rate, random_match_probs))
                / n_accounts,
                0.5,
            )
        rates[kind] = rate
    log.info("learned shares of accounts with a double: %s", rates)
    return rates


def link_accounts(
    records: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return links ``(a, b)`` between accounts of the same person, with the agreement ``kind`` and ``probability``."""
    extracted, n_accounts = extract_observations(records)
    observations = extracted.select(F.struct("*").alias("a"))
    n_observations = extracted.count()
    mailbox_counts = materialize_table(_count_by_mailbox(observations, n_observations))
    pairs = _build_candidate_pairs(
        observations, n_observations, mailbox_counts.filter("is_address")
    )
    pair_traits = materialize_table(_compare_pairs(pairs).distinct()).withColumn(
        "trait", F.explode("traits")
    )
    trait_counts = _count_trait_frequencies(
        pair_traits, observations, n_observations, mailbox_counts
    )
    candidates = materialize_table(
        _with_random_match_probability(pair_traits, trait_counts, n_accounts)
    )

    rates = _estimate_duplicate_rates(candidates, n_accounts)
    rate = F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in rates.items()),
        F.lit(0.0)
    )
    links = candidates.select(
        "a", "b", "kind", _link_probability(rate, F.col("chance")).alias("probability")
    )
    return links.filter(F.col("probability") >= min_probability)


def build_golden_records(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one record per person from the latest valid value of each column and the earliest sign-up time."""

    def latest_non_null(value: Column, *priority_keys: Column) -> Column:
        return F.max_by(
            value, F.when(value.isNotNull(), F.struct(*priority_keys, *RECORD_ORDER))
        )

    salary = F.col("salario")
    cleaned = records.filter(F.col("id").isNotNull()).withColumns(
        {
            "nome": F.nullif(
                F.trim(F.regexp_replace("nome", r"[\s\h]+", " ")), F.lit("")
            ),
            "email": mail_address(F.col("email")),
            "cidade": F.nullif(F.trim("cidade"), F.lit("")),
            "salario": F.when(is_finite(salary) & (salary > 0), salary),
            "data_cadastro": parse_timestamp(F.col("data_cadastro")),
        }
    )
    agg_exprs = [
        clean_name(latest_non_null(F.col("nome"))).alias("nome"),
        latest_non_null(F.col("email")).alias("email"),
        latest_non_null(F.col("cidade"), state_code(F.col("cidade")) != "").alias(
            "cidade"
        ),
        latest_non_null(salary).alias("salario"),
        F.min("data_cadastro").alias("data_cadastro"),
    ]
    # The first shuffle co-locates the records of single-account persons; only multi-account persons need a second.
    partitioned, hot_keys = partition_by_key(cleaned, "id", records.count())
    joined = partitioned.join(accounts, "id")
    is_single_account = F.col("n_accounts") == 1
    singletons = (
        joined.filter(is_single_account)
        .groupBy("id", "person_id", "n_accounts")
        .agg(*agg_exprs)
        .drop("id")
    )
    remaining = joined.filter(~is_single_account)
    if hot_keys:
        is_hot = hot_keys.condition()
        remaining = remaining.unionByName(
            cleaned.filter(is_hot).join(F.broadcast(accounts.filter(is_hot)), "id")
        )
    return singletons.unionByName(
        remaining.groupBy("person_id", "n_accounts").agg(*agg_exprs)
    )


def join_accounts_to_persons(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Join each account ``id`` to its person's golden record, given the tables from :func:`resolve_identities`."""
    # person_id is one of the person's account ids, so only their other accounts need a join.
    secondary_accounts = accounts.filter(F.col("id") != F.col("person_id")).select(
        "id", "person_id"
    )
    joined = lookup(
        secondary_accounts, persons.filter(F.col("n_accounts") > 1), ["person_id"]
    )
    return persons.select(F.col("person_id").alias("id"), "*").unionByName(joined)


def resolve_identities(
    records: DataFrame, lake: Lake, min_probability: float = MIN_PROBABILITY
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the account-to-person mapping and golden records. ``person_id`` is the lowest account id."""
    clusters = assign_account_groups(records, link_accounts(records, min_probability))
    accounts = lake.publish(
        PERSON_ACCOUNTS, clusters.toDF("id", "person_id", "n_accounts")
    )
    return accounts, lake.publish(PERSONS, build_golden_records(records, accounts))
