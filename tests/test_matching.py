"""Tests for account matching against known ground truth. All people and email addresses are synthetic."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    connect_duckdb,
    edit_distance,
    create_input_df,
    raw_user,
    collect_sorted_rows,
    parse_utc,
)
from userlake.matching.addresses import cluster_linked_accounts
from userlake.matching.double_signups import find_duplicate_signups
from userlake.matching.identity import MIN_PROBABILITY, resolve_identities
from userlake.registry import QUERIES


@pytest.mark.parametrize("longest", [2, 7])
def test_duplicate_signups_match_brute_force_comparison(spark, as_if_large, longest):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("aAé🌻", k=rng.randint(1, longest))) for _ in range(400)
    ]
    expected = []
    for user_id, name in enumerate(names):
        if earlier_matches := [
            other_id
            for other_id in range(user_id)
            if edit_distance(name.lower(), names[other_id].lower()) <= 1
        ]:
            expected.append((user_id, earlier_matches[0], len(earlier_matches)))
    records = create_input_df(
        spark,
        "raw_users",
        [raw_user(user_id, nome=name) for user_id, name in enumerate(names)],
    )
    assert sorted(find_duplicate_signups(records).collect()) == expected


def test_counts_matches_for_hot_name_without_pair_explosion(spark):
    constant_cols = {
        name: F.lit(value)
        for name, value in raw_user(0, nome="Ana").items()
        if name != "id"
    }
    matches = find_duplicate_signups(
        spark.range(80_000).withColumns(constant_cols | {"record_id": F.col("id")})
    )
    matches_all_earlier = F.every(F.col("n_matches") == F.col("id"))
    assert matches.agg(
        F.count("*"), F.max("first_id"), matches_all_earlier
    ).first() == (79_999, 0, True)


def test_very_long_names_are_matched_in_linear_time(spark):
    name = "".join(random.Random(0).choices("abé", k=150_000))
    names = [name, name[:70_000] + name[70_001:], name[:-2] + "xx"]
    records = create_input_df(
        spark,
        "raw_users",
        [raw_user(user_id, nome=name) for user_id, name in enumerate(names)],
    )
    assert find_duplicate_signups(records).collect() == [(1, 0, 1)]


def test_email_shared_by_more_than_fifty_accounts_creates_no_links(spark):
    records = [
        raw_user(i, email="fifty@mail.example" if i < 50 else "more@mail.example")
        for i in range(101)
    ]
    clusters = sorted(
        cluster_linked_accounts(create_input_df(spark, "raw_users", records)).collect()
    )
    assert clusters == [(i, 0, 50) if i < 50 else (i, i, 1) for i in range(101)]


NOISE_TYPES = [
    "title",
    "comma",
    "typo",
    "joined",
    "swapped",
    "initial",
    "no name",
    "address typo",
    "across midnight",
]


def generate_population(rng, n_people):
    """Return records that include duplicates and similar non-matches, and the noise type of each true duplicate pair."""
    syllables = [
        consonant + vowel for consonant in "bcdfglmnprstv" for vowel in "aeiouãé"
    ]
    given_name_stems, family_names, cities = (
        ["".join(rng.choices(syllables, k=4)).title() for _ in range(size)]
        for size in (60, 80, 40)
    )
    # Map each given name to one that differs only in the last letter, e.g. Mario and Maria.
    similar_names = {
        name + suffix: name + other
        for name in given_name_stems
        for suffix, other in ("ao", "oa")
    }
    ids = iter(rng.sample(range(10**6), 3 * n_people))
    records = []
    true_pairs = {}

    def add_account(name, email, city, signed_up_at):
        records.append(
            raw_user(
                next(ids),
                nome=name,
                email=email,
                cidade=city,
                data_cadastro=signed_up_at.isoformat(),
            )
        )
        return records[-1]["id"]

    def inject_typo(word):
        pos = rng.randrange(len(word))
        return f"{word[:pos]}w{word[pos + 1 :]}"

    for person_idx in range(n_people):
        first, last, city = (
            rng.choice(list(similar_names)),
            rng.choice(family_names),
            rng.choice(cities[: rng.choice([1, 40, 40])]),
        )
        name, email = f"{first} {last}", f"{last}{person_idx}@mail.example"
        signed_up_at = parse_utc("2023-01-01") + timedelta(minutes=rng.randrange(10**6))
        scenario = rng.choice(
            ["double", "double", "relative", "near-namesake", "placeholder"]
            + [None] * 7
        )
        noise_type = None
        if (
            scenario == "double"
            and (noise_type := rng.choice(NOISE_TYPES)) == "across midnight"
        ):
            signed_up_at = signed_up_at.replace(hour=23, minute=59)
        second_signup_at = signed_up_at + timedelta(minutes=2)
        original_id = add_account(
            name,
            "none@mail.example" if scenario == "placeholder" else email,
            f"{city}/SP",
            signed_up_at,
        )
        same_email_city_time = (email, f"{city.upper()} - SP", second_signup_at)
        same_city_time = (f"other{person_idx}@post.test", city, second_signup_at)
        same_email = (email.upper(), "Elsewhere/RJ", signed_up_at + timedelta(days=90))
        sampled_fields = rng.choice([same_email_city_time, same_city_time, same_email])
        if scenario == "double":
            variants = {
                "title": (f"Dr. {first} de {last}", *sampled_fields),
                "comma": (f"{last}, {first}", *sampled_fields),
                "typo": (f"{first} {inject_typo(last)}", *sampled_fields),
                "joined": (first + last, *sampled_fields),
                "swapped": (f"{last} {first}", *sampled_fields),
                "initial": (
                    f"{first[0]}. {last}",
                    *rng.choice([same_email_city_time, same_email]),
                ),
                "no name": (None, *same_email_city_time),
                "address typo": (
                    name,
                    f"{inject_typo(last)}{person_idx}@mail.example",
                    *same_email[1:],
                ),
                "across midnight": (name, *same_city_time),
            }
            true_pairs[frozenset({original_id, add_account(*variants[noise_type])})] = (
                noise_type
            )
        elif scenario == "relative":
            add_account(
                f"{rng.choice([other for other in similar_names if other != first])} {last}",
                *same_email_city_time,
            )
        elif scenario == "near-namesake":
            add_account(f"{similar_names[first]} {last}", *same_city_time)
    return records, true_pairs


@pytest.mark.parametrize("n_people", [3000, 30_000])
def test_identity_resolution_meets_precision_and_recall_thresholds(
    spark, lake, n_people
):
    records, true_pairs = generate_population(random.Random(0), n_people)
    accounts, _ = resolve_identities(create_input_df(spark, "raw_users", records), lake)
    clusters = (
        accounts.groupBy("person_id").agg(F.collect_list("id").alias("ids")).collect()
    )
    predicted_pairs = {
        frozenset(pair)
        for cluster in clusters
        for pair in itertools.combinations(cluster.ids, 2)
    }
    assert len(predicted_pairs & true_pairs.keys()) >= 0.98 * len(predicted_pairs)
    true_counts = Counter(true_pairs.values())
    recalled_counts = Counter(true_pairs.get(pair) for pair in predicted_pairs)
    assert {
        noise_type
        for noise_type in NOISE_TYPES
        if recalled_counts[noise_type] < 0.95 * true_counts[noise_type]
    } == set()


def test_identity_resolution_handles_small_input(spark, lake):
    long_name = "Ana " + "".join(random.Random(0).choices("abcdefgh", k=300))
    name_variants = ["Carla Moura", "CarlaMoura", "C. Moura", "Moura Carla", None]
    people = [(name, "carla@mail.example") for name in name_variants]
    people += [("Mario Reis", "m@a.test"), ("Maria Reis", "reis@b.test")]
    people += [(long_name, "ana@mail.example"), (long_name[:-1], "ana@mail.example")]
    people += [("Rui Paz", "rui@mail.example")] * 60
    records = [
        raw_user(user_id, nome=name, email=email)
        for user_id, (name, email) in enumerate(people)
    ]
    records = [
        record | {"cidade": f"City {record['id']}"} if record["id"] > 6 else record
        for record in records
    ]
    accounts, _ = resolve_identities(create_input_df(spark, "raw_users", records), lake)
    assert [row.person_id for row in sorted(accounts.collect())] == [0] * 5 + [
        5,
        6,
        7,
        7,
    ] + [9] * 60


def test_golden_record_uses_latest_valid_values(spark, lake):
    records = [
        raw_user(
            1,
            nome="Érico Luz",
            email="erico@mail.example",
            salario=2000.0,
            data_cadastro="2024-01-01",
        ),
        raw_user(
            2,
            nome=" ÉRICO  da luz",
            email=" Erico@Mail.example",
            cidade="santos",
            salario=-1.0,
        ),
        raw_user(
            3,
            nome="Bia Luz",
            email="erico@mail.example",
            salario=None,
            data_cadastro="ontem",
        ),
    ]
    accounts, persons = resolve_identities(
        create_input_df(spark, "raw_users", records), lake
    )
    assert sorted(accounts.collect()) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    assert collect_sorted_rows(persons) == [
        (
            1,
            2,
            "Érico Da Luz",
            "erico@mail.example",
            "Santos/SP",
            2000.0,
            parse_utc("2024-01-01").replace(tzinfo=None),
        ),
        (3, 1, "Bia Luz", "erico@mail.example", "Santos/SP", None, None),
    ]


def test_every_account_belongs_to_one_person(spark, any_dir):
    accounts = (
        QUERIES["user_identity_resolution"](spark, any_dir)
        .select("id", "person_id", "n_accounts")
        .toPandas()
    )
    expected_ids = (
        connect_duckdb(any_dir)
        .sql("SELECT DISTINCT id FROM raw_users WHERE id IS NOT NULL")
        .df()
        .id
    )
    assert sorted(accounts.id) == sorted(expected_ids)
    ids_by_person = accounts.groupby("person_id").id
    assert accounts.person_id.equals(
        ids_by_person.transform("min")
    ) and accounts.n_accounts.equals(ids_by_person.transform("size"))


def test_links_meet_probability_threshold_and_point_to_lower_id(spark, data_dir):
    links = QUERIES["user_identity_links"](spark, data_dir).collect()
    assert links and all(
        link.linked_id < link.id and MIN_PROBABILITY <= link.probability <= 1
        for link in links
    )
