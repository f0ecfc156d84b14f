from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_sorted_rows
from userlake.llm import hyperminhash, near_duplicates
from userlake.llm.arrays import splitmix64
from userlake.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(texts, threshold_pct):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return {
        key: (len(shingles[key]), cluster_id, cluster_id == key)
        for key, cluster_id in brute_force_components(shingles, edges).items()
    }


def generate_near_duplicate_texts():
    texts = [
        apply_random_edits(generate_text(cluster, 150), variant, variant % 4)
        for cluster in range(4)
        for variant in range(40)
    ]
    texts += [
        f"{generate_text('boilerplate', 150)} {generate_text(seed, 35)}"
        for seed in range(40)
    ]
    chain_words = generate_text("chain", 600).split()
    texts += [
        " ".join(chain_words[start : start + 200]) for start in range(390, -1, -13)
    ]
    texts += [
        generate_text(0, 150).upper().replace(" ", "\t\n"),
        "É a",
        "é a",
        "two words",
        "TWO  words",
    ]
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    "percent, part_shingles",
    [(80, 1 << 20), (85, 8000)],
    ids=["whole groups", "many parts"],
)
def test_clusters_match_brute_force(spark, percent, part_shingles):
    texts = generate_near_duplicate_texts()
    rule = NearDuplicateRule(percent / 100, part_shingles=part_shingles)
    expected = brute_force_clusters(dict(enumerate(texts)), percent)
    assert (
        collect_by_id(cluster_near_duplicates(create_documents_df(spark, texts), rule))
        == expected
    )


def test_clusters_match_brute_force_with_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("userlake.llm.frames.MAX_BROADCAST_BYTES", -1)
    texts = [
        apply_random_edits(generate_text(0, 150), variant, variant % 3)
        for variant in range(120)
    ]
    assert collect_by_id(
        cluster_near_duplicates(create_documents_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)), 80)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def generate_numbered_words(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        generate_numbered_words("a", 104),
        generate_numbered_words("a", 89),
        generate_numbered_words("b", 104),
        generate_numbered_words("b", 88),
    ]
    texts += [
        generate_numbered_words("c", 60_000),
        generate_numbered_words("c", 55_000),
        generate_numbered_words("c", 30_000) + generate_numbered_words("d", 30_000),
    ]
    clusters = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), NearDuplicateRule(0.85)
        )
    )
    assert [clusters[i][1] for i in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_large_clusters_and_boilerplate_avoid_cross_partition_comparisons(
    spark, monkeypatch
):
    # The variants are near-duplicates of the original, which has the highest id among them, but rarely of each other.
    texts = [
        apply_random_edits(generate_text(0, 150), variant, 3) for variant in range(299)
    ] + [generate_text(0, 150)]
    texts += [
        f"{generate_text('boilerplate', 150)} {generate_text(seed, 50)}"
        for seed in range(300)
    ]
    tile_sizes = []
    original_links = near_duplicates._links

    def spy_links(tiles, *args):
        tile_sizes.append(
            [
                row["count"]
                for row in tiles.groupBy("pivot", "low", "high").count().collect()
            ]
        )
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), NearDuplicateRule(part_shingles=30_000)
    )
    assert (
        clusters_df.filter("kept").count() == 301
        and max(tile_sizes[0]) < 50
        and tile_sizes[1] == []
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (5, generate_text(1)),
        (7, generate_text(1)),
        (7, generate_text(2)),
        (9, generate_text(2)),
        (None, generate_text(1)),
        (3, None),
    ]
    rows += [(20, "a b c d e f g h"), (21, "a b c d e f g h i"), (21, ""), (21, None)]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(create_documents_df(spark, rows), "kept", "place", "pivot")
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "kept", "place")) == [
        (doc_id, "mine", "mine") for doc_id in (20, 3, 5, None)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_register_encodes_leading_zeros_and_mantissa_bits():
    bucket_three_hashes = np.array(
        [3 << 56 | 0b1_0000000101 << 41, 3 << 56 | 1 << 55], np.uint64
    )
    (sketch,) = hyperminhash.compute_sketches([bucket_three_hashes])
    assert divmod(sketch[3], 1024) == (5, 0b101) and np.count_nonzero(sketch) == 1


@pytest.mark.parametrize(
    "size, common", [(20, 10), (500, 450), (20_000, 0), (20_000, 16_000)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, common):
    estimates = []
    for start in range(0, 400 * 2 * size, 2 * size):
        hashes = splitmix64(
            np.arange(start, start + 2 * size - common, dtype=np.uint64)
        )
        left, right = hyperminhash.compute_sketches(
            [np.sort(hashes[:size]), np.sort(hashes[-size:])]
        )
        estimates.append(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        )
    assert (
        abs(np.mean(estimates) - common / (2 * size - common))
        < 3.5 * np.std(estimates) / 20
    )


def test_short_texts_do_not_collide_on_empty_bands():
    shingle_hashes = [
        hyperminhash.hash_shingles(f"word{i}".encode(), 5) for i in range(100)
    ]
    band_keys = hyperminhash.compute_band_keys(
        hyperminhash.compute_sketches(shingle_hashes), width=8
    )
    assert np.unique(band_keys, return_counts=True)[1].max() <= 3
