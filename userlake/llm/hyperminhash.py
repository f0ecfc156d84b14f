"""Word shingling and HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020).

A sketch partitions a set's hashes into buckets. For each bucket's minimum hash it stores only the number of
leading zeros and the next few bits: a 16-bit floating-point register instead of the full 64-bit value.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from userlake.llm.arrays import splitmix64, sorted_unique

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
BUCKETS = 1 << _BUCKET_BITS

_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
# Row t holds the bucket that each empty bucket probes on attempt t; each column is a permutation.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(axis=0)
    .astype(np.uint8)
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    The text is split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(words_per_shingle, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    return sorted_unique(splitmix64(hashes))


def compute_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per sorted set of hashes. Empty buckets have register value 0."""
    min_hashes = np.zeros((len(hash_sets), BUCKETS), np.uint64)
    occupied = np.zeros(min_hashes.shape, bool)
    for row, hashes in enumerate(hash_sets):
        if len(hashes):
            min_hashes[row], occupied[row] = (
                hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip"),
                True,
            )
    occupied &= min_hashes >> np.uint64(64 - _BUCKET_BITS) == np.arange(BUCKETS)
    # Treat the 53 bits after the bucket prefix as a fraction, whose exponent gives the number of leading zeros.
    mantissa, exponent = np.frexp(
        ((min_hashes << np.uint64(_BUCKET_BITS)) >> np.uint64(11) | np.uint64(1))
        / 2.0**53
    )
    fraction_bits = ((2 * mantissa - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return np.where(
        occupied, (1 - exponent) << _MANTISSA_BITS | fraction_bits, 0
    ).astype(np.uint16)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers in every sketch.

    Sketches are densified first: empty buckets copy from non-empty ones in a fixed probe order (Shrivastava,
    ICML 2017). Otherwise all short texts would collide on all-zero bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    num_bands = BUCKETS // width
    keys = np.arange(num_bands, dtype=np.uint64) * _ODD_MULTIPLIER
    for offset in range(width):
        keys = splitmix64(keys + densified[:, offset : num_bands * width : width])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions from hash truncation for disjoint sets of these sizes."""
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    combined_rates = rate + other_rates
    # A bucket's minimum hash is exponentially distributed. With z leading zeros it lies between 2^-(z+1) and
    # 2^-z, and one register value covers 2^-mantissa of that span.
    spans = 0.5 ** np.arange(1, 8 + int(combined_rates.max(initial=1)).bit_length())
    survival = np.exp(-np.outer(combined_rates, spans))
    return (
        BUCKETS
        * rate
        * other_rates
        / combined_rates
        * ((survival - survival**2) @ spans)
        / 2**_MANTISSA_BITS
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's collision-corrected Jaccard similarity to each other set, and the bucket counts used."""
    num_occupied = np.count_nonzero(other_sketches | sketch, axis=1)
    num_matching = np.count_nonzero(other_sketches == sketch, axis=1) - (
        BUCKETS - num_occupied
    )
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied
