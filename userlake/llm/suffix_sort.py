"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), limited to a fixed depth.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth. Groups
that remain tied have long common prefixes, which blind tries skip over. Each step processes all groups
at once using vectorised array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
SHALLOW_BYTES = 24


def suffix_ranks(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array for the suffixes of ``data`` that begin at ``starts``.

    Suffixes are compared on their first ``depth`` bytes and must be at least that long; ``depth`` must be at least 8.
    Equal suffixes share a rank: the lowest of their positions in the suffix array.
    """
    shallow_words = min(depth, SHALLOW_BYTES) // WORD_BYTES
    ranks = _multikey_quicksort(data, starts, shallow_words)
    shallow_bytes = shallow_words * WORD_BYTES
    tied_indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if shallow_bytes < depth and len(tied_indices):
        tails = sliding_window_view(data, depth - shallow_bytes)[
            starts[tied_indices] + shallow_bytes
        ]
        ranks[tied_indices] = _blind_trie_sort(tails, ranks[tied_indices])
    return ranks


def _multikey_quicksort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes by their first ``depth`` words with three-way partitioning; pivot ties advance to the next word."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    ranks = np.empty(len(starts), np.int64)
    # Each group's pivot is its last element, so permute the suffixes to randomise pivot selection.
    suffixes = np.random.default_rng(0).permutation(len(starts))
    keys = words[starts[suffixes]]
    group = (keys >> np.uint64(48)).astype(np.int64)
    sizes = np.bincount(group)
    group_starts = np.cumsum(sizes) - sizes
    level = np.zeros(len(sizes), np.int64)
    while True:
        is_unsorted = (sizes > 1) & (level < depth)
        is_active = is_unsorted[group]
        if not is_active.all():
            done = np.flatnonzero(~is_active)
            remaining = np.flatnonzero(is_active)
            ranks[suffixes[done]] = group_starts[group[done]]
            suffixes = suffixes[remaining]
            keys = keys[remaining]
            group = group[remaining]
        if not len(suffixes):
            return ranks
        group = (np.cumsum(is_unsorted) - 1)[group]
        group_starts = group_starts[is_unsorted]
        level = level[is_unsorted]

        pivots = np.empty(len(level), np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        equal = np.flatnonzero(keys == pivot)
        group = 3 * group + (
            (keys >= pivot).view(np.uint8) + (keys > pivot).view(np.uint8)
        )
        sizes = np.bincount(group, minlength=3 * len(level))
        offsets = np.cumsum(sizes) - sizes
        group_starts = offsets + np.repeat(group_starts - offsets[::3], 3)
        level = np.repeat(level, 3)
        level[1::3] += 1
        keys[equal] = words[
            starts[suffixes[equal]]
            + WORD_BYTES * np.minimum(level[group[equal]], depth - 1)
        ]


def _blind_trie_sort(tails: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` by comparing the rows of ``tails``, using one blind trie per tied group.

    Tries are built top-down. Each node stores only the first offset at which its strings differ from a representative
    leaf, and has one child per distinct byte at that offset. Reading the leaves left to right gives the sorted order.
    """
    ranks = ranks.copy()
    active_rows = np.arange(len(tails))
    width = tails.shape[1]
    _, leaf, node = np.unique(ranks, return_index=True, return_inverse=True)
    while len(active_rows):
        mismatch_mask = tails.take(active_rows, axis=0) != tails.take(
            leaf[node], axis=0
        )
        first_mismatch = mismatch_mask.argmax(axis=1)
        first_mismatch[~mismatch_mask[np.arange(len(active_rows)), first_mismatch]] = (
            width
        )
        offsets = np.full(len(leaf), width)
        np.minimum.at(offsets, node, first_mismatch)
        # A node whose strings are all identical becomes a shared leaf.
        has_children = offsets[node] < width
        active_rows = active_rows[has_children]
        node = node[has_children]

        edges = 256 * node + tails[active_rows, offsets[node]]
        edges, first, node, sizes = np.unique(
            edges, return_index=True, return_inverse=True, return_counts=True
        )
        child_starts = np.cumsum(sizes) - sizes
        ranks[active_rows] += (
            child_starts - child_starts[edges.searchsorted(edges & ~255)]
        )[node]
        leaf = active_rows[first]
        is_tied = sizes[node] > 1
        active_rows = active_rows[is_tied]
        node = node[is_tied]
    return ranks
