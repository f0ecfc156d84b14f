"""Gumbel top-k sampling of distinct lattice paths, using perturbed A* search.

Adding Gumbel noise to every path's log probability and taking the top k is equivalent to sampling without
replacement (Kool, van Hoof and Welling, ICML 2019). The noise is sampled top-down (Maddison, Tarlow and Minka, NIPS
2014): a branch (the set of paths sharing a prefix) is ranked by its highest perturbed score, and the lattice's
backward sums make that heuristic exact. A branch's best path is an ordinary sample from that branch. Each
deviation from that path creates a child branch, whose perturbed score is truncated at its parent's.
"""

import math
from typing import NamedTuple

import numpy as np

from userlake.llm.piece_lattice import Lattice

# Upper bound on Gumbel noise generated from 53 random bits.
_MAX_NOISE = 37.0
_STEPS_PER_BATCH = 128


class Segmentation(NamedTuple):
    """A sampled path: its piece ids, log probability and log probability of inclusion in the sample."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Branch(NamedTuple):
    perturbed: float
    log_prob: float
    prefix: np.ndarray


def sample_without_replacement(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> list[list[Segmentation]]:
    """Return ``k`` distinct segmentations per text in sampling order, or all of them if fewer exist."""
    searches = [
        _SegmentationSearch(lattice, seed, k) for seed in seeds.view(np.uint64).tolist()
    ]
    for _ in range(k):
        text_indices = np.array(
            [index for index, search in enumerate(searches) if search.agenda], np.int64
        )
        branches = [searches[index].agenda.pop(0) for index in text_indices]
        prefix_lengths = np.array(
            [lattice.length(branch.prefix) for branch in branches], np.int64
        )
        tail_seeds = np.array(
            [searches[index].random.integers(1 << 62) for index in text_indices],
            np.int64,
        )
        tails = lattice.sample_tails(
            text_indices, lattice.bounds[text_indices] + prefix_lengths, tail_seeds
        )
        for index, branch, tail in zip(text_indices, branches, tails):
            searches[index].expand(branch, tail)
    return [search.results() for search in searches]


class _SegmentationSearch:
    """Search state for one text. ``agenda`` holds the top unexpanded branches by descending perturbed score."""

    def __init__(self, lattice: Lattice, seed: int, k: int) -> None:
        self.random = np.random.default_rng(seed)
        self.agenda = [_Branch(self.random.gumbel(), 0.0, np.zeros(0, np.int64))]
        self._lattice = lattice
        self._k = k
        self._found = []

    def expand(self, branch: _Branch, tail: np.ndarray) -> None:
        """Record the path formed by the branch prefix and ``tail``, and enqueue the branches that deviate from it."""
        lattice = self._lattice
        path = np.concatenate([branch.prefix, tail])
        prefix_log_probs = np.concatenate(
            [[branch.log_prob], lattice.log_probs(tail)]
        ).cumsum()
        self._found.append((lattice.pieces(path), float(prefix_log_probs[-1])))
        # Keep one extra branch: the best unsampled one sets the inclusion threshold.
        max_branches = self._k - len(self._found) + 1
        for start in range(0, len(tail), _STEPS_PER_BATCH):
            if (
                len(self.agenda) >= max_branches
                and prefix_log_probs[start] + _MAX_NOISE
                < self.agenda[max_branches - 1].perturbed
            ):
                break
            edges, steps = lattice.alternatives(tail[start : start + _STEPS_PER_BATCH])
            log_probs = prefix_log_probs[start + steps] + lattice.log_probs(edges)
            perturbed = log_probs + self.random.gumbel(size=len(edges))
            for index in perturbed.argsort()[-max_branches:]:
                prefix = np.concatenate(
                    [
                        path[: len(branch.prefix) + start + steps[index]],
                        edges[index : index + 1],
                    ]
                )
                self.agenda.append(
                    _Branch(
                        -np.logaddexp(-branch.perturbed, -perturbed[index]),
                        log_probs[index],
                        prefix,
                    )
                )
            self.agenda = sorted(
                self.agenda, key=lambda candidate: -candidate.perturbed
            )[:max_branches]

    def results(self) -> list[Segmentation]:
        threshold = self.agenda[0].perturbed if self.agenda else -math.inf
        return [
            Segmentation(
                ids, log_prob, _log_inclusion_probability(log_prob - threshold)
            )
            for ids, log_prob in self._found
        ]


def _log_inclusion_probability(margin: float) -> float:
    """Return ``log(1 - exp(-exp(margin)))``, the log probability that ``margin`` plus Gumbel noise is positive."""
    if abs(margin) > 30:
        return min(margin, 0.0)
    return math.log(-math.expm1(-math.exp(margin)))
