"""The lattice of all possible segmentations of a text under a SentencePiece model."""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from userlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    flatten_text_bytes,
)

# Number of steps vectorized across all units in a batch. The few longer units are then finished individually.
_STEPS_TOGETHER = 64
_NODES_AT_ONCE = 1 << 16

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as arrays.

    ``choices`` lists each piece followed by its prefix pieces, with offsets in ``choice_bounds``. In the
    double-array trie, byte ``b`` transitions from node ``n`` to ``base[n] + b`` if that node's ``parent`` is ``n``.
    """

    surfaces: pa.Array
    unknown_id: int
    lengths: np.ndarray
    log_weights: np.ndarray
    byte_ids: np.ndarray
    inner_pairs: np.ndarray
    choices: np.ndarray
    choice_bounds: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def load(cls, path: str, smoothing: float = 0.5) -> "PieceModel":
        """Load a model file with byte fallback. A piece's weight is its probability to the power of ``smoothing``.

        Unigram models provide these probabilities. BPE models only rank their pieces, so Zipf's law is used instead.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(piece) for piece in byte_ids.tolist()):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece for piece in ids if not any(check(piece) for check in special_checks)
        )
        pieces = {
            model.id_to_piece(piece).replace("▁", " ").encode(): piece
            for piece in normal_ids
        }

        surfaces = [b""] * len(ids)
        choices = [[piece] for piece in ids]
        inner_pairs = np.zeros((256, 256), bool)
        surfaces[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        for byte, piece in enumerate(byte_ids):
            surfaces[piece] = bytes([byte])
        for surface, piece in pieces.items():
            surfaces[piece] = surface
            choices[piece] = [
                pieces[surface[:end]]
                for end in range(len(surface), 0, -1)
                if surface[:end] in pieces
            ]
            for pair in zip(surface, surface[1:]):
                inner_pairs[pair] = True

        scores = np.array([model.get_score(piece) for piece in ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls(
            pa.array(surfaces, pa.large_binary()),
            model.unk_id(),
            np.array([len(surface) for surface in surfaces]),
            smoothing * scores,
            byte_ids,
            inner_pairs.ravel(),
            np.concatenate(choices),
            sizes_to_offsets([len(prefix_ids) for prefix_ids in choices]),
            *_build_double_array_trie(pieces),
        )

    def longest_pieces(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the longest piece of at most ``max_lengths`` bytes at each position, falling back to the byte piece."""
        longest = self.byte_ids[data]
        for start in range(0, len(data), _NODES_AT_ONCE):
            positions = start + np.flatnonzero(
                max_lengths[start : start + _NODES_AT_ONCE]
            )
            nodes = np.zeros(len(positions), np.int64)
            depth = 0
            while len(positions):
                children = self.base[nodes] + data.take(positions + depth, mode="clip")
                active = np.flatnonzero(
                    (self.parent[children] == nodes) & (max_lengths[positions] > depth)
                )
                positions = positions[active]
                nodes = children[active]
                depth = depth + 1
                pieces = self.piece_at[nodes]
                matched = np.flatnonzero(pieces >= 0)
                longest[positions[matched]] = pieces[matched]
        return longest

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, stripping the leading space that encoding adds."""
        flat_ids = pc.fill_null(ids.flatten(), self.unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        data, bounds = flatten_text_bytes(self.surfaces.take(valid_ids))
        decoded = to_binary_array(
            data,
            bounds[
                sizes_to_offsets(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            ],
        )
        decoded = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def _build_double_array_trie(
    pieces: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    transitions: dict[bytes, set[int]] = {}
    for surface in pieces:
        for end, byte in enumerate(surface):
            transitions.setdefault(surface[:end], set()).add(byte)
    size = 512 + sum(
        max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
    )
    base = np.zeros(size, np.int64)
    parent = np.full(size, -1, np.int32)
    piece_at = np.full(size, -1, np.int32)
    nodes, next_free = {b"": 0}, 256
    for prefix, next_bytes in transitions.items():
        node = nodes[prefix]
        offset = next_free - min(next_bytes)
        base[node], next_free = offset, offset + max(next_bytes) + 1
        for byte in next_bytes:
            child_prefix = prefix + bytes([byte])
            nodes[child_prefix], parent[offset + byte], piece_at[offset + byte] = (
                offset + byte,
                node,
                pieces.get(child_prefix, -1),
            )
    return base, parent, piece_at


class Lattice:
    """Segmentation lattices for a batch of texts, whose byte offsets are stored in ``bounds``.

    Texts are split into units between byte pairs that never occur inside a piece, since no piece can span them.
    Units are usually words but can have any length, and nodes are built once per distinct unit. A node stores only
    its longest piece and the total weight of all paths to the end of its unit. Edges are not stored: each is encoded
    as an integer with its node in the upper 32 bits and its piece id in the lower 32.
    """

    def __init__(self, model: PieceModel, texts: pa.Array) -> None:
        self._model = model
        self._degrees = np.diff(model.choice_bounds)
        data, bounds = flatten_text_bytes(texts)
        has_text = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][has_text], ord(" "))
        self.bounds = bounds + sizes_to_offsets(has_text)
        self._cuts = _find_unit_offsets(model, data, self.bounds)
        units = to_binary_array(data, self._cuts).dictionary_encode()

        # Each distinct unit has one node per byte position, plus an end node.
        data, bounds = flatten_text_bytes(units.dictionary)
        data = np.insert(data, bounds[1:], 0)
        bounds = bounds + np.arange(len(bounds))
        self._entry_node = bounds[units.indices.to_numpy()]
        self._room = (
            np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(len(data))
        ).astype(np.int32)
        self._longest = model.longest_pieces(data, self._room)
        self._log_total = np.zeros(len(data))
        self._sum_backwards(bounds[:-1], bounds[1:] - 1)

    def pieces(self, edges: np.ndarray) -> np.ndarray:
        """Return the piece id of each edge."""
        return edges.astype(np.int32)

    def length(self, path: np.ndarray) -> int:
        """Return the number of bytes that a path covers."""
        return self._model.lengths.take(self.pieces(path)).sum()

    def log_probs(self, edges: np.ndarray) -> np.ndarray:
        """Return each edge's log transition probability, normalized over all paths from its node."""
        return self._log_probs(edges >> 32, edges & 0xFFFFFFFF)

    def alternatives(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the other outgoing edges of the path's nodes, and the index of the step each would replace."""
        pieces, degrees = self._choices(path >> 32)
        steps = np.repeat(np.arange(len(path)), degrees)
        edges = path[steps] >> 32 << 32 | pieces
        is_alternative = edges != path[steps]
        return edges[is_alternative], steps[is_alternative]

    def sample_tails(
        self, text_indices: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path of edges from the given position to the end of each text. ``text_indices`` must be ascending."""
        ends = self.bounds[text_indices + 1]
        first_units = self._cuts.searchsorted(positions, "right") - 1
        unit_counts = self._cuts.searchsorted(ends) - first_units
        units = concat_ranges(first_units, unit_counts)
        offsets = np.maximum(self._cuts[units], np.repeat(positions, unit_counts))
        nodes = self._entry_node[units] + offsets - self._cuts[units]
        # Each random draw depends only on the text's seed and the offset within that text.
        base_keys = np.repeat(seeds - self.bounds[text_indices], unit_counts)
        sampled_edges = np.full(self.bounds[-1], -1)
        for _ in range(_STEPS_TOGETHER):
            if not len(nodes):
                break
            pieces = self._draw(nodes, base_keys + offsets)
            sampled_edges[offsets], lengths = (
                nodes << 32 | pieces,
                self._model.lengths[pieces],
            )
            offsets = offsets + lengths
            nodes = nodes + lengths
            active = np.flatnonzero(self._room[nodes] > 0)
            offsets = offsets[active]
            nodes = nodes[active]
            base_keys = base_keys[active]
        for position, node, base_key in zip(offsets, nodes, base_keys):
            self._walk(
                node,
                base_key + position,
                sampled_edges[position : position + self._room[node]],
            )
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(sampled_edges[starts], starts.searchsorted(ends[:-1]))

    def _choices(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the pieces that start at the nodes, and each node's out-degree."""
        longest = self._longest[nodes]
        degrees = self._degrees.take(longest)
        return (
            self._model.choices[
                concat_ranges(self._model.choice_bounds.take(longest), degrees)
            ],
            degrees,
        )

    def _log_total_via(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            self._model.log_weights[pieces]
            + self._log_total[nodes + self._model.lengths[pieces]]
        )

    def _log_probs(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._log_total_via(nodes, pieces) - self._log_total[nodes]

    def _sum_backwards(self, starts: np.ndarray, nodes: np.ndarray) -> None:
        """Compute the log total path weights in a backward pass from the units' end ``nodes`` to their ``starts``."""
        for _ in range(_STEPS_TOGETHER):
            if not len(nodes):
                break
            nodes = nodes - 1
            pieces, degrees = self._choices(nodes)
            scores = self._log_total_via(np.repeat(nodes, degrees), pieces)
            self._log_total[nodes] = np.logaddexp.reduceat(
                scores, sizes_to_offsets(degrees)[:-1]
            )
            starts, nodes = starts[nodes > starts], nodes[nodes > starts]

        model = self._model
        longest = memoryview(self._longest)
        log_totals = memoryview(self._log_total)

        @cache
        def get_transitions(piece: int) -> list[tuple[int, float]]:
            prefix_ids = model.choices[
                model.choice_bounds[piece] : model.choice_bounds[piece + 1]
            ]
            return list(
                zip(
                    model.lengths[prefix_ids].tolist(),
                    model.log_weights[prefix_ids].tolist(),
                )
            )

        for start, end in zip(starts, nodes):
            for node in reversed(range(start, end)):
                scores = [
                    log_weight + log_totals[node + length]
                    for length, log_weight in get_transitions(longest[node])
                ]
                max_score = max(scores)
                log_totals[node] = max_score + math.log(
                    sum([math.exp(score - max_score) for score in scores])
                )

    def _draw(self, nodes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample a piece for each node, seeded by its key. Candidates are tried from longest to shortest."""
        draws = (splitmix64(keys.view(np.uint64) * _ODD_MULTIPLIER) >> 11).view(
            np.int64
        ) * 2.0**-53
        pieces = self._longest[nodes].astype(np.int64)
        draws -= np.exp(self._log_probs(nodes, pieces))
        pending = np.flatnonzero(draws >= 0)
        while len(pending := pending[self._degrees[pieces[pending]] > 1]):
            pieces[pending] = shorter = self._model.choices[
                self._model.choice_bounds[pieces[pending]] + 1
            ]
            draws[pending] = remainder = draws[pending] - np.exp(
                self._log_probs(nodes[pending], shorter)
            )
            pending = pending[remainder >= 0]
        return pieces

    def _walk(self, node: int, key: int, sampled_edges: np.ndarray) -> None:
        """Sample the rest of a long unit into ``sampled_edges``: draw a piece at every position, then trace the path."""
        start = 0
        while start < len(sampled_edges):
            offsets = np.arange(start, min(start + _NODES_AT_ONCE, len(sampled_edges)))
            pieces = self._draw(node + offsets, key + offsets)
            lengths = self._model.lengths[pieces].tolist()
            visited = []
            position = 0
            while position < len(lengths):
                visited.append(position)
                position += lengths[position]
            sampled_edges[offsets[visited]] = ((node + offsets) << 32 | pieces)[visited]
            start += position


def _find_unit_offsets(
    model: PieceModel, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.inner_pairs.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
