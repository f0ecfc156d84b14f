"""Utilities for document blocks: serialization, minimiser-based segmentation and byte span operations.

Positions are byte offsets into the concatenated texts of a block. A window is a fixed-length byte range
within one text; its anchor is the minimum hash of its short substrings (a minimiser: Roberts et al.,
Bioinformatics 2004). Identical windows always share an anchor, and adjacent windows usually do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from userlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
    sorted_unique,
)

_MAX_ANCHOR_WORDS = 3
# The anchor never changes in periodic text. Capping the segment length yields a few short, repeated segments.
_MAX_SEGMENT_WINDOWS = 128
_WINDOWS_PER_CHUNK = 1 << 14
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows sharing an anchor: start offset, window count, anchor and row index of the text."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Segments:
    """Split the texts into segments by anchor, assigning every window to exactly one segment."""
    if len(data) < window_size:
        return Segments(
            *(np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.int64))
        )
    anchor_starts, anchors = [], []
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        min_hashes = _min_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1],
            window_size,
        )
        run_starts = find_run_starts(min_hashes)
        anchor_starts.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = splitmix64(np.concatenate(anchors))

    after_last_window = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = sorted_unique(
        np.concatenate([anchor_starts, offsets, after_last_window])
    )
    rows = offsets.searchsorted(boundaries[:-1], "right") - 1
    n_segments = np.where(
        boundaries[:-1] < after_last_window[rows],
        -(-np.diff(boundaries) // _MAX_SEGMENT_WINDOWS),
        0,
    )
    run_ids = np.repeat(np.arange(len(n_segments)), n_segments)
    starts = boundaries[run_ids] + _MAX_SEGMENT_WINDOWS * concat_ranges(0, n_segments)
    n_windows = np.minimum(boundaries[run_ids + 1] - starts, _MAX_SEGMENT_WINDOWS)
    return Segments(
        starts,
        n_windows,
        anchors[anchor_starts.searchsorted(starts, "right") - 1],
        rows[run_ids],
    )


def _min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _ODD_MULTIPLIER
    words ^= words >> np.uint64(32)
    anchor_words = min(max(window_size // 16, 1), _MAX_ANCHOR_WORDS)
    hashes = np.zeros(len(data) - 8 * anchor_words + 1, np.uint64)
    for offset in range(0, 8 * anchor_words, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered = 1
    hashes_per_window = window_size - 8 * anchor_words + 1
    while step := min(covered, hashes_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def merge_spans(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort ``(start, end)`` spans and merge those that overlap or are adjacent within the same text."""
    starts = np.sort(spans[:, 0])
    ends = np.sort(spans[:, 1])
    is_break = (starts[1:] > ends[:-1]) | (
        (starts[1:] == ends[:-1]) & np.isin(starts[1:], offsets)
    )
    return np.column_stack(
        [
            np.append(starts[:1], starts[1:][is_break]),
            np.append(ends[:-1][is_break], ends[-1:]),
        ]
    )


def align_spans_to_utf8(
    data: np.ndarray, offsets: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Expand spans to UTF-8 character boundaries."""
    is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
    is_continuation_byte[offsets] = False
    for _ in range(3):
        spans = spans + is_continuation_byte[spans] * np.array([-1, 1])
    return merge_spans(spans, offsets)


def remove_spans(data: np.ndarray, offsets: np.ndarray, spans: np.ndarray) -> pa.Array:
    """Return each text with ``spans`` removed. The spans must already be merged."""
    run_lengths = np.diff(np.concatenate([[0], spans.ravel(), [len(data)]]))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_before = sizes_to_offsets(run_lengths[1::2])[
        spans[:, 0].searchsorted(offsets)
    ]
    return to_binary_array(data[keep_mask], offsets - removed_before)
