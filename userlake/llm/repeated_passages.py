"""Remove passages that also occur in an earlier document, using a distributed suffix array.

Shuffling every suffix would move fifty times the corpus size. Instead, suffixes are partitioned by the anchor
of their first window (see :mod:`userlake.llm.text_blocks`), so adjacent suffixes are shuffled as one segment:

1. Documents are stored in compressed blocks, and each block emits its anchors as four-byte tags.
2. Each block emits the segments whose anchor also occurs in another document. No other window can be a duplicate.
3. Each anchor shard builds a suffix array of its segments by deep-shallow sorting, which makes equal windows
   adjacent. All except those from the lowest ``doc_id`` are sent back to their blocks for removal.

A block emits each distinct segment only for its lowest ``doc_id``, which avoids shard skew when a passage occurs
in most documents. Hashes are used only for partitioning; matches always compare the actual bytes. Block-to-shard
messages shrink as the corpus grows, so they are raw bytes, keeping overhead low even for a single segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from userlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    group_indices_by_key,
    concat_ranges,
    find_run_starts,
    split_batches,
    sorted_unique,
    extract_substrings,
    flatten_text_bytes,
)
from userlake.llm.suffix_sort import WORD_BYTES, suffix_ranks
from userlake.llm.text_blocks import (
    anchored_segments,
    merge_spans,
    serialize_batch,
    deserialize_batch,
    align_spans_to_utf8,
    remove_spans,
)
from userlake.session import materialize_table

_ADDED_COLUMNS_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)
_MESSAGE_SCHEMA = "shard long, block long, count long, segments binary, spans binary"
_BLOCKS_PER_SHARD = 3
# Small enough for each sort to fit in the CPU cache.
_SUFFIXES_PER_BATCH = 1 << 16
# Metadata shuffled with each segment: document id, offset in the block, window count and low bits of the anchor.
_SEGMENT_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1"), ("lot", "<u2")]
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a lower ``doc_id``.

    Matching uses the input's UTF-8 bytes and never crosses document boundaries; repeats within a document are kept.
    All rows and columns are returned, with two columns added: ``removed_spans``, the maximal removed ranges as
    byte offsets, and ``kept_bytes``, the exact remaining bytes. ``text`` is replaced by those bytes, excluding
    any partial UTF-8 characters left at span boundaries.

    Null, empty and short texts are unchanged, and task memory grows only with the longest text. Null ids sort
    last. Rows with the same id are not deduplicated against each other. ``block_bytes`` controls task size
    and does not affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            split_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "size": [batch["text"].nbytes],
                    "rows": [serialize_batch(batch)],
                }
            )

    stored_blocks = materialize_table(
        docs.mapInArrow(serialise_blocks, "block long, size long, rows binary")
    )
    (total_bytes,) = stored_blocks.agg(F.sum("size")).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    tasks = _PassageDedupTasks(
        min_bytes,
        shards=max(
            parallelism,
            math.ceil((total_bytes or 0) / (_BLOCKS_PER_SHARD * block_bytes)),
        ),
    )

    blocks = stored_blocks.select("block", "rows")
    anchors = blocks.mapInArrow(
        tasks.report_anchors, "shard long, block long, tags binary"
    ).groupBy("shard")
    shared_anchors = anchors.applyInArrow(
        _find_shared_anchors, "block long, keys binary"
    )
    segments = (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(
            lambda block, keys: tasks.send_segments(block, keys), _MESSAGE_SCHEMA
        )
    )
    spans = segments.groupBy("shard").applyInArrow(
        lambda messages: tasks.find_repeats(messages), "block long, spans binary"
    )
    blocks_with_spans = blocks.groupBy("block").cogroup(spans.groupBy("block"))
    return blocks_with_spans.applyInArrow(
        _remove_block_spans, StructType(docs.schema.fields + added_schema.fields)
    )


def without_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages from ``text`` without adding columns, dropping rows whose text is fully removed."""
    # Nest the columns in a struct to avoid name collisions. Blank the nested text so it is not shuffled twice.
    row_struct = F.struct("*").withField("text", F.lit(False)).alias("row")
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", row_struct), min_bytes
    )
    fully_removed = (F.size("removed_spans") > 0) & (F.col("text") == "")
    return (
        cleaned.filter(~fully_removed)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _PassageDedupTasks:
    """Executor-side deduplication steps. Anchor keys hold the shard in the high 32 bits and a tag in the low 32."""

    window: int
    shards: int

    def report_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each anchor once per block, or twice if it occurs in multiple documents in that block."""
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                segments = anchored_segments(
                    *flatten_text_bytes(deserialize_batch(payload)["text"]), self.window
                )
                keys = self._keys(segments.anchors)
                order = np.argsort(keys)
                keys, rows = keys[order], segments.rows[order]
                shared_keys = keys[1:][
                    (keys[1:] == keys[:-1]) & (rows[1:] != rows[:-1])
                ]
                keys = np.concatenate(
                    [
                        keys[find_run_starts(keys)],
                        shared_keys[find_run_starts(shared_keys)],
                    ]
                )
                shards, tags = _concat_bytes_by_key(keys >> 32, keys.astype(np.uint32))
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "block": np.full(len(shards), block_id),
                        "tags": tags,
                    }
                )

    def send_segments(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit a block's segments with shared anchors, grouped by shard, plus the duplicate spans found locally."""
        batch = deserialize_batch(block["rows"][0])
        data, bounds = flatten_text_bytes(batch["text"])
        segments = anchored_segments(data, bounds, self.window)
        keys = self._keys(segments.anchors)
        candidates = np.flatnonzero(
            pc.is_in(
                keys,
                pa.array(flatten_text_bytes(shared_anchors["keys"])[0].view(np.int64)),
            )
        )
        keys = keys[candidates]
        starts = segments.starts[candidates]
        lengths = segments.windows[candidates] + self.window - 1
        doc_ids = pc.fill_null(
            batch["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max
        ).to_numpy()[segments.rows[candidates]]
        texts = extract_substrings(data, starts, lengths)

        is_duplicate = doc_ids > _min_id_per_group(
            texts.dictionary_encode().indices.to_numpy(), doc_ids
        )
        local_spans = merge_spans(
            np.column_stack([starts, starts + lengths])[is_duplicate], bounds
        )
        headers = np.rec.fromarrays(
            [doc_ids, starts, segments.windows[candidates], keys.astype(np.uint16)],
            _SEGMENT_HEADER_DTYPE,
        )
        unresolved = np.flatnonzero(~is_duplicate)[
            np.argsort(keys[~is_duplicate] >> 32, kind="stable")
        ]
        shards, counts = np.unique(keys[unresolved] >> 32, return_counts=True)
        block_id = block["block"][0].as_py()
        return pa.table(
            {
                "shard": np.append(shards, (block_id + (block_id >> 32)) % self.shards),
                "block": np.full(len(shards) + 1, block_id),
                "count": np.append(counts, 0),
                "segments": pa.array(
                    [
                        *_serialise_segments(
                            headers[unresolved], texts.take(unresolved), counts
                        ),
                        None,
                    ],
                    pa.binary(),
                ),
                "spans": [None] * len(shards) + [local_spans.tobytes()],
            }
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Return the spans to remove per block: block-local duplicates plus those found by the shard's suffix array."""
        local_spans = messages.select(["block", "spans"]).drop_null()
        segment_messages = messages.select(["block", "count", "segments"]).drop_null()
        if not len(segment_messages):
            return local_spans
        block_ids = np.repeat(
            segment_messages["block"].to_numpy(), segment_messages["count"].to_numpy()
        )
        headers, data = _deserialise_segments(segment_messages)
        texts = to_binary_array(
            data,
            sizes_to_offsets(headers["windows"].astype(np.int64) + self.window - 1),
        )
        # Equal windows have the same anchor, so each anchor bucket can be sorted independently.
        buckets = headers["lot"] % min(
            int(headers["windows"].sum()) // _SUFFIXES_PER_BATCH + 1, 0xFFFF
        )
        span_block_ids, spans = [], []
        for _, indices in group_indices_by_key(buckets):
            segment_indices, bucket_spans = self._repeated_spans(
                headers[indices], texts.take(indices)
            )
            span_block_ids.append(block_ids[indices[segment_indices]])
            spans.append(bucket_spans)
        return pa.concat_tables(
            [
                local_spans,
                _group_by_block(
                    np.concatenate(span_block_ids), "spans", np.concatenate(spans)
                ),
            ]
        )

    def _repeated_spans(
        self, headers: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and block-relative span of each run of windows also seen in a lower ``doc_id``."""
        encoded = texts.dictionary_encode()
        data, bounds = flatten_text_bytes(encoded.dictionary)
        text_ids = encoded.indices.to_numpy()
        doc_ids = headers["doc_id"]
        window_counts = np.diff(bounds) - self.window + 1
        ranks = suffix_ranks(
            data, concat_ranges(bounds[:-1], window_counts), self.window
        )

        segment_indices = np.repeat(np.arange(len(text_ids)), window_counts[text_ids])
        offsets = concat_ranges(0, window_counts[text_ids])
        ranks = ranks[
            sizes_to_offsets(window_counts)[text_ids][segment_indices] + offsets
        ]
        doc_ids = doc_ids[segment_indices]
        is_duplicate = doc_ids > _min_id_per_group(ranks, doc_ids)
        continues_run = np.concatenate(
            [[False], is_duplicate[1:] & is_duplicate[:-1] & (offsets[1:] > 0), [False]]
        )
        first = np.flatnonzero(is_duplicate & ~continues_run[:-1])
        last = np.flatnonzero(is_duplicate & ~continues_run[1:])
        segment_starts = headers["start"][segment_indices[first]].astype(np.int64)
        return segment_indices[first], np.column_stack(
            [
                segment_starts + offsets[first],
                segment_starts + offsets[last] + self.window,
            ]
        )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors >> 32).astype(np.int64) % self.shards << 32 | anchors.astype(
            np.uint32
        )


def _find_shared_anchors(key: tuple[pa.Scalar], reports: pa.Table) -> pa.Table:
    """Return the anchor keys reported more than once in this shard, grouped by block."""
    data, bounds = flatten_text_bytes(reports["tags"])
    report_indices = np.repeat(np.arange(len(reports)), np.diff(bounds) // 4)
    entries = np.sort(data.view(np.uint32).astype(np.int64) << 31 | report_indices)
    tags = entries >> 31
    duplicate_indices = np.flatnonzero(tags[1:] == tags[:-1])
    entries = sorted_unique(
        entries[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    )
    block_ids = reports["block"].to_numpy()[entries & (1 << 31) - 1]
    return _group_by_block(block_ids, "keys", key[0].as_py() << 32 | entries >> 31)


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each item's group. Group numbers must be less than ``len(ids)``."""
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _serialise_segments(
    headers: np.ndarray, texts: pa.Array, counts: np.ndarray
) -> Iterator[bytes]:
    """Yield one compressed message per entry in ``counts``: that many segment headers, followed by their text bytes."""
    (data, bounds), compressor = flatten_text_bytes(texts), ZstdCompressor(level=1)
    header_bytes = headers.tobytes()
    text_bytes = memoryview(data)
    header_size = _SEGMENT_HEADER_DTYPE.itemsize
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        yield compressor.compress(
            header_bytes[header_size * start : header_size * end]
            + text_bytes[bounds[start] : bounds[end]]
        )


def _deserialise_segments(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the messages and return the concatenated segment headers and the concatenated text bytes."""
    headers = bytearray()
    data = bytearray()
    decompressor = ZstdDecompressor()
    for count, payload in zip(messages["count"].to_pylist(), messages["segments"]):
        message = decompressor.decompress(payload.as_buffer())
        headers += message[: count * _SEGMENT_HEADER_DTYPE.itemsize]
        data += message[count * _SEGMENT_HEADER_DTYPE.itemsize :]
    return np.frombuffer(headers, _SEGMENT_HEADER_DTYPE), np.frombuffer(data, np.uint8)


def _concat_bytes_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and, for each key, the concatenated bytes of its values (or rows of values)."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    data = values[np.argsort(keys, kind="stable")].ravel().view(np.uint8)
    return distinct_keys, to_binary_array(
        data, sizes_to_offsets(counts) * values[:1].nbytes
    ).cast(pa.binary())


def _group_by_block(
    block_ids: np.ndarray, value_col: str, values: np.ndarray
) -> pa.Table:
    return pa.table(list(_concat_bytes_by_key(block_ids, values)), ["block", value_col])


def _remove_block_spans(block: pa.Table, answers: pa.Table) -> pa.Table:
    batch = deserialize_batch(block["rows"][0])
    data, bounds = flatten_text_bytes(batch["text"])
    spans = merge_spans(
        flatten_text_bytes(answers["spans"])[0].view(np.int64).reshape(-1, 2), bounds
    )

    text = remove_spans(data, bounds, align_spans_to_utf8(data, bounds, spans)).view(
        pa.large_utf8()
    )
    text = pc.if_else(batch["text"].is_valid(), text.cast(batch["text"].type), None)
    span_bounds = spans[:, 0].searchsorted(bounds)
    offsets = spans.T - np.repeat(bounds[:-1], np.diff(span_bounds))
    removed_spans = pa.ListArray.from_arrays(
        span_bounds, pa.StructArray.from_arrays(list(offsets), ["start", "end"])
    )
    return (
        pa.table(batch)
        .set_column(batch.schema.get_field_index("text"), "text", text)
        .append_column(
            "kept_bytes", remove_spans(data, bounds, spans).cast(pa.binary())
        )
        .append_column("removed_spans", removed_spans)
    )
