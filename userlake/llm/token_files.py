"""Read and write token ids as Arrow stream files of fixed-length sequences that trainers can memory-map.

Documents are tokenized, terminated with an end-of-document token, concatenated in ``doc_id`` order and packed
into sequences. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets

Every task attempt writes to a unique file name. The Parquet table ``manifest``, committed by Spark, lists
only the files from successful attempts, so the write tolerates executor loss at any point.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.llm.arrays import to_binary_array, sizes_to_offsets
from userlake.llm.frames import arrow_batches_of
from userlake.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from userlake.operators.ordered import with_window_measures, sum_before
from userlake.sources import filesystem

_MANIFEST_SCHEMA = "part long, file string, sequences long, tokens long"
_BATCH_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


class SequenceFile:
    """Zero-copy random access to the sequences of a local, memory-mapped token file."""

    def __init__(self, path: str | os.PathLike) -> None:
        self._batches = list(pa.ipc.open_stream(pa.memory_map(os.fspath(path))))
        self._bounds = sizes_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        index = range(len(self))[index]
        batch_index = self._bounds.searchsorted(index, "right") - 1
        batch = self._batches[batch_index]
        row = index - self._bounds[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize ``docs`` with the vocabulary file ``tokenizer`` and write token files to a new ``folder``.

    The folder must also be accessible to PyArrow. Each file covers about ``file_bytes`` of input text. The text
    is shuffled once; token ids are never shuffled. A null or empty text produces only ``end_id``, and a long
    one spans as many sequences as needed. Null ``doc_id`` values sort first, ties are broken by a hash of the
    text, and duplicate rows are kept. Other columns are ignored. Empty input writes only an empty manifest.
    """
    spark = docs.sparkSession
    folder, tokenizer_json = filesystem.qualify_path(
        spark, folder
    ), resolve_vocabulary_path(tokenizer).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        encoder = TextEncoder(tokenizer_json)
        packer = _SequencePacker(sequence_length, end_id, encoder.vocabulary_size)
        filename = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrows"
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_stream(
            sink, packer.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                sequences = packer.add(batch["doc_id"], encoder.encode(batch["text"]))
                writer.write_table(
                    sequences, max(_TOKENS_PER_BATCH // sequence_length, 1)
                )
                pa.default_memory_pool().release_unused()
            writer.write_table(packer.finish())
        sequences = math.ceil(packer.tokens / sequence_length)
        yield pa.record_batch(
            {
                "part": [part],
                "file": [filename],
                "sequences": [sequences],
                "tokens": [packer.tokens],
            }
        )

    docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    (total_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / file_bytes),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = docs.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # The sort and the word cache leave a small executor too little memory for large batches in both the JVM and Python.
    with arrow_batches_of(spark, _BATCH_BYTES):
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (``part``, ``file``, ``sequences``, ``tokens``) and add ``start``, the global token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return with_window_measures(
        manifest, [], ["part"], {"start": sum_before(F.col("tokens"))}
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's token ids, including the end-of-document token, as little-endian uint32 values.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["start"]
                )

    manifest = read_manifest(spark, folder)
    partitioned_by_file = manifest.repartitionById(
        max(manifest.count(), 1), F.col("part").cast("int")
    )
    return partitioned_by_file.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _SequencePacker:
    """Packs a stream of documents into fixed-length sequences, buffering tokens until a sequence is full."""

    def __init__(self, length: int, end_id: int, vocabulary_size: int) -> None:
        dtype = np.uint16 if max(vocabulary_size, end_id + 1) <= 1 << 16 else np.uint32
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self.tokens = 0
        self._length = length
        self._end_id = end_id
        self._ids = np.zeros(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, encoded: pa.LargeListArray) -> pa.Table:
        """Append documents to the buffer and return any completed sequences."""
        ends = encoded.offsets.to_numpy()[1:]
        terminated_ids = np.insert(
            encoded.flatten().to_numpy().astype(self._ids.dtype), ends, self._end_id
        )
        self._ends = np.append(
            self._ends, len(self._ids) + ends + np.arange(1, len(ends) + 1)
        )
        self._ids, self._doc_ids = np.append(
            self._ids, terminated_ids
        ), pa.concat_arrays([self._doc_ids, doc_ids])
        self.tokens += len(terminated_ids)
        return self._emit(len(self._ids) - len(self._ids) % self._length)

    def finish(self) -> pa.Table:
        """Flush any buffered tokens as a final padded sequence."""
        return self._emit(len(self._ids))

    def _emit(self, n_tokens: int) -> pa.Table:
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        mask = np.pad(np.ones(n_tokens, bool), (0, -n_tokens % self._length))
        doc_offsets = self._ends.searchsorted(
            np.arange(0, len(ids) + 1, self._length), "right"
        )
        end_positions = ((self._ends - 1) % self._length + 1).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, mask)
        ]
        columns += [
            pa.ListArray.from_arrays(doc_offsets, values)
            for values in (self._doc_ids, end_positions)
        ]
        self._ids, self._doc_ids = (
            self._ids[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )
        self._ends = self._ends[doc_offsets[-1] :] - n_tokens
        return pa.table(columns, schema=self.schema)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a file's sequences. ``start`` is the global offset of the file's first token."""
    pending_ids = np.zeros(0, "<u4")
    for batch in batches:
        sequence_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        ends = (
            sequence_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.append(0, len(pending_ids) + ends)
        ids = np.append(
            pending_ids,
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten()),
        )
        binary_ids = to_binary_array(ids.view(np.uint8), 4 * offsets).cast(pa.binary())
        columns = [
            batch["doc_ids"].flatten(),
            start + offsets[:-1],
            np.diff(offsets),
            binary_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
