"""Encode texts as sampled SentencePiece segmentations for subword regularisation, and decode them.

Texts are not normalised apart from the standard leading space, so encoding and decoding are lossless.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userlake.llm.arrays import sizes_to_offsets, concat_ranges, split_batches
from userlake.llm.frames import unique_column_name
from userlake.llm.gumbel_search import sample_without_replacement
from userlake.llm.piece_lattice import Lattice, PieceModel

_SAMPLE_COLUMNS_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
_BATCH_BYTES = 1 << 20


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Explode each row into ``samples`` distinct segmentations of its full ``text``, sampled without replacement.

    Output rows keep the other columns and add ``sample`` (zero-based), ``ids``, ``log_prob``, ``log_inclusion`` and
    ``round_trip`` (whether the ids decode to the text). Weighting samples by ``exp(log_prob - log_inclusion)``
    gives unbiased estimates of sums over all segmentations. No shuffle is required.

    Randomness depends only on ``seed`` and the ``key`` columns, which may be null, so duplicate rows and retried tasks
    get the same samples. A text with fewer segmentations returns all of them, each with inclusion probability 1;
    a null or empty text returns one row with no ids. Task memory grows only with the longest text.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    added_schema = StructType.fromDDL(_SAMPLE_COLUMNS_SCHEMA)
    seed_col = unique_column_name(docs, "row_seed")
    seeded = docs.withColumn(seed_col, F.xxhash64(F.lit(seed), *key)).drop(
        *added_schema.names
    )
    schema = StructType(
        seeded.drop("text", seed_col).schema.fields + added_schema.fields
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            samples_by_row = sample_without_replacement(
                Lattice(model, batch["text"]), batch[seed_col].to_numpy(), samples
            )
            counts = [len(row_samples) for row_samples in samples_by_row]
            paths, log_probs, log_inclusions = zip(
                *(sample for row_samples in samples_by_row for sample in row_samples)
            )
            ids = pa.ListArray.from_arrays(
                sizes_to_offsets([len(path) for path in paths]), np.concatenate(paths)
            )
            rows = batch.take(np.repeat(np.arange(len(batch)), counts))
            round_trip = pc.equal(
                model.decode(ids),
                pc.fill_null(rows["text"].cast(pa.large_binary()), b""),
            )
            added_columns = [
                concat_ranges(0, counts).astype(np.int32),
                ids,
                log_probs,
                log_inclusions,
                round_trip,
            ]
            yield pa.record_batch(
                rows.drop_columns(["text", seed_col]).columns + added_columns,
                schema.names,
            )

    return seeded.mapInArrow(encode, schema)


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids).cast(pa.binary())

    return F.make_valid_utf8(decode(ids).cast("string"))
