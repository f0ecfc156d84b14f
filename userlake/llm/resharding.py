"""Change the number or sizes of a corpus's shards with minimal data movement.

A sharded corpus is a list of Parquet files per shard. A minimum-cost flow determines how many bytes to transfer
between each pair of shards. Data moves in blocks of consecutive rows from the end of a shard, so few files
are affected. Only those files are rewritten, without shuffling the text column; all others stay in place.

A row's size is the UTF-8 length of its ``text`` plus one, so a null or empty text has size 1. All columns
and duplicate rows are preserved. The plan has entries per file, never per row.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userlake.llm.flow import Transfer, plan_min_cost_transfers
from userlake.llm.frames import broadcast_if_small, unique_column_name
from userlake.operators.ordered import with_window_measures, sum_before
from userlake.session import empty_frame, materialize_table
from userlake.sources import filesystem

_MANIFEST = "manifest.json"


class ShardFile(NamedTuple):
    """A Parquet file in a shard, with its row count and total row size."""

    shard: int
    uri: str
    rows: int
    size: int


class _Block(NamedTuple):
    """A half-open byte or row range ``[start, end)`` of a file, and its target shard."""

    uri: str
    start: int
    end: int
    shard: int


@dataclass(frozen=True)
class ShardedCorpus:
    """The files of all shards in read order, and the transfers that produced this layout."""

    schema: StructType
    files: tuple[ShardFile, ...]
    transfers: tuple[Transfer, ...] = ()

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "ShardedCorpus":
        """Build a corpus from an unpartitioned Parquet table, with one shard per non-empty file in file name order."""
        df = spark.read.parquet(path)
        return cls(
            df.schema,
            tuple(
                ShardFile(shard, *stats)
                for shard, stats in enumerate(_collect_file_stats(df))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, corpus_dir: str) -> "ShardedCorpus":
        """Load a corpus from the manifest that :func:`reshard` wrote to ``corpus_dir``."""
        manifest = json.loads(filesystem.read_text(spark, f"{corpus_dir}/{_MANIFEST}"))
        files = map(ShardFile._make, manifest["files"])
        transfers = map(Transfer._make, manifest["transfers"])
        return cls(
            StructType.fromJson(manifest["schema"]), tuple(files), tuple(transfers)
        )

    def shard_sizes(self) -> dict[int, int]:
        """Return the total size of each non-empty shard."""
        sizes = defaultdict(int)
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def capacities(self, weights: Sequence[float]) -> list[int]:
        """Return the smallest shard capacities, proportional to ``weights``, that fit the corpus."""
        bytes_per_weight = sum(file.size for file in self.files) / sum(
            map(Fraction, weights)
        )
        return [math.ceil(bytes_per_weight * Fraction(weight)) for weight in weights]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based row index within the shard."""
        if not self.files:
            return empty_frame(spark, self.schema).withColumns(
                {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
            )
        entries, row_counts = [], defaultdict(int)
        for file in self.files:
            entries.append(
                {
                    "uri": file.uri,
                    "shard": file.shard,
                    "first_slot": row_counts[file.shard],
                }
            )
            row_counts[file.shard] += file.rows
        df = _read(spark, self.schema, [file.uri for file in self.files])
        joined, metadata_col, entry_col = _join_by_file(df, entries)
        slot = F.col(entry_col)["first_slot"] + F.col(metadata_col)["row_index"]
        return joined.withColumns(
            {"shard": F.col(entry_col)["shard"].cast("int"), "slot": slot}
        ).drop(metadata_col, entry_col)


def row_size() -> Column:
    """Return a row's size: the byte length of ``text`` (0 if null) plus one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def reshard(
    spark: SparkSession,
    corpus: ShardedCorpus,
    capacities: Sequence[int],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> ShardedCorpus:
    """Reshard ``corpus`` to ``capacities``, rewriting affected files to ``output_dir``, which must not exist.

    Rows are never split, so each block boundary may differ from the plan by up to half a row. Existing files are
    never modified or deleted, and the result still references the unaffected ones. The manifest is written last,
    so a failed run leaves no manifest.
    """
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    transfers = plan_min_cost_transfers(corpus.shard_sizes(), capacities, zones)
    blocks = list(_plan_file_blocks(corpus.files, transfers))
    affected_uris = {block.uri for block in blocks}
    files = [file for file in corpus.files if file.uri not in affected_uris]
    if blocks:
        files += _write_blocks(
            _read(spark, corpus.schema, sorted(affected_uris)),
            blocks,
            f"{output_dir}/data",
        )
    manifest = {
        "schema": corpus.schema.jsonValue(),
        "files": files,
        "transfers": transfers,
    }
    filesystem.write_text(spark, f"{output_dir}/{_MANIFEST}", json.dumps(manifest))
    return ShardedCorpus(corpus.schema, tuple(files), tuple(transfers))


def _plan_file_blocks(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> Iterator[_Block]:
    transfers_by_source = defaultdict(list)
    for transfer in transfers:
        transfers_by_source[transfer.source].append(transfer)
    for file in reversed(files):
        end = file.size
        pending_transfers = transfers_by_source[file.shard]
        while end and pending_transfers:
            current_transfer = pending_transfers.pop()
            size = min(end, current_transfer.size)
            yield _Block(file.uri, end - size, end, current_transfer.target)
            end -= size
            if size < current_transfer.size:
                pending_transfers.append(
                    current_transfer._replace(size=current_transfer.size - size)
                )
        if 0 < end < file.size:
            yield _Block(file.uri, 0, end, file.shard)


def _write_blocks(
    df: DataFrame, blocks: list[_Block], output_dir: str
) -> list[ShardFile]:
    """Write the blocks of ``df`` to ``output_dir``, partitioned by target shard."""
    joined, metadata_col, block_col = _join_by_file(
        df, [block._asdict() for block in _to_row_blocks(df, blocks)]
    )
    shard_col = unique_column_name(df, "shard")
    row_index = F.col(metadata_col)["row_index"]
    block_rows = joined.filter(
        (row_index >= F.col(block_col)["start"]) & (row_index < F.col(block_col)["end"])
    )
    block_rows.withColumn(shard_col, F.col(block_col)["shard"]).drop(
        metadata_col, block_col
    ).write.partitionBy(shard_col).parquet(output_dir)
    output_df = df.sparkSession.read.parquet(output_dir)
    return [ShardFile(*stats) for stats in _collect_file_stats(output_df, shard_col)]


def _to_row_blocks(df: DataFrame, blocks: list[_Block]) -> list[_Block]:
    """Convert byte ranges to row ranges, assigning each row to the block that contains its midpoint."""
    metadata = df.metadataColumn("_metadata")
    sizes = df.select(
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("row"),
        row_size().alias("size"),
    )
    offsets = with_window_measures(
        materialize_table(sizes),
        ["uri"],
        ["row"],
        {"before": sum_before(F.col("size"))},
    )
    midpoint = F.col("before") + F.col("size") / 2
    row_ranges = (
        offsets.join(
            _create_plan_df(df.sparkSession, [block._asdict() for block in blocks]),
            "uri",
        )
        .filter((midpoint >= F.col("start")) & (midpoint < F.col("end")))
        .groupBy("uri", "start", "shard")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"))
    )
    return [
        _Block(block.uri, block.first, block.last + 1, block.shard)
        for block in row_ranges.collect()
    ]


def _collect_file_stats(df: DataFrame, *keys: str) -> list[tuple]:
    """Collect the ``keys``, URI, row count and total row size of each file."""
    rows_by_file = df.groupBy(*keys, df.metadataColumn("_metadata")["file_path"])
    return sorted(rows_by_file.agg(F.count("*"), F.sum(row_size())).collect())


def _read(spark: SparkSession, schema: StructType, uris: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *(filesystem.literal_path(unquote(uri)) for uri in uris)
    )


def _create_plan_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    table = pa.Table.from_pylist(entries)
    return broadcast_if_small(spark.createDataFrame(table), table.nbytes)


def _join_by_file(df: DataFrame, entries: list[dict]) -> tuple[DataFrame, str, str]:
    """Join ``df`` to ``entries`` on file URI; return the result and the names of the two added struct columns."""
    metadata_col = unique_column_name(df, "origin")
    entry_col = unique_column_name(df, "entry")
    plan_df = _create_plan_df(df.sparkSession, entries).select(
        F.struct("*").alias(entry_col)
    )
    with_metadata = df.withColumn(metadata_col, df.metadataColumn("_metadata"))
    return (
        with_metadata.join(
            plan_df, F.col(metadata_col)["file_path"] == F.col(entry_col)["uri"]
        ),
        metadata_col,
        entry_col,
    )
