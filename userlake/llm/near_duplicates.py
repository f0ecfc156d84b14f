"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch each document and deduplicate those with identical shingle sets.
2. Bucket documents that match in a band of registers. A bucket's pivot is its most central document, and
   buckets with the same pivot form a candidate group. A cluster of duplicates is therefore examined once,
   around its pivot, rather than once per band.
3. Split groups into partitions of bounded size. Within each, verify pairs with a high enough estimated similarity
   on their full shingle sets, skipping pairs that are already connected. Each task emits only a spanning forest.
4. If a multi-partition group is still disconnected, compare the members outside its largest component with all
   its members, so that partitioning loses no edges. A large cluster thus costs about one comparison per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from userlake.llm import hyperminhash
from userlake.llm.arrays import (
    iter_text_bytes,
    find_run_starts,
    split_batches,
    sorted_unique,
    flatten_text_bytes,
    merge_components,
)
from userlake.llm.frames import (
    join_lookup,
    broadcast_if_small,
    explode_tiles,
    unique_column_name,
)
from userlake.operators.components import connected_components
from userlake.session import materialize_table

_BATCH_BYTES = 4 << 20
# Fixed overhead added to each document's shingle count, to limit the number of short documents per partition.
_LOAD_PER_DOCUMENT = 1024
# Skip verification only if a pair's estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two texts match if their sets of word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the LSH false negative rate at the threshold; the rate is far lower for more similar pairs.
    ``part_shingles`` bounds the memory per task and does not affect the result.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    miss_rate: float = 1e-4
    part_shingles: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` for each row.

    Texts are never truncated. Null or wordless texts have no shingles and match nothing. Rows with a null id
    also match nothing; they get a null component and are kept. Rows that share an id are treated as one document,
    which can match through any of their texts. Other columns are ignored.
    """
    sketches = materialize_table(
        _sketch_documents(docs.select(F.col("doc_id").cast("long"), "text"), rule)
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    digest_cols = ["digest_low", "digest_high"]
    id_ranges = valid_sketches.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    with_original = join_lookup(
        valid_sketches,
        id_ranges.filter(F.col("original") < F.col("last")).drop("last"),
        digest_cols,
        "left",
    )
    is_duplicate = F.coalesce(F.col("original") < F.col("doc_id"), F.lit(False))

    members = materialize_table(
        _build_candidate_groups(with_original.filter(~is_duplicate))
    )
    sets = materialize_table(_compute_shingle_sets(docs, members, rule))
    members = join_lookup(
        members,
        members.groupBy("pivot").agg(
            _partition_count(F.sum("load"), rule).alias("parts")
        ),
        ["pivot"],
    )
    duplicate_edges = with_original.filter(is_duplicate).select(
        F.col("doc_id").alias("a"), F.col("original").alias("b")
    )
    components = _find_components(
        duplicate_edges.union(_links(_build_intra_partition_tiles(members), sets, rule))
    )

    if not (large_group_members := members.filter(F.col("parts") > 1)).isEmpty():
        candidates = large_group_members.join(
            _find_isolated_members(large_group_members, sets, rule), "doc_id", "anti"
        )
        residual_edges = materialize_table(
            _links(
                _build_residual_tiles(_with_component_id(candidates, components), rule),
                sets,
                rule,
            )
        )
        if not residual_edges.isEmpty():
            components = _find_components(residual_edges.union(components))

    clusters = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns, breaking ties by ascending text.

    All rows with a null id are kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, rule).filter(~F.col("kept")).select("doc_id")
    )
    row_number_col = unique_column_name(docs, "place")
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .join(duplicate_ids, "doc_id", "anti")
        .unionByName(docs.filter(F.col("doc_id").isNull()))
    )


def _sketch_documents(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    band_width = hyperminhash.choose_band_width(rule.threshold, rule.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = [
                hyperminhash.hash_shingles(text, rule.words_per_shingle)
                for text in iter_text_bytes(batch["text"])
            ]
            low, high = (
                np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
                .reshape(-1, 2)
                .T
            )
            bands = hyperminhash.compute_band_keys(
                hyperminhash.compute_sketches(sets), band_width
            )
            columns = [
                batch["doc_id"],
                [len(shingles) for shingles in sets],
                low,
                high,
                list(bands),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest_low", "digest_high", "bands"]
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest_low long, digest_high long, bands array<long>",
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``load`` for documents that share a bucket. Each group includes its pivot.

    A bucket's pivot is its most central document: the one with the most collisions across all its buckets.
    """
    load = (F.col("n_shingles") + _LOAD_PER_DOCUMENT).alias("load")
    entries = sketches.select("doc_id", load, F.explode("bands").alias("bucket"))
    bucket_size = F.when(F.min("doc_id") < F.max("doc_id"), F.count("*")).alias("size")
    collisions = materialize_table(
        join_lookup(
            entries, entries.groupBy("bucket").agg(bucket_size).dropna(), ["bucket"]
        )
        .groupBy("doc_id")
        .agg(
            F.max("load").alias("load"),
            F.sum("size").alias("meetings"),
            F.collect_set("bucket").alias("bucket"),
        )
    ).withColumn("bucket", F.explode("bucket"))
    pivots = collisions.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("meetings"), "doc_id")).alias("pivot")
    )
    return (
        join_lookup(collisions, pivots, ["bucket"])
        .select("pivot", "doc_id", "load")
        .distinct()
    )


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Recompute the members' shingle sets and registers, which is cheaper than storing them for every document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = [
                hyperminhash.hash_shingles(text, rule.words_per_shingle)
                for text in iter_text_bytes(batch["text"])
            ]
            registers = [
                sketch.tobytes() for sketch in hyperminhash.compute_sketches(sets)
            ]
            shingles = [shingles.tobytes() for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "registers": registers,
                    "shingles": shingles,
                }
            )

    member_ids = broadcast_if_small(members.select("doc_id"), 24 * members.count())
    texts = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(member_ids, "doc_id", "semi")
        .distinct()
    )
    return texts.mapInArrow(
        shingle_batches, "doc_id long, registers binary, shingles binary"
    ).filter(F.length("shingles") > 0)


def _partition_count(load: Column, rule: NearDuplicateRule) -> Column:
    return F.ceil(load / rule.part_shingles)


def _assign_partition(parts: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(parts))


def _build_intra_partition_tiles(members: DataFrame) -> DataFrame:
    """Pair each partition with itself, replicating the pivot to connect a cluster across its group's partitions."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    partition_ids = F.when(
        is_pivot, F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(_assign_partition("parts")))
    partitioned = members.select(
        "pivot",
        "doc_id",
        F.col("doc_id").alias("component_id"),
        F.explode(partition_ids).alias("part"),
    )
    return partitioned.withColumns({"low": F.col("part"), "high": F.col("part")})


def _build_residual_tiles(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pair the members outside a group's largest component with each other and with that component."""
    members = materialize_table(members)
    loads = members.groupBy("pivot", "component_id").agg(F.sum("load").alias("load"))
    groups = loads.groupBy("pivot").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("main"),
        _partition_count(F.max("load"), rule).alias("main_parts"),
        _partition_count(F.sum("load") - F.max("load"), rule).alias("other_parts"),
    )
    in_main = F.col("component_id") == F.col("main")
    num_other_parts = F.col("other_parts")
    partition_id = F.when(
        in_main, num_other_parts + _assign_partition("main_parts")
    ).otherwise(_assign_partition("other_parts"))
    num_paired_parts = F.when(in_main, num_other_parts).otherwise(
        num_other_parts + F.col("main_parts")
    )
    partitioned = join_lookup(
        members, groups.filter(num_other_parts > 0), ["pivot"]
    ).withColumn("part", partition_id)
    return partitioned.select(
        "pivot",
        "doc_id",
        "component_id",
        "part",
        explode_tiles(F.col("part"), num_paired_parts),
    )


def _find_isolated_members(
    members: DataFrame, sets: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find members with too many unshared shingles to match any other member.

    Counting these takes linear time and avoids pairwise comparisons in buckets that share only boilerplate.
    """

    def aggregate_id_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_text_bytes(batch["shingles"])
            order = np.argsort(shingles := data.view(np.int64))
            ids = np.repeat(batch["doc_id"], np.diff(bounds) // 8)[order]
            starts = find_run_starts(shingles[order])
            min_ids = np.minimum.reduceat(ids, starts)
            max_ids = np.maximum.reduceat(ids, starts)
            yield pa.record_batch(
                {"shingle": shingles[order[starts]], "doc_id": min_ids, "last": max_ids}
            )

    member_sets = sets.select("doc_id", "shingles").join(members, "doc_id", "semi")
    unshared_counts = (
        member_sets.mapInArrow(
            aggregate_id_ranges, "shingle long, doc_id long, last long"
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("last").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .count()
    )
    sizes = member_sets.groupBy("doc_id").agg(
        F.sum(F.length("shingles") / 8).alias("size"), F.count("*").alias("texts")
    )
    is_isolated = (F.col("texts") == 1) & (
        (F.col("size") - F.col("count")) / F.col("size") < rule.threshold
    )
    return unshared_counts.join(sizes, "doc_id").filter(is_isolated).select("doc_id")


def _links(tiles: DataFrame, sets: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def find_tile_edges(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            rows.sort_by([("part", "ascending"), ("doc_id", "ascending")]),
            rule.threshold,
        )

    return (
        tiles.join(sets, "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _find_spanning_edges(rows: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's two partitions, or its only one with itself, and return edges that merge matching components."""
    data, bounds = flatten_text_bytes(rows["shingles"])
    shingles = data.view(np.uint64)
    sizes = np.diff(bounds) // 8
    vocabulary = sorted_unique(shingles)
    sets = np.split(vocabulary.searchsorted(shingles), bounds[1:-1] // 8)
    registers = (
        flatten_text_bytes(rows["registers"])[0].view(np.uint16).reshape(len(rows), -1)
    )
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    partition_ids = rows["part"].to_numpy()
    initial_labels = rows["component_id"].to_numpy()
    labels = initial_labels.copy()
    first_partition_size = np.count_nonzero(partition_ids == partition_ids[0])
    in_probe = np.zeros(len(vocabulary), bool)
    for probe in range(first_partition_size):
        start = probe + 1 if first_partition_size == len(rows) else first_partition_size
        candidates = start + np.flatnonzero(labels[start:] != labels[probe])
        if not len(candidates):
            continue
        size = sizes[probe]
        estimate, sample_size = hyperminhash.estimate_jaccard(
            registers[probe], size, registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate
            >= threshold
            - _ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / sample_size)
        ]
        if not len(candidates):
            continue
        in_probe[sets[probe]] = True
        hits = in_probe[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        in_probe[sets[probe]] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        is_match = denominator * intersection_sizes >= numerator * (
            size + sizes[candidates] - intersection_sizes
        )
        merge_components(labels, np.append(candidates[is_match], probe))
    return pa.table(
        {
            "a": initial_labels[labels != initial_labels],
            "b": labels[labels != initial_labels],
        }
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(
        F.col("node").alias("doc_id"), F.col("component").alias("component_id")
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
