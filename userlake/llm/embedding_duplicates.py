"""Exact detection of near-duplicate embeddings, using a pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. After the vectors are
rotated and split into blocks of a few coordinates, a matching pair must be within a block's proportional share
of that distance in at least one block. Each block is therefore range-joined independently, and candidate pairs
are verified on the full vectors.

Each range join is partitioned by a grid. A vector near the upper boundary of its cell is replicated to the
adjacent cell (see the ``guest`` column), and oversized cells are split into parts that are compared pairwise as
tiles. A pair is evaluated only in its first matching block and in the lowest cell containing both vectors, so
tasks can count links and return a spanning forest instead of every pair.

A grid shuffles each vector at least once per block. If a scope has no more parts than blocks, its vectors
therefore stay in a single cell, and each tile runs the range joins for all blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.llm.arrays import group_indices_by_key, merge_components
from userlake.llm.frames import join_lookup, explode_tiles
from userlake.llm.vectors import (
    is_valid_embedding,
    to_matrix,
    deduplicate_by_id,
    squared_distances,
)
from userlake.operators.components import connected_components
from userlake.operators.skew import find_hot_keys, lookup
from userlake.session import materialize_table

_BLOCK_AXES = 8
# Rotated coordinates are quantized to integers at this scale. Their distances are then exact in single
# precision, so all tasks agree on a pair's first matching block.
_SCALE = 1024
_CELL_RADII = 3
# Approximate factor by which each additional grid axis shrinks the largest cell.
_SHRINKAGE_PER_AXIS = 1.6
_PROBES_PER_BATCH = 256
_ABOVE_DIAGONAL = ~np.tri(_PROBES_PER_BATCH, dtype=bool)

_CELL_COLUMNS = ("scope", "length", "block", "cell")
# Grouping key for exact duplicates. The hash comes first so that sorts rarely need to compare full vectors.
_VECTOR_COLUMNS = ("digest", "scope", "embedding")


def cluster_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    part_rows: int = 4096,
) -> DataFrame:
    """Link vectors that share a ``within`` value and have a cosine similarity of at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (its number of direct links), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether the two ids are equal). There are no false negatives.
    Similarities are computed in double precision, and identical vectors are always linked. If ``within`` is
    None, all vectors are compared.

    A vector has no links if its ``within`` value is null, if it is null, empty or zero, or if it has a null or
    non-finite element. Vectors of different lengths are never linked. Rows are deduplicated by id, keeping the
    greatest vector, and rows with a null id are dropped. Other columns are ignored. ``part_rows`` limits
    per-task memory and does not affect the result.
    """
    scope = F.lit(0) if within is None else F.col(within)
    vectors_df = deduplicate_by_id(
        embeddings.withColumn("scope", scope), "embedding", "scope"
    )
    digest = F.when(
        is_valid_embedding() & F.col("scope").isNotNull(),
        F.xxhash64("scope", "embedding"),
    )
    vectors_df = materialize_table(vectors_df.withColumn("digest", digest))
    valid_df = vectors_df.filter(F.col("digest").isNotNull())

    distinct_df = valid_df.groupBy(*_VECTOR_COLUMNS).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = materialize_table(
        distinct_df.withColumn(
            "rotated", F.arrow_udf(_rotate, "array<short>")("embedding")
        )
    )
    tiles = _assign_tiles(
        _assign_grid_cells(distinct_df, min_cosine, part_rows), part_rows
    ).groupBy(*_CELL_COLUMNS, "low", "high")
    forest_df = tiles.applyInArrow(
        lambda tile: _link_tile(tile, min_cosine), "node long, root long, links long"
    )
    forest_df = materialize_table(forest_df)

    link_counts_df = forest_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        forest_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    clusters_df = (
        distinct_df.join(link_counts_df, "node", "left")
        .join(components_df, "node", "left")
        .select(
            *_VECTOR_COLUMNS,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    joined_df = lookup(
        vectors_df,
        clusters_df.filter(F.col("n_links") > 0),
        _VECTOR_COLUMNS,
        "left",
        find_hot_keys(vectors_df, ["digest"]),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def _assign_tiles(cells_df: DataFrame, part_rows: int) -> DataFrame:
    cells_df = cells_df.withColumn("cell_hash", F.xxhash64(*_CELL_COLUMNS))
    part_counts_df = cells_df.groupBy("cell_hash").agg(
        F.ceil(F.count("*") / part_rows).alias("parts")
    )
    joined_df = join_lookup(
        cells_df, part_counts_df.filter(F.col("parts") > 1), ["cell_hash"], "left"
    ).fillna({"parts": 1})
    salted_df = joined_df.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return salted_df.select("*", explode_tiles(F.col("part"), F.col("parts"))).drop(
        "cell_hash", "parts"
    )


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and keeps its squares in floating-point range."""
    vectors = to_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate(embeddings: pa.Array) -> pa.Array:
    """Scale each vector to norm ``_SCALE``, randomly rotate it into a whole number of blocks, and quantize it."""
    rotated = [None] * len(embeddings)
    for dim, indices in group_indices_by_key(
        pc.list_value_length(embeddings).to_numpy()
    ):
        gaussian = np.random.default_rng(0).normal(size=(dim + -dim % _BLOCK_AXES, dim))
        vectors = _rescale_vectors(embeddings.take(indices))
        projected = (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ np.linalg.qr(gaussian).Q.T
        )
        for index, coordinates in zip(
            indices, np.rint(_SCALE * projected).astype(np.int16)
        ):
            rotated[index] = coordinates
    return pa.array(rotated, pa.list_(pa.int16()))


def _block_radius(min_cosine: float, num_blocks: int | Column) -> float | Column:
    """Return the per-block distance threshold, including a margin for rounding error."""
    return _SCALE * ((2 - 2 * min_cosine) / num_blocks) ** 0.5 + math.ceil(
        _BLOCK_AXES**0.5
    )


def _assign_grid_cells(
    vectors_df: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Return one row per vector, block and cell. ``guest`` is a bitmask of the axes the row was replicated along.

    A grid with no axes has the same single cell in every block, so one row with a null ``block`` covers all blocks.
    """
    vectors_df = vectors_df.withColumn("length", F.size("embedding")).withColumn(
        "space", F.xxhash64("scope", "length")
    )
    num_blocks = F.ceil(F.col("length") / _BLOCK_AXES).cast("int")
    num_parts = F.count("*") / cell_rows
    required_axes = F.least(
        F.ceil(F.log(_SHRINKAGE_PER_AXIS, num_parts)), F.lit(_BLOCK_AXES)
    )
    num_axes = (
        F.when(num_parts > F.max(num_blocks), required_axes)
        .otherwise(0)
        .cast("int")
        .alias("axes")
    )
    radius = F.col("radius")
    replica_mask = F.col("guest")
    boundary_mask = F.col("walls")

    # Build one expression per axis: Spark generates code for these, but interprets higher-order array functions.
    def get_cell_index(axis: int, offset: int | Column = 0) -> Column:
        coordinate = F.get("rotated", F.col("block") * _BLOCK_AXES + axis)
        return F.when(
            F.col("axes") > axis,
            F.floor((coordinate + offset) / (_CELL_RADII * radius)),
        )

    boundary_bits = (
        F.when(
            get_cell_index(axis, radius) > get_cell_index(axis), 1 << axis
        ).otherwise(0)
        for axis in range(_BLOCK_AXES)
    )
    cell_indices = (
        get_cell_index(axis) + F.getbit(replica_mask, F.lit(axis))
        for axis in range(_BLOCK_AXES)
    )
    return (
        join_lookup(vectors_df, vectors_df.groupBy("space").agg(num_axes), ["space"])
        .withColumn("radius", F.ceil(_block_radius(min_cosine, num_blocks)))
        .withColumn(
            "block",
            F.explode_outer(
                F.when(F.col("axes") > 0, F.sequence(F.lit(0), num_blocks - 1))
            ),
        )
        .withColumn("walls", sum(boundary_bits))
        .withColumn("guest", F.explode(F.sequence(F.lit(0), boundary_mask)))
        .filter(replica_mask.bitwiseAND(boundary_mask) == replica_mask)
        .withColumn("cell", F.concat_ws(",", *cell_indices))
        .select(*_CELL_COLUMNS, "guest", "node", "copies", "embedding", "rotated")
    )


def _link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count (including exact duplicates) and minimum connected node in this tile."""
    vectors = _rescale_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros_like(nodes)
    roots = nodes.copy()
    for left, right, pair_mask in _iter_candidate_pairs(tile, min_cosine):
        pair_mask &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        link_counts[left] += pair_mask @ copies[right]
        link_counts[right] += copies[left] @ pair_mask
        for probe, is_match in zip(left, pair_mask):
            merge_components(roots, np.append(right[is_match], probe))
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_candidate_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (left indices, right indices, pair mask) candidates for the tile's block, or all blocks if it is null."""
    points = to_matrix(tile["rotated"], np.float32).reshape(len(tile), -1, _BLOCK_AXES)
    tile_block = tile["block"][0].as_py()
    for block in range(points.shape[1]) if tile_block is None else [tile_block]:
        yield from _range_join(tile, points, block, min_cosine)


def _range_join(
    tile: pa.Table, points: np.ndarray, block: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sweep along one axis to find the tile's pairs that are within range in ``block`` but in no earlier block."""
    low_part, high_part = (tile[name][0].as_py() for name in ("low", "high"))
    replica_masks = tile["guest"].to_numpy().astype(np.uint8)
    part_ids = tile["part"].to_numpy()
    radius = _block_radius(min_cosine, points.shape[1])
    sweep_coords = points[:, block, -1]
    order = np.argsort(sweep_coords)
    probes = order[part_ids[order] == low_part]
    candidates = order[part_ids[order] == high_part]
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        left = probes[start : start + _PROBES_PER_BATCH]
        right_start = (
            start
            if low_part == high_part
            else sweep_coords[candidates].searchsorted(
                sweep_coords[left[0]] - radius - 1
            )
        )
        right = candidates[
            right_start : sweep_coords[candidates].searchsorted(
                sweep_coords[left[-1]] + radius + 1
            )
        ]
        pair_mask = (
            squared_distances(points[left, block], points[right, block]) <= radius**2
        )
        if low_part == high_part:
            # In a self-join the first columns are the probes themselves, so only their upper triangle is needed.
            pair_mask[:, : len(left)] &= _ABOVE_DIAGONAL[: len(left), : len(left)]
        left, right, pair_mask = _compact_mask(left, right, pair_mask)
        left, right, pair_mask = _compact_mask(
            left,
            right,
            pair_mask & (replica_masks[left, None] & replica_masks[right] == 0),
        )
        for earlier_block in range(block):
            if not pair_mask.size:
                break
            pair_mask &= (
                squared_distances(
                    points[left, earlier_block], points[right, earlier_block]
                )
                > radius**2
            )
            left, right, pair_mask = _compact_mask(left, right, pair_mask)
        if pair_mask.size:
            yield left, right, pair_mask


def _compact_mask(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    nonempty_rows = mask.any(axis=1)
    mask = mask[nonempty_rows]
    nonempty_cols = mask.any(axis=0)
    return (
        left[nonempty_rows],
        right[nonempty_cols],
        mask if nonempty_cols.all() else mask.compress(nonempty_cols, axis=1),
    )
