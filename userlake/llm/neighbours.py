"""Approximate nearest neighbour search over learned partitions.

Each vector is stored in the most probable partition according to a :class:`~userlake.llm.router.RouterTree`.
Oversized partitions are split again, so larger tables get more partitions. A query probes its most probable
partitions, and their vectors are reranked by exact distance. The number of probes is calibrated when the index
is built, by measuring recall against a brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userlake.llm.router import Router, RouterTree
from userlake.llm.vectors import (
    is_valid_embedding,
    to_matrix,
    deduplicate_by_id,
    squared_distances,
)
from userlake.session import empty_frame, materialize_table

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_DISTANCES_PER_BATCH = 1 << 20
_QUERIES_PER_BATCH = 256
# Well above the rounding error of a matrix product, relative to the squared norms involved.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class PartitionIndex:
    """The indexed vectors with their partitions, the number of probes per query, and the measured recall."""

    vectors: DataFrame
    router: RouterTree | None
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    min_recall: float = 0.97,
    partitions: int = 128,
    partition_rows: int = 4096,
    sample_size: int = 8192,
    holdout_size: int = 256,
    seed: int = 0,
) -> PartitionIndex:
    """Build a Euclidean distance index calibrated to reach ``min_recall`` on the ``k`` nearest neighbours.

    Up to ``partitions`` partitions are learned from at most ``sample_size`` vectors. Any with at least twice
    ``partition_rows`` rows is split into up to ``partitions`` subpartitions, fitted on an executor from its own
    sample. The model therefore has at most ``partitions + 1`` small networks. Recall is measured against all
    rows, using at most ``holdout_size`` query vectors held out from training.

    Vectors that are null, empty or zero or have a null or non-finite component are excluded, as are rows with
    a null id and vectors whose dimension is not the most common one. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored. An empty index returns no matches.
    """
    valid_vectors = materialize_table(
        deduplicate_by_id(embeddings.filter(is_valid_embedding()), "embedding")
    )
    length_counts = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    if (most_common := length_counts.first()) is None:
        return PartitionIndex(
            valid_vectors, None, np.zeros(0, np.int64), probes=0, recall=1.0
        )
    valid_vectors = valid_vectors.filter(F.size("embedding") == most_common.length)

    sample = (
        valid_vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")
        .limit(sample_size + holdout_size)
        .toArrow()
    )
    holdout = sample[: min(holdout_size, len(sample) // 2)]
    router = RouterTree(_fit_router(sample[len(holdout) :], partitions, seed))
    vectors, sizes = _materialise_vectors(valid_vectors, router)
    if (split_counts := np.minimum(sizes // partition_rows, partitions)).max() > 1:
        training_vectors = vectors.filter(
            ~F.col("vec_id").isin(holdout["vec_id"].to_pylist())
        )
        router = RouterTree(
            router.root,
            _fit_branches(training_vectors, sizes, split_counts, sample_size, seed),
        )
        vectors, sizes = _materialise_vectors(valid_vectors, router)
    probes, recall = (
        _calibrate_probe_count(vectors, router, holdout, k, min_recall)
        if len(holdout)
        else (router.partitions, 1.0)
    )
    return PartitionIndex(vectors, router, sizes, probes, recall)


def find_nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int = 10, part_rows: int = 16384
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, and ties go to the smaller id. A query never matches
    its own ``vec_id``, and returns fewer than ``k`` rows only if the index has too few vectors. Queries that
    would be invalid for indexing return no rows. Salting limits each task to about ``part_rows`` vectors and as
    many queries, regardless of skew in partition sizes or query load.
    """
    if index.router is None:
        return empty_frame(queries.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    router = index.router
    sizes = index.sizes
    probes = index.probes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(_QUERIES_PER_BATCH):
                ranking = router.ranking(to_matrix(block["embedding"]))
                probe_counts = np.maximum(
                    probes, (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1
                )
                probed_partitions = [
                    ranked[:count] for ranked, count in zip(ranking, probe_counts)
                ]
                yield block.append_column(
                    "partitions", pa.array(probed_partitions, pa.list_(pa.int64()))
                )

    def rerank(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _exact_knn(tile_queries, tile_vectors, k)

    valid_queries = deduplicate_by_id(
        queries.filter(
            is_valid_embedding() & (F.size("embedding") == len(router.root.centre))
        ),
        "embedding",
    )
    routed_schema = StructType(
        valid_queries.schema.fields
        + StructType.fromDDL("partitions array<long>").fields
    )
    routed = materialize_table(valid_queries.mapInArrow(route_queries, routed_schema))
    query_probes = routed.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    num_query_salts = _salt_count(
        _count_rows_by_partition(query_probes, router), part_rows
    )
    num_vector_salts = _salt_count(sizes, part_rows)
    salted_queries = query_probes.withColumn(
        "query_part", _assign_salt(num_query_salts)
    ).withColumn("vector_part", _explode_salts(num_vector_salts))
    candidates = index.vectors.filter(num_query_salts > 0)
    candidates = candidates.withColumn(
        "query_part", _explode_salts(num_query_salts)
    ).withColumn("vector_part", _assign_salt(num_vector_salts))

    tile_keys = ["partition", "query_part", "vector_part"]
    matches = (
        salted_queries.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(rerank, _MATCHES_SCHEMA)
    )
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _fit_router(sample: pa.Table, partitions: int, seed: int) -> Router:
    return Router.fit(
        np.unique(to_matrix(sample["embedding"]), axis=0), partitions, seed
    )


def _fit_branches(
    vectors: DataFrame,
    sizes: np.ndarray,
    split_counts: np.ndarray,
    sample_size: int,
    seed: int,
) -> dict[int, Router]:
    """Fit a router for each partition that needs splitting. Only samples are shuffled, regardless of partition size."""

    def fit_branch(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        partition = key[0].as_py()
        router = _fit_router(
            sample.sort_by("draw")[:sample_size], int(split_counts[partition]), seed
        )
        return pa.table({"partition": [partition], "router": [router.to_bytes()]})

    sample_fractions = np.where(split_counts > 1, sample_size / np.maximum(sizes, 1), 0)
    with_draw = vectors.withColumn(
        "draw", F.xxhash64(F.lit(seed), "partition", "vec_id") / 2.0**64 + 0.5
    )
    samples = with_draw.filter(
        F.col("draw") < F.lit(sample_fractions)[F.col("partition")]
    ).groupBy("partition")
    fitted = samples.applyInArrow(fit_branch, "partition long, router binary").collect()
    return {partition: Router.from_bytes(router) for partition, router in fitted}


def _materialise_vectors(
    valid_vectors: DataFrame, router: RouterTree
) -> tuple[DataFrame, np.ndarray]:
    """Materialise the vectors with their assigned ``partition`` and return them with the row count per partition."""

    @F.arrow_udf("long")
    def assign_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.home(to_matrix(vectors)))

    vectors = materialize_table(
        valid_vectors.withColumn("partition", assign_partition("embedding"))
    )
    return vectors, _count_rows_by_partition(vectors, router)


def _calibrate_probe_count(
    vectors: DataFrame, router: RouterTree, holdout: pa.Table, k: int, min_recall: float
) -> tuple[int, float]:
    """Return the smallest probe count that reaches ``min_recall`` on the holdout queries, and the recall achieved."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partitions = pa.table(batch.select(["vec_id", "partition"]))
            yield from _exact_knn(holdout, pa.table(batch), k).join(
                partitions, "vec_id", use_threads=False
            ).to_batches()

    ground_truth = _select_top_k(
        vectors.mapInArrow(search_batches, f"{_MATCHES_SCHEMA}, partition long"), k
    ).collect()
    partition_ranks = dict(
        zip(
            holdout["vec_id"].to_pylist(),
            router.ranking(to_matrix(holdout["embedding"])).argsort() + 1,
        )
    )
    required_probes = np.array(
        [partition_ranks[match.query_id][match.partition] for match in ground_truth]
    )
    probes = int(np.quantile(required_probes, min_recall, method="inverted_cdf"))
    return probes, float(np.mean(required_probes <= probes))


def _exact_knn(queries: pa.Table, indexed_vectors: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest indexed vectors for each query, excluding its own id."""
    query_ids = queries["vec_id"].to_numpy()
    ids = indexed_vectors["vec_id"].to_numpy()
    matches = [(query_ids[:0], ids[:0], np.zeros(0))]
    if len(queries) and len(indexed_vectors):
        points = to_matrix(queries["embedding"])
        vectors = to_matrix(indexed_vectors["embedding"])
        for query_id, point, candidates in zip(
            query_ids, points, _iter_candidates(points, vectors, k + 1)
        ):
            candidates = candidates[ids[candidates] != query_id]
            scores = np.sqrt(np.square(vectors[candidates] - point).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _iter_candidates(
    points: np.ndarray, vectors: np.ndarray, num_neighbours: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the vectors that may be among each point's ``num_neighbours`` nearest, given rounding error."""
    block_size = max(_DISTANCES_PER_BATCH // len(vectors), 1)
    kth = min(num_neighbours, len(vectors)) - 1
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        distances = squared_distances(block, vectors)
        cutoffs = np.partition(distances, kth, axis=1)[:, kth]
        cutoffs += _ROUNDING_TOLERANCE * (
            np.abs(cutoffs) + np.square(block).sum(axis=1)
        )
        yield from map(np.flatnonzero, ~(distances > cutoffs[:, None]))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _count_rows_by_partition(df: DataFrame, router: RouterTree) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _salt_count(counts: np.ndarray, part_rows: int) -> Column:
    """Return the number of salt buckets for each row's partition."""
    return F.lit(-(-counts // part_rows))[F.col("partition")]


def _assign_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.when(num_salts > 0, F.sequence(F.lit(0), num_salts - 1)))
