"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is not null, empty or all zeros, and has no null or non-finite components."""
    all_finite = F.forall(
        "embedding", lambda component: F.abs(component) < float("inf")
    )
    return F.coalesce(
        all_finite & F.exists("embedding", lambda component: component != 0),
        F.lit(False),
    )


def deduplicate_by_id(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping the row that sorts highest by ``columns``."""
    with_id = embeddings.filter(F.col("vec_id").isNotNull())
    deduped = with_id.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.struct(*columns)).alias("row")
    )
    return deduped.select("vec_id", "row.*")


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows of ``left`` and ``right`` with one matrix product."""
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances
