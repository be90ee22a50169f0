"""Utilities for deduplicating embeddings into nodes and processing them as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsight.workspace import Measured, materialize_with_stats


def hash_vector(vector_col: str = "embedding") -> Column:
    """Return a 64-bit hash that identifies the vector, aliased as `node`.

    The hash is null if the vector has no direction: it is null, empty or all zeros, or has a null
    or non-finite component.
    """
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector_col, lambda value: value != 0)
    return F.when(is_valid, F.xxhash64(vector_col)).alias("node")


def deduplicate_vectors(df: DataFrame, *aggs: Column, **stats: Column) -> Measured:
    """Materialize one `embedding` per non-null `node` and record the maximum `dimension`."""
    grouped = df.filter("node IS NOT NULL").groupBy("node")
    deduplicated_df = grouped.agg(F.first("embedding").alias("embedding"), *aggs)
    return materialize_with_stats(
        deduplicated_df, as_table=True, dimension=F.max(F.size("embedding")), **stats
    )


def sample_node_vectors(
    nodes_df: DataFrame, num_nodes: int, sample_size: int
) -> pa.RecordBatch:
    """Sample up to `sample_size` nodes. Node ids are hashes, so the lowest form a uniform sample.

    Ids well above the expected cutoff are filtered out during the scan, so the number of rows
    merged across partitions does not grow with the partition count.
    """
    hash_cutoff = min((2 * sample_size + 100) * 2**64 // num_nodes, 2**64 - 1) - 2**63
    candidates_df = nodes_df.filter(F.col("node") <= hash_cutoff).select(
        "node", "embedding"
    )
    return (
        candidates_df.orderBy("node")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaled so that squaring cannot overflow.

    Each row is scaled by a power of two, which preserves cosine similarity with no rounding error.
    """
    matrix = np.zeros((len(vectors), dimension))
    value_mask = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)


def compute_principal_axes(centered: np.ndarray, num_axes: int) -> np.ndarray:
    """Return up to `num_axes` leading principal axes of a mean-centered matrix, as columns."""
    return np.linalg.eigh(centered.T @ centered)[1][:, ::-1][:, :num_axes]


def generate_random_rotation(rng: np.random.Generator, dimension: int) -> np.ndarray:
    """Generate a random orthogonal matrix."""
    return np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
