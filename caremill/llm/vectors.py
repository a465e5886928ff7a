"""Validate, sample and normalise embeddings for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, xxhash64

from caremill.llm.arrays import unnest


def filter_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and ``extra_cols`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(col("vec_id").cast("long"), "embedding", *extra_cols)


def sample_vectors(vectors: DataFrame, count: int) -> pa.Table:
    """Collect a deterministic sample of up to ``count`` rows, selected and ordered by the hash of ``vec_id``."""
    return (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(count)
        .toArrow()
        .combine_chunks()
    )


def to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return the L2-normalised vectors as a float64 matrix. Shorter vectors are zero-padded."""
    values, offsets = unnest(
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width or 1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]
