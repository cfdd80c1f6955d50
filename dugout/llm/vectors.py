"""Helpers for embedding columns (arrays of numbers)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(embedding: Column | str) -> Column:
    """Whether a vector is there, not empty, and holds neither nulls nor infinite or undefined numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def matrix(embeddings: pa.Array | pa.ChunkedArray, columns: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    sizes = embeddings.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(sizes.max(initial=0), columns or 0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = embeddings.flatten().to_numpy(zero_copy_only=False)
    return out
