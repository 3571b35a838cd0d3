"""Embedding vectors as whole numbers, so that scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_whole_vectors(rows: DataFrame, scale: int, column: str = "embedding", parts: int = 1) -> DataFrame:
    """``rows`` with ``vector``: every component of ``column`` times ``scale``, rounded down.

    Rows whose vector is null or has a null or non-finite component are left out.  Where
    lengths differ, shorter vectors are filled with zeros to the longest one, and to a length
    that ``parts`` divides.  An existing column ``vector`` is replaced.
    """
    there = F.coalesce(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    kept = rows.filter(there)
    longest = kept.agg(F.max(F.size(column))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column))
    return kept.withColumn("vector", F.when(F.size(column) == width, whole).otherwise(F.concat(whole, missing)))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix.  Products are exact as long as they stay below 2 to the 53."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
