"""Embedding vectors as whole numbers, so that distances and scores are exact and equal on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, vector: str, scale: int, largest: int) -> DataFrame:
    """``df`` with ``vector`` as ``array<int>``: each component x becomes floor(``scale`` * x).

    Rows without a usable vector go: null or empty ones, those with a null or non-finite component, and those whose
    length is not the most common one.  Scaled components are held to -``largest`` to ``largest``, so that sums of their
    products stay within 64 bits.
    """
    x = F.col(vector)
    unusable = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = df.where(x.isNotNull() & (F.size(x) > 0) & ~unusable)
    width = kept.groupBy(F.size(x).alias("width")).count().orderBy(F.desc("count"), "width").first()
    kept = kept.where(F.size(x) == (width["width"] if width else 0))
    low, high = F.lit(-float(largest)), F.lit(float(largest))
    # held to the range before rounding, because floor() turns very large numbers into other ones
    whole = F.transform(x, lambda c: F.floor(F.greatest(low, F.least(high, c.cast("double") * scale))).cast("int"))
    return kept.withColumn(vector, whole)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
