"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to equally filled bins, the bins are the coordinates of
a point, and rows are sorted by the point's index on the Hilbert curve.  Points
that are near on the curve are near in every dimension, so each run of the order
covers a small box and a reader skips most shards by their column statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.functions.ranking import global_rank

BITS = 8


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Curve index of each row of integer coordinates below 2**bits (Skilling's transform)."""
    x = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inside = (x[i] & q) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ turn) >> level) & 1)
    return index


def _sort_number(df: DataFrame, name: str) -> Column:
    """A number that orders the column's values; of strings, the 7 bytes after their common beginning."""
    if not isinstance(df.schema[name].dataType, StringType):
        return F.col(name).cast("double")
    low, high = df.agg(F.min(name), F.max(name)).first()
    low, high = (low or "").encode(), (high or "").encode()
    common = next((i for i, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
    digits = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), common + 1, 7)), 14, "0")
    return F.conv(digits, 16, 10).cast("double")


def with_curve_index(df: DataFrame, dims: list[str], name: str = "curve", bits: int = BITS) -> DataFrame:
    """Add the Hilbert index of the ``dims`` columns; a null counts as the lowest value."""
    numbers = [_sort_number(df, d) for d in dims]
    cuts = [(i + 1) / 2**bits for i in range(2**bits - 1)]
    found = df.agg(*[F.percentile_approx(n, cuts, 10_000).alias(f"_{i}") for i, n in enumerate(numbers)]).first()
    bounds = [np.array(b if b is not None else [], dtype=float) for b in found]

    @F.pandas_udf("bigint")
    def index(values: pd.DataFrame) -> pd.Series:
        bins = [np.searchsorted(b, values.iloc[:, i].fillna(-np.inf), side="left") for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(np.stack(bins, axis=1), bits))

    return df.withColumn(name, index(F.struct(*[n.alias(f"d{i}") for i, n in enumerate(numbers)])))


def curve_shards(df: DataFrame, dims: list[str], tie: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (position in the shard, from 0) to every row.

    Rows are ordered by curve index, then by the ``tie`` columns, and cut into
    runs whose row counts differ by one at most.  An empty table stays empty.
    Columns named shard, slot or curve are replaced.
    """
    kept = df.drop("shard", "slot", "curve")
    total = kept.count()
    ranked = global_rank(with_curve_index(kept, dims), [F.col("curve"), *map(F.col, tie)], "_rank")
    at = F.col("_rank") - 1
    shard = F.expr(f"(_rank - 1) * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")  # smallest position that falls into the shard
    return ranked.withColumn("shard", shard).withColumn("slot", at - first).select(
        *kept.columns, "curve", F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one sorted Parquet folder per shard below the new folder ``path``."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
