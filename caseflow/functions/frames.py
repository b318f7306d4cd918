"""Helpers that combine small, bounded results without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row results into a single row.

    Each frame holds at most one row and the frames' column names are
    distinct.  The frames are stacked with ``unionByName`` (missing columns
    null) and folded by one global aggregate, so no join is planned.  A frame
    without rows contributes nulls.
    """
    names = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of an at-most-one-row result to every row of ``df``.

    The row (a global aggregate, or a top-1 pick) is fetched once and added
    as literals, so the plan needs no join.  Without a row the result is
    empty, as an inner join with an empty side would be.
    """
    row = totals.first()
    if row is None:
        return df.where(F.lit(False)).select(
            "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in totals.schema.fields]
        )
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in totals.schema.fields])
