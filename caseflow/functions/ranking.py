"""Distributed ranking of a whole table.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  :func:`global_rank` instead range-partitions the rows by the
ranking order, numbers rows inside each sorted partition, and adds the number
of rows in all earlier partitions.  The only small table is one count per
partition, which is broadcast.

Range boundaries come from a sample of the input, and the input's row order
after a shuffle is not fixed, so the partitioned rows are checkpointed once:
the per-partition counts and the numbering then read the same partitions, and
a lost executor recomputes from the checkpoint, not from a new sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must break all ties (end it with a unique key) so the numbering
    is deterministic and repeats exactly when a task is recomputed.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_p").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_p", (F.sum("_size").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return placed.join(F.broadcast(offsets), "_p", "left").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_i") + F.lit(1)).alias(name)
    )
