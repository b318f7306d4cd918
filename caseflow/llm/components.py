"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text_arrays import stored

# Nodes a task connects in memory before it passes them on.
HELD_NODES = 500_000


def _task_stars(edges: DataFrame) -> DataFrame:
    """The edges ``(a, b)``, with what each task can connect by itself reduced to ``(node, smallest node)``."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(x: int) -> int:
            while (y := above.get(x, x)) != x:
                above[x] = above.get(y, y)
                x = y
            return x

        def stars() -> pa.RecordBatch:
            nodes = list(above)
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["a", "b"])

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
            if len(above) > HELD_NODES:
                yield stars()
                above.clear()
        yield stars()

    return edges.select("a", "b").mapInArrow(contract, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of the edges ``(a, b)``.

    Edges lead from a larger node to a smaller one.  In turn, nodes move on to the
    smallest neighbour of the node they point to, and the nodes that one node points to
    are linked with the smallest of them, until every node points to one root.  Loops
    and repeated edges are allowed; nodes without another neighbour do not appear.
    """
    now, deeper = stored(_task_stars(edges), "edges"), True
    while True:
        pointers = now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
            now.select(F.col("b").alias("node"), F.col("b").alias("root")))
        least = stored(pointers.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other")), "roots")
        if least.where("root <> other").isEmpty():
            return least.select("node", "root")
        if deeper:
            moved = now.join(least, F.col("b") == F.col("node")).select("a", F.col("root").alias("b"))
        else:
            moved = now.join(least, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        now, deeper = stored(_task_stars(moved), "edges"), not deeper
