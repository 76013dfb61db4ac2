"""Comparing all members of a bucket with each other, whatever the bucket's size.

A bucket is cut into blocks of bounded weight, and every pair of blocks is a cell
that one task can hold.  Tasks read their cells as sorted Arrow batches, compare in
numpy and return per member at most one link for each cell, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.components import materialise

#: Columns that name a cell, beside the bucket's own column.
CELL = ["low", "high"]


def into_cells(members: DataFrame, bucket: str, member: str, weight: Column, most: int) -> DataFrame:
    """``members`` of buckets with at least two, with ``block`` and the cells it is in.

    Blocks weigh about ``most`` each.  A bucket of one block has the one cell (0, 0).
    """
    weighed = members.groupBy(bucket).agg(F.count(F.lit(1)).alias("_members"), F.sum(weight).alias("_weight"))
    shared = materialise(weighed.where("_members > 1").select(bucket, F.ceil(F.col("_weight") / most).cast("int").alias("_blocks")))
    block = F.pmod(F.xxhash64(member), F.greatest("_blocks", F.lit(1))).cast("int")
    return (members.join(shared, bucket).withColumn("block", block)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.greatest("_blocks", F.lit(1)) - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_other", "_blocks"))


def by_cell(cells: DataFrame, bucket: str) -> DataFrame:
    """Bring the members of each cell together, in sorted order."""
    return cells.repartition(bucket, *CELL).sortWithinPartitions(bucket, *CELL)


def whole_cells(batches: Iterator[pa.RecordBatch], bucket: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole cells, and a number for each row that tells its cell."""
    waiting: list[pa.RecordBatch] = []

    def numbered(rows: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(rows).combine_chunks()
        return table, np.cumsum(_edges(table, bucket))

    for batch in batches:
        if not batch.num_rows:
            continue
        edges = np.flatnonzero(_edges(batch, bucket))
        same = bool(waiting) and all(waiting[-1][c][-1] == batch[c][0] for c in (bucket, *CELL))
        if waiting and not same:
            yield numbered(waiting)
            waiting = []
        last = int(edges[-1])
        if last:
            yield numbered([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield numbered(waiting)


def _edges(rows: pa.RecordBatch | pa.Table, bucket: str) -> np.ndarray:
    """True where a row begins another cell than that of the row before."""
    edge = np.zeros(rows.num_rows, dtype=bool)
    edge[0] = True
    for name in (bucket, *CELL):
        column = rows[name].to_numpy() if isinstance(rows, pa.Table) else rows[name].to_numpy(zero_copy_only=False)
        edge[1:] |= column[1:] != column[:-1]
    return edge


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 linked as ``a[k] - b[k]``: the smallest row each is connected to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, a, least)
        np.minimum.at(moved, b, least)
        moved = moved[moved]
        if np.array_equal(moved, root):
            return root
        root = moved
