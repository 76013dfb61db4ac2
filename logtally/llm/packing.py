"""Packing documents into batches of similar length.

A histogram of all lengths is summed up on the cluster.  Dynamic programming over it
chooses the bucket boundaries that need the least padding.  Each bucket pads to its
longest document, and its documents fill batches up to a budget of tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths up to this are told apart exactly, longer ones to one part in half of it.
FINEST = 256


def length_histogram(lengths: DataFrame, length: Column, budget: int) -> pd.DataFrame:
    """``longest, documents`` per class of lengths, in order; a few thousand rows at most.

    No class has lengths on both sides of ``budget``.
    """
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - int(np.log2(FINEST)) + 1, F.lit(0)))
    classes = lengths.groupBy(F.ceil(length / step).alias("a"), step.alias("b"), (length > budget).alias("c")).agg(F.max(length).alias("longest"), F.count(F.lit(1)).alias("documents"))
    return classes.select("longest", "documents").toPandas().sort_values("longest", ignore_index=True)


def best_boundaries(longest: np.ndarray, documents: np.ndarray, buckets: int, budget: float = np.inf) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least padded length in all.

    No bucket has lengths on both sides of ``budget``, so that there are two at least if
    the lengths lie on both.
    """
    n = len(longest)
    if not n:
        return [0]
    before = np.concatenate([[0], np.cumsum(documents)]).astype(float)
    within = int(np.searchsorted(longest, budget, side="right"))
    cost = longest * before[1:]
    if within:
        cost[within:] = np.inf
    choice = []
    for _ in range(max(min(buckets, n) - 1, int(0 < within < n))):
        options = np.full(n, np.inf)
        begins = np.zeros(n, dtype=int)
        for end in range(1, n):
            padded = cost[:end] + longest[end] * (before[end + 1] - before[1 : end + 1])
            if end >= within > 0:
                padded[: within - 1] = np.inf
            begins[end] = padded.argmin()
            options[end] = padded[begins[end]]
        choice.append(np.where(options < cost, begins, -1))
        cost = np.minimum(options, cost)
    ends, at = [n - 1], n - 1
    for begins in reversed(choice):
        if begins[at] >= 0:
            at = int(begins[at])
            ends.append(at)
    return [int(longest[k]) for k in reversed(ends)]


def add_batches(docs: DataFrame, length: Column, budget: int = 16_384, buckets: int = 16) -> DataFrame:
    """``docs`` with ``length, bucket, padded_length`` and ``batch``.

    ``length`` is the number of tokens, 0 for null.  The documents of a batch are of one
    bucket, and their padded lengths add up to ``budget`` at most; a longer document is a
    batch of its own.  Every task fills its own batches from the rows it reads, so no row is
    moved, and at most one batch per bucket and task is left partly filled.  Batch numbers
    are unique.  The four columns replace existing ones of the same name.
    """
    length = F.coalesce(length, F.lit(0)).cast("long")
    histogram = length_histogram(docs, length, budget)
    ends = best_boundaries(histogram["longest"].to_numpy(), histogram["documents"].to_numpy(), buckets, budget)

    @F.pandas_udf("long")
    def fill(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        first = TaskContext.get().partitionId() << 33
        current: dict[int, int] = {}
        rows, opened = Counter(), 0
        for bucket in parts:
            numbers = []
            for b in bucket:
                if rows[b] % max(1, budget // max(1, ends[b])) == 0:
                    current[b] = first + opened
                    opened += 1
                rows[b] += 1
                numbers.append(current[b])
            yield pd.Series(numbers, dtype="int64")

    upper = F.array(*(F.lit(e).cast("long") for e in ends))
    return (docs.withColumn("length", length)
            .withColumn("bucket", F.size(F.filter(upper, lambda end: end < F.col("length"))))
            .withColumn("padded_length", F.element_at(upper, F.col("bucket") + 1))
            .withColumn("batch", fill("bucket")))
