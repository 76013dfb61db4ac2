"""Approximate nearest neighbours of many query vectors by learned partitions.

``logtally.llm.routing`` learns partitions from a bounded sample.  Every vector is placed in
one, and every query is compared with all vectors of the partitions that most probably hold
its neighbours; as many are searched as the wanted recall took on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm import routing
from logtally.operators.components import materialise

#: Distinct vectors that the partitions are learnt from, vectors in a partition, and partitions (as a power of 2) at most.
SAMPLE, PART, HALVINGS = 8_192, 4_096, 7
#: Vectors that a task holds at once, and queries that it compares with them at once.
CELL, QUERIES = 8_192, 512


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, as far as they are found.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding`` (an array of numbers); other
    columns are ignored.  Rows for which ``is_query`` holds are queries, every row is a
    candidate for all others, and ``recall`` is the share of neighbours to find.  A vector
    that is null, empty or zero or has null or non-finite components takes no part, nor has
    a row without an id; of rows that repeat an id, the smallest vector counts; a shorter
    vector counts as filled up with zeros.  Returns ``query_id, rank`` (from 1), ``vec_id,
    score``, ties to the smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite & F.col("vec_id").isNotNull())
    # Equal vectors have equal neighbours: their hashes stand for them, and more than k copies change nothing.
    same = F.struct(F.xxhash64(F.lit(1), "embedding").alias("a"), F.xxhash64(F.lit(2), "embedding").alias("b"))
    whole = materialise(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select("vec_id", "embedding", same.alias("same"), is_query.alias("query")))
    copy = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    candidates = materialise(whole.withColumn("copy", copy).where(F.col("copy") <= k + 1))
    asked = whole.where("query").withColumn("copy", copy).where("copy = 1")
    count, size = candidates.agg(F.count_if(F.col("copy") == 1), F.max(F.size("embedding"))).first()

    router = _learnt(candidates.where("copy = 1"), count, size, recall) if count else None
    placed = materialise(_routed(candidates, router, size or 0, 1))
    slots = materialise(placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("slots")))
    here = placed.join(slots, "part").withColumn("slot", F.pmod(F.xxhash64("vec_id"), "slots").cast("int"))
    there = _routed(asked, router, size or 0, router.probes if router else 1).join(slots, "part").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    both = here.withColumn("asks", F.lit(False)).unionByName(there.withColumn("asks", F.lit(True)))
    cells = both.select("part", "slot", "asks", "vec_id", "vector").repartition("part", "slot").sortWithinPartitions("part", "slot", "asks")
    found = cells.mapInArrow(lambda batches: _compared(batches, k + 1), "asked long, vec_id long, score double")

    order = [F.desc("score"), "vec_id"]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("rank") <= k + 1)
    lists = materialise(best.join(asked.select(F.col("vec_id").alias("asked"), "same"), "asked").select("same", "vec_id", "score"))
    return (whole.where("query").select(F.col("vec_id").alias("query_id"), "same").join(lists, "same").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _learnt(distinct: DataFrame, count: int, size: int, recall: float) -> routing.Router | None:
    """Partitions of about ``PART`` vectors; none for a table that one partition holds."""
    halvings = min(HALVINGS, (count // PART).bit_length())
    if not halvings:
        return None
    sample = distinct.orderBy("same").limit(SAMPLE).select("embedding").toArrow()
    return routing.fit(_filled(sample["embedding"].combine_chunks(), size), halvings, recall)


def _filled(lists: pa.Array, size: int) -> np.ndarray:
    filled = np.zeros((len(lists), size))
    filled[np.arange(size) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return filled


def _routed(rows: DataFrame, router: routing.Router | None, size: int, most: int) -> DataFrame:
    """``vec_id, part, vector`` for the ``most`` likeliest partitions of every row."""
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _filled(batch["embedding"], size)
            parts = np.zeros((len(vectors), 1), dtype=np.int32)
            if shared.value:
                parts = np.argsort(-shared.value.scores(vectors), axis=1, kind="stable")[:, :most].astype(np.int32)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            for part in parts.T:
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(part), packed], ["vec_id", "part", "vector"])

    return rows.select("vec_id", "embedding").mapInArrow(route, "vec_id long, part int, vector binary")


def _compared(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` matches in a cell for every query in it; a cell's vectors come before its queries."""
    held: list[pa.RecordBatch] = []
    cell = None
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("part", "slot", "asks")), strict=True))
        at = 0
        for (*place, asks), same in groupby(keys):
            rows = batch.slice(at, sum(1 for _ in same))
            at += rows.num_rows
            if place != cell:
                held, cell, ids = [], place, None
            if not asks:
                held.append(rows)
                continue
            if ids is None:
                ids = np.concatenate([x["vec_id"].to_numpy() for x in held])
                by_id = np.argsort(ids)
                ids, vectors = ids[by_id], np.concatenate([_unpacked(x) for x in held])[by_id]
            for begin in range(0, rows.num_rows, QUERIES):
                some = rows.slice(begin, QUERIES)
                scores = _unpacked(some) @ vectors.T
                best = _largest(scores, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some["vec_id"].to_numpy()[best[0]], ids[best[1]], scores[best])], ["asked", "vec_id", "score"])


def _unpacked(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype=np.float64).reshape(rows.num_rows, -1)


def _largest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``k`` largest scores of each row are, and all that equal the last of them."""
    if scores.shape[1] <= k:
        return np.nonzero(np.ones(scores.shape, dtype=bool))
    return np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
