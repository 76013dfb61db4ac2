"""Exact best matches of query vectors by a three-phase uniform threshold.

The components of the vectors are cut into parts, and each part has its own list of
partial scores.

1. Every task lists the best entries of its candidates.  The k-th best score of a query
   over all tasks is a safe cutoff.
2. A candidate that reaches the cutoff reaches ``cutoff / parts`` in some list, so
   only entries from there on are collected.
3. Their full scores are resolved exactly, and the best k stay.

Candidates are grouped around sample vectors into blocks with a centre and a radius,
which bound the score that any of a block's candidates can have.  In both passes a block
is compared only with queries whose cutoff it may reach; the more the vectors cluster, the
more blocks are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.operators.components import materialise

#: Candidates and queries that are compared at once, and lists of partial scores.
CANDIDATES, QUERIES, PARTS = 2_048, 1_024, 2

#: Most sample vectors around which candidates are grouped; they only decide how many blocks can be skipped.
CENTRES = 1_024

#: Most tasks among which candidates are dealt, and blocks of queries that a task keeps lists for.
CANDIDATE_TASKS, QUERY_BLOCKS = 1_024, 32

_NONE = np.iinfo(np.int64).min


def best_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k best candidates of every query by integer inner product.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding`` (an array of numbers);
    other columns are ignored.  Components become ``floor(scale * x)``.  Rows for which
    ``is_query`` holds are queries, and every row is a candidate for all others.  A
    vector that is null or has null or non-finite components takes no part, nor has a
    row without an id; of rows that repeat an id, the smallest vector counts; a shorter
    vector is filled up with zeros.  Returns ``query_id, rank`` (from 1), ``vec_id,
    score``, ties to the smaller vec_id.  Scores are exact while they fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite & F.col("vec_id").isNotNull())
    whole = materialise(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("embedding"), is_query.alias("query")))
    count, queries, size = whole.agg(F.count(F.lit(1)), F.count_if("query"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    groups = min(CENTRES, math.ceil(count / CANDIDATES))
    centres = _filled(pa.array([r["embedding"] for r in whole.orderBy(F.xxhash64("vec_id")).limit(groups).collect()] or [[]], pa.list_(pa.int64())), size)
    near = _with_nearest(whole, centres).repartitionByRange(max(1, min(CANDIDATE_TASKS, math.ceil(count / CANDIDATES))), "near", "vec_id")
    candidates = _blocks(near.sortWithinPartitions("near"), CANDIDATES, size)

    def matches(asked: DataFrame, pick) -> DataFrame:
        dealt = asked.select("vec_id", "embedding", F.lit(0).alias("near"), "cutoff").repartition(max(1, math.ceil(queries / QUERIES / QUERY_BLOCKS)))
        blocks = _blocks(dealt, QUERIES, size).select(*(F.col(c).alias("query_" + c) for c in ("ids", "cutoffs", "vectors")))
        return (candidates.select("ids", "vectors").crossJoin(blocks)  # of blocks, not of rows
                .mapInArrow(lambda batches: _best_of_task(batches, pick, k), "query_id long, vec_id long, score long"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = whole.where("query")
    listed = matches(asked.withColumn("cutoff", F.lit(None).cast("long")), _best_of_lists)
    cutoffs = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).where(F.col("rank") == k)
    known = asked.join(cutoffs.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")), "vec_id", "left")
    return (matches(materialise(known), _above_cutoff)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _filled(lists: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of ``size`` columns, with zeros at their ends."""
    rows = np.zeros((len(lists), size), dtype=np.int64)
    rows[np.arange(size) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return rows


def _with_nearest(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vec_id, embedding, near, cutoff``: rows with the number of the nearest centre, and no cutoff."""
    points = centres.astype(np.float64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = np.square(points).sum(axis=1) - 2 * _filled(batch["embedding"], points.shape[1]).astype(np.float64) @ points.T
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(distance.argmin(axis=1).astype(np.int32)), none], ["vec_id", "embedding", "near", "cutoff"])

    return rows.select("vec_id", "embedding").mapInArrow(add, "vec_id long, embedding array<long>, near int, cutoff long")


def _blocks(rows: DataFrame, most: int, size: int) -> DataFrame:
    """Blocks of ids, cutoffs and vectors: up to ``most`` neighbouring rows with the same ``near``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            borders = np.flatnonzero(np.diff(batch["near"].to_numpy())) + 1
            for start, end in zip([0, *borders], [*borders, batch.num_rows], strict=True):
                for part in (batch.slice(at, min(most, end - at)) for at in range(start, end, most)):
                    columns = part["vec_id"].to_numpy(), part["cutoff"].fill_null(_NONE).to_numpy(), _filled(part["embedding"], size)
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["ids", "cutoffs", "vectors"])

    return materialise(rows.select("vec_id", "near", "cutoff", "embedding").mapInArrow(pack, "ids binary, cutoffs binary, vectors binary"))


def _best_of_task(batches: Iterator[pa.RecordBatch], pick, k: int) -> Iterator[pa.RecordBatch]:
    """The k best entries of every query among all candidates of a task.

    ``pick`` names the pairs of two blocks that may be among them.  The k-th best score so
    far is a cutoff for the blocks that follow.
    """
    best: dict[int, tuple[np.ndarray, ...]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            ids, vectors, query_ids, cutoffs, queries = (np.frombuffer(batch[c][row].as_buffer() or b"", dtype=np.int64) for c in ("ids", "vectors", "query_ids", "query_cutoffs", "query_vectors"))
            vectors, queries = vectors.reshape(len(ids), -1), queries.reshape(len(query_ids), -1)
            none = np.empty(0, dtype=np.int64)
            _, cutoffs, *entries = best.get(query_ids[0], (query_ids, cutoffs, none, none, none))
            able = np.flatnonzero(_highest_scores(queries, vectors) >= cutoffs)
            if len(able):
                lists = _partial_scores(queries[able], vectors)
                q, v = pick(lists, cutoffs[able], query_ids[able, None] == ids, k)
                score = sum(partial[q, v] for partial in lists).astype(np.int64)
                kept = score >= cutoffs[able[q]]
                found = able[q[kept]], ids[v[kept]], score[kept]
                best[query_ids[0]] = query_ids, *_merged(cutoffs, [np.concatenate(x) for x in zip(entries, found, strict=True)], k)
    for query_ids, _, q, v, score in best.values():
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[q], v, score)], ["query_id", "vec_id", "score"])


def _merged(cutoffs: np.ndarray, entries: list[np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """The k best of ``entries`` (query, vec_id, score) for each query, after the cutoffs they give."""
    q, v, score = entries
    order = np.lexsort((v, -score, q))
    rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
    last, kept = order[rank == k - 1], order[rank < k]
    cutoffs = cutoffs.copy()
    cutoffs[q[last]] = np.maximum(cutoffs[q[last]], score[last])
    return cutoffs, q[kept], v[kept], score[kept]


def _highest_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each query a score that none of ``vectors`` exceeds, from their centre and radius."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    centre = vectors.mean(axis=0)
    radius = np.sqrt(np.square(vectors - centre).sum(axis=1).max())
    length = np.sqrt(np.square(queries).sum(axis=1))
    rounding = 1 + 1e-9 * length * (radius + np.sqrt(np.square(centre).sum()))
    return queries @ centre + length * radius + rounding


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Inner products by part; in floating point where that is exact."""
    size = queries.shape[1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
    kind = np.float64 if largest < 2**53 else np.int64
    return [queries[:, columns].astype(kind) @ vectors[:, columns].astype(kind).T for columns in np.array_split(np.arange(size), PARTS)]


def _best_of_lists(lists: list[np.ndarray], cutoffs: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.zeros(own.shape, dtype=bool)
    for partial in lists:
        partial[own] = partial.min(initial=0) - 1
        best = np.argpartition(-partial, min(k, partial.shape[1]) - 1, axis=1)[:, :k]
        np.put_along_axis(found, best, True, axis=1)
    return np.nonzero(found & ~own)


def _above_cutoff(lists: list[np.ndarray], cutoffs: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.zeros(own.shape, dtype=bool)
    for partial in lists:
        found |= partial >= (cutoffs // PARTS)[:, None]
    return np.nonzero(found & ~own)
