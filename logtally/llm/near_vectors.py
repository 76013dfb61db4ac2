"""Near-duplicate embedding vectors by learnt binary codes.

Iterative quantisation turns a bounded sample of the vectors until the signs of their
components, cut at the medians, lose as little as possible: these are balanced binary codes.
Several such rotations give long codes.  They are cut into pieces, each with a table of its
own, and vectors meet if they agree in one piece, so that pairs whose codes differ in fewer
bits than there are tables are sure to meet.  Tables are added until sample vectors meet
partners made at the wanted cosine.  Pairs that meet are compared by their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import blocks
from logtally.operators.components import connected_components, materialise

#: Vectors in a block, vectors to learn codes from, and vectors that share a key on average.
BLOCK, SAMPLE, SHARED = 4_096, 4_096, 2_048
#: The share of sample pairs at the wanted cosine that may not meet, and tables at most.
MISSED, TABLES = 0.003, 64


def _unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def quantised(vectors: np.ndarray, rng: np.random.Generator, turns: int = 20) -> np.ndarray:
    """A rotation under which the signs of the components stay as close to ``vectors`` as can be."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = left @ right
    return rotation


def learnt_tables(sample: np.ndarray, bits: int, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables as directions and cuts, a bit each, for unit vectors.

    If ``TABLES`` are too few, keys get shorter; keys of no bits bring all vectors together.
    """
    rng = np.random.default_rng(7)
    aside = rng.normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = cosine * sample + (1 - cosine**2) ** 0.5 * aside
    centred = sample - sample.mean(axis=0)
    for size in range(min(bits, sample.shape[1]), 0, -1):
        tables, apart = [], np.ones(len(sample), dtype=bool)
        while len(tables) < TABLES:
            rotation = quantised(centred, rng)
            cuts = np.median(sample @ rotation, axis=0)
            for at in range(0, sample.shape[1] - size + 1, size):
                tables.append((rotation[:, at : at + size], cuts[at : at + size]))
                apart &= _keys(sample, tables[-1]) != _keys(partners, tables[-1])
                if apart.mean() <= MISSED:
                    return tables
    return [(np.zeros((sample.shape[1], 0)), np.zeros(0))]


def _keys(unit: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    directions, cuts = table
    return (unit @ directions > cuts) @ (1 << np.arange(len(cuts)))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, all_pairs: bool = False) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group linked ones.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding`` (an array of numbers);
    other columns are ignored.  A vector that is null, empty or zero, or has null or
    non-finite components, links with nothing, nor does a row without a vec_id; rows that
    repeat one count as rows of their own; a shorter vector counts as filled up with zeros.
    About one link in a few hundred is missed near the wanted cosine, and fewer above it;
    ``all_pairs`` finds every one, in a time that grows with the square of the number of
    vectors.  Returns per row ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable, itself included) and ``kept`` (true for
    that row).
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = materialise(rows.withColumn("embedding", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding"))))
    distinct = materialise(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    size, count = distinct.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    bits = 0 if all_pairs else max(4, (count // SHARED).bit_length())
    sample = distinct.orderBy(F.xxhash64("embedding"), "node").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    tables = distinct.sparkSession.sparkContext.broadcast(learnt_tables(_unit(_filled(sample, size)), bits, cosine))
    packed = materialise(distinct.select("node", "copies", "embedding").mapInArrow(lambda batches: _packed(batches, size, tables.value), "node long, copies long, vector binary, keys array<long>"))
    found = materialise(_compared(packed, cosine))
    labels = connected_components(found.select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = materialise(distinct.join(links, "node", "left").join(labels, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "node").alias("component_id")))
    return (rows.join(grouped, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _filled(lists: pa.Array, size: int) -> np.ndarray:
    filled = np.zeros((len(lists), size))
    filled[np.arange(size) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return filled


def _packed(batches: Iterator[pa.RecordBatch], size: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of ``size`` doubles, with their key in every table."""
    for batch in batches:
        if batch.num_rows:
            unit = _unit(_filled(batch["embedding"], size))
            keys = np.stack([_keys(unit, table) * len(tables) + k for k, table in enumerate(tables)], axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * len(tables), pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], pa.array([v.tobytes() for v in unit], pa.binary()), lists], ["node", "copies", "vector", "keys"])


def _compared(packed: DataFrame, cosine: float) -> DataFrame:
    """Per node and cell: how many rows its links there reach, and one node it is connected to.

    Two nodes count in the first table in which they agree.
    """
    members = blocks.into_cells(packed.select("node", F.explode("keys").alias("key")), "key", "node", F.lit(1), BLOCK)
    cells = blocks.by_cell(members.join(packed, "node"), "key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in blocks.whole_cells(batches, "key"):
            node, copies, block, low, high, key = (rows[c].to_numpy() for c in ("node", "copies", "block", "low", "high", "key"))
            unit = np.frombuffer(b"".join(rows["vector"].to_pylist()), dtype=np.float64).reshape(len(node), -1)
            keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
            links = np.zeros(len(node), dtype=np.int64)
            pairs = [np.empty((2, 0), dtype=np.int64)]
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                one, other = (begin + np.flatnonzero(block[begin:end] == side[begin]) for side in (low, high))
                facing, earlier = unit[other].T, int(key[begin] % keys.shape[1])
                for at in range(0, len(one), 256):
                    a, b = np.nonzero(unit[one[at : at + 256]] @ facing >= cosine)
                    a, b = one[a + at], other[b]
                    new = ~(keys[a, :earlier] == keys[b, :earlier]).any(axis=1) & ((a < b) | (low[begin] != high[begin]))
                    a, b = a[new], b[new]
                    pairs.append(_spanning(a, b))
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
            root = blocks.roots(len(node), *np.concatenate(pairs, axis=1))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (node, node[root], links)], ["node", "other", "links"])

    columns = ["key", *blocks.CELL, "block", "node", "copies", "vector", "keys"]
    return cells.select(*columns).mapInArrow(compare, "node long, other long, links long")


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fewer pairs that connect the same rows."""
    rows, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = blocks.roots(len(rows), ends[: len(a)], ends[len(a) :])
    return np.stack([rows, rows[root]])
