"""Near-duplicate documents by SetSketch registers.

A document is its set of distinct word shingles.  A sketch keeps, per register, the
smallest of exponentially distributed hash values on an exponential scale, truncated
to 16 bits; equal registers are the likelier the more two sets share.

1. Documents with equal sets become one node.
2. Bands of registers put nodes into buckets.  Within a bucket the joint likelihood of
   two sketches, given the sets' sizes, rules out pairs that are clearly apart.
3. The connected rest are clusters; inside each one the full sets of its texts are
   compared, and only pairs that reach the similarity link.
4. Connected components of the links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import blocks, tokens
from logtally.operators.components import connected_components, materialise

#: Registers in a band, and bands: two sets that share 80% miss all bands once in 20,000 times.
ROWS, BANDS = 5, 25
#: SetSketch scale: registers grow by one as the smallest value shrinks by 0.1%.
BASE, RATE = 1.001, 20.0
#: How far below the wanted similarity a sketch's estimate may lie: over four standard deviations.
SLACK = 0.15
#: Sketches in a block, and shingles in a block of full sets.
SKETCHES, SHINGLES = 2_048, 1_000_000

_rng = np.random.default_rng(20)
_HIGH, _LOW = (_rng.integers(1, 1 << 32, ROWS * BANDS, dtype=np.uint32) | np.uint32(1) for _ in range(2))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set of 64-bit hashes, as 16-bit registers."""
    least = np.full(ROWS * BANDS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(shingles), 512):
        part = shingles[at : at + 512, None]
        values = (part >> np.uint64(32)).astype(np.uint32) * _HIGH + part.astype(np.uint32) * _LOW
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def may_reach(similarity: float, one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """For pairs of sketches: whether the likeliest Jaccard similarity is ``similarity`` or more.

    The log-likelihood is concave, so its slope at ``similarity`` tells.
    """
    more, less = (one > other).sum(axis=1), (one < other).sum(axis=1)
    u = n_one / (n_one + n_other)
    v = 1 - u
    only_one, only_other = u - v * similarity, v - u * similarity
    possible = (only_one > 0) & (only_other > 0)
    step = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.where(possible, x, 0.1)
        return -np.log1p(-x * step) / np.log(BASE), step / np.log(BASE) / (1 - x * step)

    (p, dp), (q, dq) = chance(only_one), chance(only_other)
    slope = (one.shape[1] - more - less) * (v * dp + u * dq) / (1 - p - q) - more * v * dp / p - less * u * dq / q
    return possible & (slope >= 0)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles share ``percent`` of their union.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  A-Z
    count as lower case; words are separated by space and the bytes 09-0D.  A text of
    fewer words is one shingle; a null text or one without words is empty and links
    with nothing.  Returns per row ``doc_id, n_shingles, component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (true for that document).  Rows that
    share a doc_id stay or go together; a row without one is kept, with a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketched = materialise(texts.mapInArrow(lambda batches: _sketched(batches, words), "doc_id long, n_shingles long, content long, registers binary"))
    sets = materialise(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")))

    clusters = connected_components(_similar_sketches(sets, percent / 100 - SLACK))
    links = _verified(clusters, sets, texts, words, percent)
    labels = connected_components(links)
    grouped = materialise(sets.join(labels, "node", "left").where("copies > 1 OR label IS NOT NULL")
                          .select("content", F.coalesce("label", "node").alias("label")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id"))
    return (sketched.drop("registers").join(grouped, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of every text."""
    for piece in tokens.pieces(texts):
        hashes, bounds = tokens.word_hashes(piece, tokens.SPACED_WORDS)
        for k in range(len(piece)):
            yield np.unique(tokens.shingles(hashes[bounds[k] : bounds[k + 1]], words))


def _sketched(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, sketches = [], [], []
        for shingles in _sets(batch["text"], words):
            sizes.append(len(shingles))
            contents.append(int(tokens.mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), pa.array(sketches, pa.binary())],
                                         ["doc_id", "n_shingles", "content", "registers"])


def _similar_sketches(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``node, other`` that connect all nodes with a band in common and likely similar sets."""
    width = ROWS * 2
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("registers", k * width + 1, F.lit(width))))
    members = blocks.into_cells(sets.select("node", F.explode(bands).alias("band")), "band", "node", F.lit(1), SKETCHES)
    cells = blocks.by_cell(members.join(sets.select("node", "n", "registers"), "node"), "band")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in blocks.whole_cells(batches, "band"):
            node, n, block = (rows[c].to_numpy() for c in ("node", "n", "block"))
            within = rows["low"].to_numpy() == rows["high"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["registers"].to_pylist()), dtype=np.uint16).reshape(len(node), -1)
            found = []
            for step in range(1, len(node)):
                a = np.flatnonzero(cell[:-step] == cell[step:])
                if not len(a):
                    break
                a = a[within[a] | (block[a] != block[a + step])]
                near = a[may_reach(similarity, sketch[a], sketch[a + step], n[a], n[a + step])]
                found.append(np.stack([near, near + step]))
            yield _links(node, found)

    return cells.select("band", *blocks.CELL, "block", "node", "n", "registers").mapInArrow(compare, "node long, other long").distinct()


def _links(node: np.ndarray, found: list[np.ndarray]) -> pa.RecordBatch:
    """One link from every row to the first row that it is connected to."""
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    root = blocks.roots(len(node), a, b)
    linked = np.flatnonzero(root != np.arange(len(node)))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["node", "other"])


def _verified(clusters: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all nodes of a cluster whose full sets are similar enough."""
    members = clusters.join(sets.select("node", "n"), "node")
    cells = blocks.into_cells(members, "label", "node", F.col("n"), SHINGLES).join(texts.withColumnRenamed("doc_id", "node"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell in blocks.whole_cells(batches, "label"):
            node = rows["node"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            found = []
            for begin, end in zip(cuts, cuts[1:], strict=False):
                group = list(_sets(rows["text"].slice(begin, end - begin).combine_chunks(), words))
                found += [np.array([[a + begin], [b + begin]]) for a, b in linked_sets(group, percent)]
            yield _links(node, found)

    return blocks.by_cell(cells.select("label", *blocks.CELL, "node", "text"), "label").mapInArrow(compare, "node long, other long").distinct()


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets exactly as all pairs of similar ones would.

    A set that was reached is compared with those that were not yet, so that a group of
    alike sets takes about as many comparisons as it has members.  Empty sets link with nothing.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(len(codes) + 1, dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    waiting = np.flatnonzero(sizes)
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        own = np.concatenate([codes[begins[k] : begins[k] + sizes[k]] for k in waiting]) if len(waiting) else codes[:0]
        while reached and len(waiting):
            one = reached.pop()
            mine = codes[begins[one] : begins[one] + sizes[one]]
            held[mine] = 1
            starts = np.cumsum(sizes[waiting]) - sizes[waiting]
            common = np.add.reduceat(held[own], starts)
            held[mine] = 0
            near = 100 * common >= percent * (sizes[one] + sizes[waiting] - common)
            if near.any():
                for k in waiting[near]:
                    reached.append(int(k))
                    yield one, int(k)
                own = own[np.repeat(~near, sizes[waiting])]
                waiting = waiting[~near]
