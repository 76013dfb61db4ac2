"""Search over learned partitions against all pairs of made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from logtally.llm import neighbours, routing


def exact(vectors, k):
    """The k best (rank, vec_id, score) of every tenth vector."""
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()))
    best = {}
    for q in ids[ids % 10 == 0]:
        scores = x @ vectors[q]
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != q][:k]
        best[int(q)] = [(rank + 1, int(ids[i]), scores[i]) for rank, i in enumerate(order)]
    return best


def search(spark, rows, k, **settings):
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(5), F.col("vec_id") % 10 == 0, k, **settings)
    lists = {}
    for r in got.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return lists


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 5).astype(float) + 0.5 for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 520)}  # one vector that many rows share
    odd = [(901, None), (902, []), (903, [0.0, 0.0]), (904, [float("nan"), 1.0]), (905, [None, 1.0]), (910, [float("inf")]), (None, [1.0])]
    rows = [(i, v.tolist(), "clash") for i, v in vectors.items()] + [(i, v, None) for i, v in odd] + [(7, vectors[7].tolist(), "again")]
    assert search(spark, rows, 6) == exact(vectors, 6)
    assert search(spark, rows[:3], 6) == {0: exact(dict(list(vectors.items())[:3]), 6)[0]}
    assert search(spark, [], 6) == {}


def test_few_partitions_hold_the_neighbours(spark, monkeypatch):
    for name, value in {"SAMPLE": 2_000, "PART": 300, "CELL": 150, "QUERIES": 7}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 3)) @ rng.normal(size=(3, 32)) + rng.normal(size=(4000, 32)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    router = routing.fit(x[:2000], 4, 0.95)
    assert router.probes <= 6
    assert np.bincount(router.scores(x).argmax(axis=1), minlength=16).max() < 3 * 4000 / 16
    vectors = dict(enumerate(x))
    got = search(spark, [(i, v.tolist(), None) for i, v in vectors.items()], 10)
    found = [len({v for _, v, _ in got[q]} & {v for _, v, _ in best}) / 10 for q, best in exact(vectors, 10).items()]
    assert np.mean(found) >= 0.9


def test_halves_follow_the_links():
    ring = np.arange(64)
    part = routing.balanced_parts(ring, (ring + 1) % 64, 64, 2, np.random.default_rng(0))
    assert np.bincount(part).tolist() == [16] * 4
    assert (part != np.roll(part, 1)).sum() <= 12
