"""Learned partitions of a vector space, for searching a part of the vectors only.

A bounded sample of vectors is linked to its nearest neighbours.  Halving this graph again
and again along its slowest-varying direction gives partitions of equal size that cut few
links.  A small neural network then learns in which partitions the neighbours of a vector
lie; it places all vectors, and it tells which partitions are worth searching for a query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Neighbours linked in the sample's graph, and units of the network's hidden layer.
NEIGHBOURS, HIDDEN = 20, 256


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    """Rows of the ``k`` largest inner products of each query, without row ``own`` of each, in no order."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors.T
        if own is not None:
            scores[np.arange(len(scores)), own[at : at + 256]] = -np.inf
        found.append(np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(a: np.ndarray, b: np.ndarray, n: int, halvings: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of ``n`` nodes and links ``a[k] - b[k]`` into ``2 ** halvings`` parts of equal size."""
    part = np.zeros(n, dtype=np.int64)
    for _ in range(halvings):
        within = part[a] == part[b]
        x, y = np.concatenate([a[within], b[within]]), np.concatenate([b[within], a[within]])
        degree = np.bincount(x, minlength=n) + 1.0
        sizes = np.bincount(part)
        total = np.bincount(part, degree)
        value = rng.normal(size=n)
        for _ in range(60):  # a lazy random walk keeps what varies slowly; constants are taken out
            value -= (np.bincount(part, value * degree) / total)[part]
            value = (value + (np.bincount(x, value[y], n) + value) / degree) / 2
            value /= np.sqrt(np.bincount(part, value**2) / sizes)[part] + 1e-12
        order = np.lexsort([value, part])
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (2 * place >= sizes[part])
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives a score per partition."""

    mean: np.ndarray
    layers: list[np.ndarray] = field(repr=False)
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.layers
        return _with_one(np.maximum(_with_one(_scaled(vectors, self.mean)) @ first, 0)) @ second


def _scaled(vectors: np.ndarray, mean: np.ndarray) -> np.ndarray:
    x = vectors - mean
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) * x.shape[1] ** 0.5


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def fit(sample: np.ndarray, halvings: int, recall: float, seed: int = 3, epochs: int = 30) -> Router:
    """Learn partitions from ``sample``, and how many to search to find ``recall`` of the neighbours.

    The number of partitions to search is measured on a fifth of the sample that the network
    has not seen.
    """
    rng = np.random.default_rng(seed)
    n = len(sample)
    links = nearest(sample, sample, min(NEIGHBOURS, n - 1), np.arange(n))
    part = balanced_parts(np.repeat(np.arange(n), links.shape[1]), links.ravel(), n, halvings, rng)
    parts = 1 << halvings
    wanted = np.zeros((n, parts))
    np.add.at(wanted, (np.repeat(np.arange(n), links.shape[1]), part[links].ravel()), 1 / links.shape[1])
    wanted[np.arange(n), part] += 1
    wanted /= 2

    router = Router(sample.mean(axis=0), [rng.normal(size=(sample.shape[1] + 1, HIDDEN)) / sample.shape[1] ** 0.5, rng.normal(size=(HIDDEN + 1, parts)) * 0.01])
    known, unseen = np.split(rng.permutation(n), [n - n // 5])
    x = _with_one(_scaled(sample, router.mean))
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in router.layers]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(known)
        for rows in np.array_split(order, max(1, len(order) // 256)):
            step += 1
            inner = x[rows] @ router.layers[0]
            hidden = _with_one(np.maximum(inner, 0))
            out = hidden @ router.layers[1]
            chance = np.exp(out - out.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ router.layers[1][:-1].T) * (inner > 0)
            for weights, (first, second), slope in zip(router.layers, state, (x[rows].T @ back, hidden.T @ error), strict=True):  # Adam
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                weights -= 0.003 * (1 - epoch / epochs) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    placed = router.scores(sample).argmax(axis=1)
    asked = np.argsort(-router.scores(sample[unseen]), axis=1)
    rank = np.argsort(asked, axis=1)[np.arange(len(unseen))[:, None], placed[links[unseen]]]
    router.probes = int(np.quantile(rank, recall, method="higher")) + 1 if rank.size else parts
    return router
