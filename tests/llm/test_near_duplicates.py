"""Near-duplicate texts and vectors against comparisons of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import near_text, near_vectors, tokens


def smallest_reachable(ids, linked):
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def shingle_set(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies edited ever further, exact copies, and odd ones."""
    rng = random.Random(5)
    words = ["w%d" % k for k in range(400)]
    made = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        for edits in range(9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(" ".join(copy))
    made += [made[0], made[0].upper(), None, "", " \t\n", None, "one", "ONE", "one two", "é è x", "long " * 70_000, "long " * 70_001, "x" * 300_000]
    return list(enumerate(made))


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_same_groups_as_all_pairs(spark, texts, words, percent):
    rows = [(i, t, i, "clash") for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long, label string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_text.near_duplicates(docs, words, percent).collect()}
    sets = {i: shingle_set(t, words) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = smallest_reachable(list(sets), linked)
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_one_large_group_is_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_text, "SKETCHES", 7)
    monkeypatch.setattr(near_text, "SHINGLES", 300)
    docs = spark.createDataFrame([(i, "same start of all texts here and then word%d" % (i % 40)) for i in range(80)], "doc_id long, text string")
    got = near_text.near_duplicates(docs, 3, 70).collect()
    assert {r.component_id for r in got} == {0}


def test_no_documents_and_no_ids(spark):
    assert near_text.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    got = near_text.near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("1", "1", True), ("1", "1", True), ("None", "None", True)]


def test_likelihood_follows_the_true_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    one, alike, apart = values[:1000], values[50:1050], values[700:1700]
    sketch = [near_text.registers(x)[None] for x in (one, alike, apart)]
    n = np.array([1000])
    assert near_text.may_reach(0.7, sketch[0], sketch[1], n, n).all()
    assert not near_text.may_reach(0.7, sketch[0], sketch[2], n, n).any()


def test_long_words_stay_whole():
    long = b"x" * 400_000
    texts = [long, b"a " + long + b" b " + long, None, long[:131_072], long + b" ", b"c"]
    hashes, bounds = tokens.word_hashes(pa.array(texts, pa.binary()), tokens.SPACED_WORDS)
    assert np.diff(bounds).tolist() == [len((t or b"").split()) for t in texts]
    assert hashes[0] == hashes[2] == hashes[4] == hashes[6]


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    vectors = [(c + rng.normal(scale=spread, size=24)).tolist() for c in centres for spread in (0, 0.05, 0.15, 0.25)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf"), 1.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argwhere(np.triu(x @ x.T >= 0.95, 1)).tolist()
    label = smallest_reachable(list(range(len(rows))), near)
    count = np.bincount(np.array(near).ravel(), minlength=len(rows))
    found = sum(got[i][0] for i in got)
    assert found >= 0.9 * count.sum()
    assert all(got[i][0] <= count[i] for i in got)
    assert np.mean([got[i][1] == label[i] for i in got]) >= 0.95
    assert all(got[i] == (0, i, True) for i in range(len(vectors), len(rows)))


@pytest.mark.parametrize("lean", [0.0, 1.0])
def test_links_at_the_wanted_cosine_are_found(spark, monkeypatch, lean):
    """Pairs made just above the threshold, the hardest ones; buckets are split into small blocks."""
    monkeypatch.setattr(near_vectors, "SHARED", 100)
    monkeypatch.setattr(near_vectors, "BLOCK", 150)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 64)) / 8
    x[:, 0] += lean
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    x = np.concatenate([x, 0.951 * x + (1 - 0.951**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)])
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    near = np.argwhere(np.triu(x @ x.T >= 0.95, 1))
    exact = np.bincount(near.ravel(), minlength=len(x))
    assert len(near) >= 3000
    found = np.array([r.n_links for r in near_vectors.near_duplicate_vectors(vectors).orderBy("vec_id").collect()])
    assert (found <= exact).all()
    assert found.sum() >= 0.985 * exact.sum()
    assert [r.n_links for r in near_vectors.near_duplicate_vectors(vectors, all_pairs=True).orderBy("vec_id").collect()] == exact.tolist()


def test_no_vectors(spark):
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
