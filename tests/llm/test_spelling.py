"""Spelling variants against a comparison of all words, which are made up for the tests."""

import random
import re
from itertools import combinations

import pytest

from logtally.llm import spelling


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, shortest, least, ratio):
    n = {w: c for w, c in counts.items() if w and len(w) >= shortest and c >= least}
    near = {w: [x for x in n if differ_by_one(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= ratio * n[w] else None for w in n}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), form[w] and n[form[w]])
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "aÿ語𝒳"])
def test_same_forms_as_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(3, 9))): rng.choice([1, 3, 4, 9, 30, 200]) for _ in range(600)}
    counts |= {None: 50, "": 50, "a" * 200_000: 5, "a" * 199_999 + "b": 50}
    rows = [(word, n, "clash") for word, count in counts.items() for n in (1, count - 1)]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(words, 4, 3, 2.0).collect()}
    assert got == expected(counts, 4, 3, 2.0)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WINDOW", 7)
    texts = [(1, "Über den Äpfeln, and the THE the_end 3rd"), (2, None), (3, ""), (None, "x" * 30 + "-y"), (4, "×÷ no1")]
    got = sorted((str(r.doc_id), r.word, r.n) for r in spelling.document_words(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    wanted = []
    for i, text in texts:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
        wanted += [(str(i), w, found.count(w)) for w in set(found)]
    assert got == sorted(wanted)
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(9)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 8)))
        counts = [rng.randint(1, 9) for _ in places]
        of = dict(zip(places, counts, strict=True))
        a, b = spelling.rarest_disjoint(places, counts)
        assert b - a >= 2
        assert of[a] + of[b] == min(of[x] + of[y] for x, y in combinations(places, 2) if y - x >= 2)
