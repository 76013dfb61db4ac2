"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Words are compared through their rare bigrams.  One edit can spoil only one of two
disjoint bigrams, so each word has two disjoint ones as pivots, the rarest pair that
dynamic programming finds among its three rarest bigrams.  Of two near words, one has a
pivot among the rarest bigrams of the other, one place aside at most.  The edit lies
before or after it, in one half of these letters, so that the other half is the same too.
Pairs that agree in all this are compared letter by letter inside the join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.components import materialise

LETTERS, GAP = re.compile("[a-zÀ-ÿ]+"), re.compile("[^a-zÀ-ÿ]")
#: Characters of a text whose words are listed at once.
WINDOW = 1 << 20
#: Letters from which on words are compared in Python.
LONG = 500
#: Bigrams are numbered by a hash below this, so that the table of their counts has a fixed size.
BIGRAMS = 1 << 16


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: the longest runs of Latin letters in every text and how often it has them.

    A-Z count as lower case.  A null text has no words; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                words = _words((text.as_py() or b"").lower().decode())
                columns = [pa.repeat(batch["doc_id"][row], len(words)), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "n"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id %s, word string, n long" % texts.schema["doc_id"].dataType.simpleString())


def _words(text: str) -> Counter:
    words, begin = Counter(), 0
    while begin < len(text):
        gap = GAP.search(text, begin + WINDOW)
        end = gap.start() if gap else len(text)
        words.update(LETTERS.findall(text, begin, end))
        begin = end
    return words


def spelling_forms(words: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2.0) -> DataFrame:
    """Point every rarer spelling to its frequent form.

    ``words`` has ``word`` and ``n``, how often it occurs; repeated words add up, and other
    columns and nulls are ignored.  Words of at least ``shortest`` (4 or more) letters and
    ``least`` occurrences count.  Two are near if one inserted, deleted or replaced letter
    makes them equal.  A word's ``form`` is its near word of most occurrences, the first in
    order among equals, if that has ``ratio`` times as many as the word, else null.
    Returns ``word, form, root`` (the last of the forms of forms, the word itself without
    one), ``n`` (its occurrences), ``n_near`` (its near words) and ``form_n``.
    """
    if shortest < 4 or ratio <= 1:
        raise ValueError("words need 4 letters at least, and a form has to be more frequent than its word")
    counted = materialise(words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= F.col("n") * ratio
    forms = materialise(counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.n")).alias("form_n")))
    roots = _roots(forms.where("form IS NOT NULL").select("word", "form"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all distinct words of 4 letters or more that differ by one letter, both ways."""
    counts = _bigram_counts(words)
    grams = materialise(words.select("word").mapInArrow(lambda batches: _rare_bigrams(batches, counts), "word string, letters long, length int, place int, pivot boolean"))
    # Spark's own distance takes the square of the length, which very long words can't afford.
    met = _meeting(grams.where(F.col("length") <= LONG), F.levenshtein("one", "other", 1) == 1).union(
        _meeting(grams.where(F.col("length") >= LONG), F.udf(_one_edit, "boolean")("one", "other")))
    pair = met.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
    both = F.array(F.struct(F.col("one").alias("word"), F.col("other").alias("near")), F.struct(F.col("other").alias("word"), F.col("one").alias("near")))
    return pair.select(F.inline(both))


def _meeting(grams: DataFrame, near: Column) -> DataFrame:
    """Pairs of words ``one, other`` that meet at a pivot and are ``near``."""
    one = grams.where("pivot").withColumn("longer", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    one, other = (side.select(F.explode(F.array(*_spared())).alias("key"), F.col("word").alias(name), F.col("letters").alias(name + "_letters")) for side, name in ((one, "one"), (grams.withColumn("longer", F.lit(0)), "other")))
    alike = F.bit_count(F.col("one_letters").bitwiseXOR(F.col("other_letters"))) <= 2
    return one.join(other, "key").where(alike & (F.col("one") != F.col("other"))).where(near).select("one", "other")


def _one_edit(one: str, other: str) -> bool:
    same = len(commonprefix([one, other]))
    return one[same + 1 :] == other[same + 1 :] or one[same:] == other[same + 1 :] or one[same + 1 :] == other[same:]


def _spared() -> list[Column]:
    """What a near word that is ``longer`` by so many letters shares with a word around one of its bigrams.

    If the edit is behind the bigram, all before it stays, and so does the first or the
    second half of what follows; likewise if the edit comes first.  Halves, the bigram's
    place and the length are those in the near word.
    """
    behind, moved = "(length + longer - place - 2)", "(place + longer)"
    return [F.expr("xxhash64(%d, length + longer, %s, %s)" % (case, place, letters)) for case, (place, letters) in enumerate([
        ("place", "left(word, int(place + 2 + %s div 2))" % behind),
        ("place", "concat(left(word, place + 2), ' ', right(word, int(%s - %s div 2)))" % (behind, behind)),
        (moved, "concat(left(word, int(%s div 2)), ' ', substring(word, place + 1))" % moved),
        (moved, "right(word, int(length + longer - %s div 2))" % moved),
    ])]


def _bigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the words' bigrams, one word after the other, where each word begins, and its letters.

    A word's letters are told by the parity of their numbers, which one edit changes for two at most.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    begins = np.cumsum([0, *map(len, words)])
    grams = (letters[:-1] * np.uint32(40_503) + letters[1:]) % BIGRAMS
    odd = np.bitwise_xor.reduceat(np.int64(1) << (letters % 64).astype(np.int64), begins[:-1])
    return np.delete(grams, begins[1:-1] - 1), begins - np.arange(len(begins)), odd


def _bigram_counts(words: DataFrame) -> np.ndarray:
    """In how many places of the words each bigram number stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BIGRAMS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_bigrams(batch["word"].to_pylist())[0], minlength=BIGRAMS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    counts = np.zeros(BIGRAMS, dtype=np.int64)
    for row in words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():  # BIGRAMS rows at most
        counts[row["gram"]] = row["n"]
    return counts


def _rare_bigrams(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places of every word's rarest bigrams, and which two of the first three are its pivots."""
    ranks = np.empty(BIGRAMS, dtype=np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BIGRAMS)
    for batch in batches:
        if not batch.num_rows:
            continue
        grams, begins, letters = _bigrams(batch["word"].to_pylist())
        owner, rank = np.repeat(np.arange(batch.num_rows), np.diff(begins)), ranks[grams]
        order = np.lexsort([rank, owner])
        third = order[begins[:-1] + 2]
        # An edit makes two new bigrams at most, which may come before a pivot that is one of three.
        first = np.arange(len(order)) - begins[owner] < 5
        rare = np.sort(order[first & (rank[order] <= rank[third][owner])])
        pivot = np.zeros(len(order), dtype=bool)
        triples = np.sort(order[begins[:-1, None] + np.arange(3)], axis=1)
        pivot[[place for places, numbers in zip(triples.tolist(), counts[grams[triples]].tolist(), strict=True) for place in rarest_disjoint(places, numbers)]] = True
        owner = owner[rare]
        columns = [batch["word"].take(pa.array(owner)), pa.array(letters[owner]), pa.array((np.diff(begins) + 1)[owner], pa.int32()), pa.array(rare - begins[owner], pa.int32()), pa.array(pivot[rare])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "letters", "length", "place", "pivot"])


def rarest_disjoint(places: list[int], counts: list[int]) -> tuple[int, int]:
    """Two places at least two apart, in ascending ``places``, whose counts have the least sum."""
    single: list[tuple] = []  # the least count up to each place, and where it stands
    pairs = []
    for k, (place, count) in enumerate(zip(places, counts, strict=True)):
        before = k - 1 if k and places[k - 1] < place - 1 else k - 2
        if before >= 0:
            pairs.append((single[before][0] + count, single[before][1], place))
        single.append(min([(count, place), *single[-1:]]))
    return min(pairs)[1:]


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: forms followed to the last, twice as far in every round.

    Every form is more frequent than its word, so that there are no circles.
    """
    reached = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached
