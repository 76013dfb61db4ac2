"""Linear text classifiers over hashed word n-grams, trained with FTRL-proximal.

Labelled texts become sparse feature rows in parallel; one task then makes the
sequential updates over these rows, whose number the caller bounds.  The weights
have a fixed largest number (``2 ** bits``, most of them zero under L1), so they are
broadcast to score every text as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import tokens

_SALTS = tokens.mix(np.arange(1, 9, dtype=np.uint64))
_SAME = np.uint64(0x5A17)


@dataclass(frozen=True)
class NGrams:
    """Which word n-grams are features, and what a feature's value is.

    ``gaps``: distances between the two words of a pair; 1 is a bigram, more a
    skip-gram.  A pair of equal words counts as one and the same feature,
    whatever the word.  ``stems``: beginnings of words, in bytes, that are features
    beside the words, for inflected forms.  ``frequency``: a value is the square root of the
    feature's share of the text's features, else 1.
    """

    gaps: tuple[int, ...] = (1,)
    stems: tuple[int, ...] = ()
    frequency: bool = False
    bits: int = 18

    def of_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers of all texts, the text each belongs to, features per text."""
        words, bounds = tokens.word_hashes(texts, tokens.SPLIT_SYMBOLS)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        found, owners = [words ^ _SALTS[0]], [text]
        for gap in self.gaps:
            first, second, owner = words[:-gap], words[gap:], text[gap:]
            pair = np.where(first == second, _SAME, first * _SALTS[1] + second)
            inside = text[:-gap] == owner
            found.append(pair[inside] ^ _SALTS[1 + gap])
            owners.append(owner[inside])
        for stem in self.stems:
            found.append(tokens.word_hashes(texts, tokens.SPLIT_SYMBOLS, stem)[0] ^ _SALTS[-1])
            owners.append(text)
        numbers = (tokens.mix(np.concatenate(found)) >> np.uint64(64 - self.bits)).astype(np.int64)
        owners = np.concatenate(owners)
        return numbers, owners, np.bincount(owners, minlength=len(texts))

    def values(self, numbers: np.ndarray, owners: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct features: text, feature number and value, in order of text."""
        keys, counts = np.unique((owners << self.bits) | numbers, return_counts=True)
        owner = keys >> self.bits
        value = np.sqrt(counts / totals[owner]) if self.frequency else np.ones(len(keys))
        return owner, keys & ((1 << self.bits) - 1), value

    def lists(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Per text the numbers and the values of its distinct features."""
        owner, number, value = self.values(*self.of_batch(texts))
        cuts = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return tuple(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (number.astype(np.int32), value.astype(np.float32)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal settings: learning rates per coordinate, L1 for sparse weights."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    passes: int = 3

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], size: int) -> np.ndarray:
        """Weights after ``passes`` over (feature numbers, values, label); the last is the bias."""
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        for _ in range(self.passes):
            for numbers, values, label in rows:
                x, at = np.append(values, 1.0), np.append(numbers, size)
                w = self._weights(z[at], n[at], at == size)
                g = (_sigmoid(w @ x) - label) * x
                rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / self.alpha
                z[at] += g - rate * w
                n[at] += g * g
        return self._weights(z, n, np.arange(size + 1) == size)

    def _weights(self, z: np.ndarray, n: np.ndarray, bias: np.ndarray) -> np.ndarray:
        l1 = np.where(bias, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class LinearModel:
    """Weights by feature number, and the bias."""

    ngrams: NGrams
    weights: np.ndarray = field(repr=False)
    bias: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; an empty one gets the bias alone."""
        return np.concatenate([np.empty(0), *map(self._score, tokens.pieces(texts))])

    def _score(self, texts: pa.Array) -> np.ndarray:
        numbers, owners, totals = self.ngrams.of_batch(texts)
        kept = self.weights[numbers] != 0
        owner, number, value = self.ngrams.values(numbers[kept], owners[kept], totals)
        return _sigmoid(np.bincount(owner, self.weights[number] * value, minlength=len(texts)) + self.bias)


def training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``text, label``, each with a text of its own.

    ``labels`` has ``doc_id, label``; labels that are null or belong to no text teach nothing.
    Equal texts count once, with the label of the smallest doc_id, however many rows hold
    them, and the texts with the smallest hashes are taken.
    """
    hashed = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("content"))
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = (hashed.select("doc_id", "content").distinct().join(known, "doc_id").groupBy("content").agg(F.min(F.struct("doc_id", "label")).alias("first"))
              .orderBy("content").limit(most).select("content", "first.*"))
    return (hashed.join(F.broadcast(chosen), ["doc_id", "content"])  # ``most`` rows of three numbers
            .groupBy("content").agg(F.first("text").alias("text"), F.first("label").alias("label")).select("text", "label"))


def train(labelled: DataFrame, ngrams: NGrams, ftrl: Ftrl) -> LinearModel:
    """Fit on ``text, label`` (0 or 1), a table that the caller has bounded.

    Without rows the model gives every text 0.5.
    """
    size = 1 << ngrams.bits

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in tokens.pieces(batch["text"]):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([rows["row"], rows["label"], *ngrams.lists(texts)], ["row", "label", "numbers", "values"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        w = ftrl.fit(list(zip(rows["numbers"], rows["values"], rows["label"], strict=True)), size)
        at = np.flatnonzero(w)
        return pd.DataFrame({"number": at, "weight": w[at]})

    weights = (labelled.select(F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"), F.xxhash64("text", "label").alias("row"))
               .mapInArrow(features, "row long, label int, numbers array<int>, values array<float>")
               .groupBy().applyInPandas(fit, "number long, weight double").toPandas())
    dense = np.zeros(size + 1)
    dense[weights["number"]] = weights["weight"]
    return LinearModel(ngrams, dense[:size], float(dense[size]))


def add_score(docs: DataFrame, model: LinearModel, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the model's score of column ``text`` as double column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.binary())))

    return docs.withColumn(name, score(F.col(text).cast("binary")))
