"""Language of a text: first its family, then the language within the family.

Texts are described by their shares of hashed words and word beginnings.  One
linear support vector machine per family separates it from the others; within the
winning family one machine per pair of languages votes.  Every machine is trained
in a task of its own on a bounded choice of texts, and all weights together
(machines x 2^16) are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm import tokens
from logtally.llm.linear import NGrams
from logtally.operators.components import materialise

#: Languages by family; those that are not listed make up families of at most ``UNLISTED``, in order of name.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNLISTED = 6
UNDETERMINED = "und"

#: Texts from which the machines learn at most, for each language.
TEXTS_PER_LANGUAGE = 2_000

FEATURES = NGrams(gaps=(), stems=(2, 3, 4), frequency=True, bits=16)


def families_of(languages: list[str]) -> dict[str, str]:
    """The family of every language; machines thus grow with the languages, not with their pairs."""
    listed = {language: name for name, members in FAMILIES.items() for language in members}
    others = sorted(set(languages) - set(listed))
    return {x: listed[x] if x in listed else "other %d" % (others.index(x) // UNLISTED) for x in languages}


def hinge_fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, decay: float = 3e-6, passes: int = 25) -> np.ndarray:
    """Linear SVM by stochastic subgradient steps; labels are 1 and -1, the last weight is the bias."""
    w, scale = np.zeros(size + 1), 1.0
    for t, k in enumerate((k for _ in range(passes) for k in range(len(rows))), start=2):
        numbers, values, label = rows[k]
        margin = label * scale * (w[numbers] @ values + w[size] * 0.1)
        scale *= 1 - 1 / t
        if margin < 1:
            step = label / (decay * t * scale)
            w[numbers] += step * values
            w[size] += step * 0.1
    w[size] *= 0.1
    return w * scale


@dataclass
class LanguageModel:
    """``machines[k]`` is (family, "") or a pair of languages, ``weights[:, k]`` its weights."""

    languages: list[str]
    machines: list[tuple[str, str]]
    weights: np.ndarray = field(repr=False)

    def predict(self, texts: pa.Array) -> pd.DataFrame:
        """Language and score of every text; the score is the chance of both decisions being right."""
        columns = {"lang_pred": pd.Series([], dtype=object), "score": pd.Series([], dtype=float)}
        return pd.concat([pd.DataFrame(columns), *map(self._predict, tokens.pieces(texts))], ignore_index=True)

    def _predict(self, texts: pa.Array) -> pd.DataFrame:
        numbers, owners, totals = FEATURES.of_batch(texts)
        margins = np.tile(self.weights[-1], (len(texts), 1))
        for k in range(len(self.machines)):
            margins[:, k] += np.bincount(owners, self.weights[numbers, k], minlength=len(texts)) / np.maximum(totals, 1)
        of = {machine: margins[:, k] for k, machine in enumerate(self.machines)}
        family_of = families_of(self.languages)
        families = sorted(set(family_of.values()))
        by_family = np.stack([of.get((f, ""), np.full(len(texts), 9.0)) for f in families])
        family, sure = by_family.argmax(axis=0), by_family.max(axis=0)
        votes = np.full((len(self.languages), len(texts)), -np.inf)
        least = np.full(votes.shape, 9.0)
        for k, language in enumerate(self.languages):
            mine = families.index(family_of[language]) == family
            won = np.zeros(len(texts))
            for pair in self.machines:
                if language in pair:
                    margin = of[pair] if pair[0] == language else -of[pair]
                    won += np.sign(margin) + np.tanh(margin) / len(self.languages)
                    least[k] = np.minimum(least[k], margin)
            votes[k, mine] = won[mine]
        best = votes.argmax(axis=0)
        chance = 1 / (1 + np.exp(-2 * np.stack([sure, least[best, np.arange(len(texts))]])))
        return pd.DataFrame({"lang_pred": np.array(self.languages, dtype=object)[best], "score": chance.prod(axis=0)})


def fit_languages(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text, lang``; rows where either is null teach nothing.

    Every language gives as many as ``most`` distinct texts, those with the smallest hashes.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("row"))
    order = Window.partitionBy("lang").orderBy("row")
    chosen = materialise(known.select("lang", "row").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).select("lang", "row"))
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    # ``most`` rows for each language; copies of a text, which share its hash, count once.
    rows = known.join(F.broadcast(chosen), ["lang", "row"]).groupBy("lang", "row").agg(F.first("text").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("row", F.lit(1)))  # the order of learning must not depend on the language
    family_of = families_of(languages)
    families = sorted(set(family_of.values()))
    machines = [(f, "") for f in families if len(families) > 1]
    machines += [pair for pair in combinations(languages, 2) if family_of[pair[0]] == family_of[pair[1]]]
    size = 1 << FEATURES.bits

    def features(batches):
        for batch in batches:
            described = (text for piece in tokens.pieces(batch["text"]) for text in zip(*FEATURES.lists(piece), strict=True))
            for lang, row, (numbers, values) in zip(batch["lang"].to_pylist(), batch["row"].to_pylist(), described, strict=True):
                uses = [(k, 1 if lang == m[0] or not m[1] and family_of[lang] == m[0] else -1) for k, m in enumerate(machines) if not m[1] or lang in m]
                if uses:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame({
                        "machine": pd.Series([k for k, _ in uses], dtype="int32"), "label": pd.Series([y for _, y in uses], dtype="int32"), "row": row,
                        "numbers": [numbers.values.to_numpy()] * len(uses), "values": [np.square(values.values.to_numpy())] * len(uses)}), preserve_index=False)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row")
        w = hinge_fit(list(zip(pdf["numbers"], pdf["values"], pdf["label"], strict=True)), size)
        return pd.DataFrame({"machine": pdf["machine"].iloc[:1], "weights": [w.astype(np.float32).tobytes()]})

    fitted = (rows.select("lang", "row", "text").mapInArrow(features, "machine int, label int, row long, numbers array<int>, values array<float>")
              .groupBy("machine").applyInPandas(fit, "machine int, weights binary"))
    weights = np.zeros((size + 1, len(machines)), dtype=np.float32)
    for r in fitted.collect() if machines else []:
        weights[:, r["machine"]] = np.frombuffer(r["weights"], dtype=np.float32)
    return LanguageModel(languages, machines, weights)


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), in place of such columns if there are any.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has learnt no language.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = undetermined
    if model.languages:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("lang_pred string, score double")
        def predict(texts: pd.Series) -> pd.DataFrame:
            return shared.value.predict(pa.array(texts, pa.binary()))

        found = F.when(F.col("text").rlike(r"\p{L}"), predict(F.col("text").cast("binary"))).otherwise(undetermined)
    return docs.select(*[docs[c] for c in docs.columns if c not in ("lang_pred", "score")], F.inline(F.array(found)))
