"""Toxic language: FTRL-proximal logistic regression on word n-grams and skip-grams.

A feature is present or not: single words and their beginnings, neighbouring pairs,
and pairs with one word between them.  Each coordinate has its own learning rate, and L1 leaves few
weights other than zero, so that the model is small to broadcast and the words of
ordinary long texts add nothing to a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.llm.linear import Ftrl, LinearModel, NGrams, add_score, train, training_texts

#: Documents from which the weights are learnt at most.
TRAINING_DOCUMENTS = 16_000

FEATURES = NGrams(gaps=(1, 2), stems=(4, 5))
UPDATES = Ftrl(alpha=0.3, l1=2.0, l2=0.1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LinearModel:
    """Learn from ``labels`` (``doc_id, toxic`` 1 or 0) of ``docs``.

    Rows without a label or a text teach nothing.  Equal texts count
    once, and beyond ``most`` of them a fixed pseudo-random choice is used.
    """
    return train(training_texts(docs, labels.selectExpr("doc_id", "toxic AS label"), most), FEATURES, UPDATES)


def add_toxicity(docs: DataFrame, model: LinearModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a document is toxic.

    Null and empty texts get the model's prior.
    """
    return add_score(docs, model, name)
