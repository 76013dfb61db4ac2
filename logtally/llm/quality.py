"""Document quality: logistic regression on hashed word n-grams.

Single words and neighbouring pairs are hashed into 2^18 features whose values
are the square roots of their shares of the text, so that length alone does not
change a score.  Junk shows in symbols glued to words, separators and words that
repeat.  Training is follow-the-regularised-leader (``logtally.llm.linear``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.llm.linear import Ftrl, LinearModel, NGrams, add_score, train, training_texts

#: Documents from which the weights are learnt at most.
TRAINING_DOCUMENTS = 12_000

FEATURES = NGrams(gaps=(1,), frequency=True)
UPDATES = Ftrl(alpha=1.0, l1=0.2, l2=0.1)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LinearModel:
    """Learn from ``labels`` (``doc_id, quality`` 1 good, 0 junk) of ``docs``.

    Rows without a label or a text teach nothing.  Equal texts count
    once, and beyond ``most`` of them a fixed pseudo-random choice is used.
    """
    return train(training_texts(docs, labels.selectExpr("doc_id", "quality AS label"), most), FEATURES, UPDATES)


def add_quality(docs: DataFrame, model: LinearModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a document is good.

    Null and empty texts get the model's prior.
    """
    return add_score(docs, model, name)
