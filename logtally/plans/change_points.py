"""Months in which an ontology's use rose or fell for good.

The monthly counts of an ontology, on a logarithmic scale, are divided into runs that are as
level as can be, at a price for every further run, so that a passing peak makes none.
Dynamic programming finds the cheapest of all divisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.components import materialise
from logtally.plans.usage import monthly_usage
from logtally.sources import tables


def level_runs(values: np.ndarray, shortest: int = 3, price: float = 1.0) -> list[int]:
    """Where the runs after the first begin in the cheapest division of ``values``.

    A division costs the squared distances from the mean of each run, and ``price`` per run
    after the first; runs have ``shortest`` values at least, unless there is only one.  Of
    equally cheap divisions that with fewer runs holds, then the one that differs by an
    earlier beginning.
    """
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))

    def spread(begin: int, end: int) -> float:
        return squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)

    best: dict[int, tuple] = {}
    for end in range(1, len(values) + 1):
        options = [(round(spread(0, end), 9), 0, [])]
        for begin in range(shortest, end - shortest + 1):
            cost, runs, begins = best[begin]
            options.append((round(cost + spread(begin, end) + price, 9), runs + 1, [*begins, begin]))
        best[end] = min(options)
    return best[len(values)][2]


def change_points(usage: DataFrame, shortest: int = 3, price: float = 1.0) -> DataFrame:
    """``ontology, year, month, before, after`` for every change in a table of monthly usage.

    ``before`` and ``after`` are the mean monthly counts of the runs that meet there.  Months
    without use count as 0; rows without a date are ignored.
    """
    dated = materialise(usage.filter("year IS NOT NULL AND month IS NOT NULL").select("ontology", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "count"))
    first, last = dated.agg(F.min("at"), F.max("at")).first()

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        np.add.at(counts, rows["at"].to_numpy() - first, rows["count"].to_numpy())
        begins = level_runs(np.log1p(counts), shortest, price)
        means = [run.mean() for run in np.split(counts, begins)]
        at = np.array(begins, dtype=int) + first
        return pd.DataFrame({"ontology": rows["ontology"].iloc[0], "year": at // 12, "month": at % 12 + 1, "before": means[:-1], "after": means[1:]})

    return dated.groupBy("ontology").applyInPandas(changes, "ontology string, year int, month int, before double, after double")


def usage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the monthly usage of every ontology."""
    return change_points(monthly_usage(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir)))
