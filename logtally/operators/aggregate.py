"""Counting operators: totals, stage counts, group counts and merges.

Every aggregate here is a plain ``groupBy``/``agg``, so Spark combines
partial counts map-side before the shuffle; a hot key (one client, one
ontology) only ever moves one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def stage_counts(df: DataFrame, stages: Sequence[tuple[str, Column]], total: str = "total") -> DataFrame:
    """Rows left after each stage, in one pass.

    ``stages`` is an ordered list of ``(name, predicate)``; a row counts for a
    stage when it passes that stage and all before it, so the counts never
    rise.  A NULL predicate counts as failing.
    """
    passed = F.lit(True)
    aggs = [F.count(F.lit(1)).alias(total)]
    for name, predicate in stages:
        passed = passed & F.coalesce(predicate, F.lit(False))
        aggs.append(F.count_if(passed).alias(name))
    return df.agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).select(*keys, name)


def count_by_month(df: DataFrame) -> DataFrame:
    """Requests per month number, years pooled."""
    return count_by(df, ["month"])


def count_by_year_month(df: DataFrame) -> DataFrame:
    """Requests per calendar month."""
    return count_by(df, ["year", "month"])


def count_by_month_ontology(df: DataFrame) -> DataFrame:
    """Requests per calendar month and ontology."""
    return count_by(df, ["year", "month", "ontology"])


def merge_usage_counts(usage: DataFrame, keys: Sequence[str] = ("year", "month", "ontology"),
                       count: str = "count", name: str = "requests") -> DataFrame:
    """Add up partial usage counts from several servers.

    NULL counts are ignored; a group whose counts are all NULL sums to NULL.
    """
    keys = list(keys)
    return usage.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(name)).select(*keys, name)
