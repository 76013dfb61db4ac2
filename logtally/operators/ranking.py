"""Ranking, ordering and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usage_percent_rank(df: DataFrame, partition: Sequence[str] = ("month",), order: str = "requests",
                       name: str = "percent_rank") -> DataFrame:
    """Relative rank by ascending ``order`` within each partition.

    ``(rank - 1) / (n - 1)``, 0.0 for a partition of one row; ties share a
    value and NULLs rank below every number.  The input is an aggregated
    report, so each partition holds one row per ontology.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(name, F.percent_rank().over(w))


def usage_top_decile(ranked: DataFrame, threshold: float = 0.9, rank: str = "percent_rank") -> DataFrame:
    """Keep rows whose percent rank is at least ``threshold``."""
    return ranked.filter(F.col(rank) >= F.lit(threshold))


def sort_usage(df: DataFrame) -> DataFrame:
    """Order by month, then requests descending, then year and ontology."""
    return df.orderBy(F.col("month").asc_nulls_first(), F.col("requests").desc_nulls_last(),
                      F.col("year").asc_nulls_first(), F.col("ontology").asc_nulls_first())


def preview_rows(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """First ``n`` rows in a total order (a fixed preview, unlike ``show``)."""
    return df.orderBy(*order_by).limit(n)


def top_k_with_ties(df: DataFrame, partition: Sequence[str], order: str, k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` by descending ``order`` within each partition.

    ``rank = 1 + rows of the partition with a larger value``, so ties at the
    boundary are all kept.  Spark plans ``rank() <= k`` with a partial
    window-group limit before the shuffle, so each map task sends at most
    the top ``k`` rows (plus ties) of each partition, however large it is.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(order).desc())
    return df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= F.lit(k))
