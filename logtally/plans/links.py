"""Links that lead nowhere, with the pages that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import status_class, utc_log_seconds
from logtally.operators.components import materialise
from logtally.plans.traffic import clean_requests
from logtally.sources import tables

MISSING_STATUS = "404"


def links_to_missing_pages(lines: DataFrame) -> DataFrame:
    """``page, target, requests, first_failed, last_failed`` of links that still fail.

    A target is broken if it was missing (status 404) and never answered with a
    success or redirect afterwards, whoever asked.  ``page`` is the referer without
    its query.  Requests without a valid time or without a referer name no link.

    Lines are read once and counted by link; all other requests for a target make one
    row.  Those counts are saved before they meet the verdict on their target, so that
    Spark can split the join on a target with very many links.
    """
    second = utc_log_seconds("date_time", "zone")
    missing = F.col("status") == MISSING_STATUS
    answered = status_class("status", "2") | status_class("status", "3")
    linked = missing & ~F.col("referer").isin("", "-")
    requests = (clean_requests(lines).filter(F.col("request").contains(" ") & (missing | answered))
                .select(F.split_part("request", F.lit(" "), F.lit(2)).alias("target"), F.when(linked, F.substring_index("referer", "?", 1)).alias("page"),
                        F.when(missing, second).alias("failed"), F.when(answered, second).alias("succeeded"))
                .filter(F.coalesce("failed", "succeeded").isNotNull()))
    links = materialise(requests.groupBy("target", "page").agg(
        F.count("failed").alias("requests"), F.min("failed").alias("first_failed"), F.max("failed").alias("last_failed"),
        F.max("succeeded").alias("succeeded")))
    last = links.groupBy("target").agg(F.max("last_failed").alias("failed"), F.max("succeeded").alias("mended"))
    broken = materialise(last.filter(F.col("mended").isNull() & F.col("failed").isNotNull() | (F.col("mended") <= F.col("failed"))).select("target"))
    return (links.filter(F.col("page").isNotNull()).join(broken, "target", "left_semi")
            .select("page", "target", "requests", *(F.timestamp_seconds(c).alias(c) for c in ("first_failed", "last_failed"))))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that still lead to missing pages, for the maintainers of the linking pages."""
    return links_to_missing_pages(tables.log_lines(spark, data_dir))
