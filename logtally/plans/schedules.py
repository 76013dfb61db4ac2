"""Clients that call at fixed intervals, such as nightly downloads and monitors.

Requests that follow each other closely are one run.  The time between the starts of a
client's runs is counted in whole minutes, and a client is scheduled if most of these
intervals are alike.  Machines that hide behind a browser's name show up here, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.sessions import session_summaries, sessionize
from logtally.plans.clients import timed_requests


def scheduled_runs(requests: DataFrame, idle_minutes: int = 5, least_intervals: int = 5, regular: float = 0.6) -> DataFrame:
    """Clients whose runs start at a fixed interval.

    ``requests`` has ``client`` and ``ts`` (epoch seconds).  A run ends when the client is
    idle for over ``idle_minutes``.  The interval of a client is the number of minutes that,
    give or take one, fits most of its intervals; of several such numbers, the one that fits
    most intervals exactly, then the smallest.  Clients with fewer than ``least_intervals``
    intervals, or of whose intervals a smaller part than ``regular`` fits, are left out.  Returns ``client, interval_minutes, intervals, regular_share, requests,
    first_run, last_run``.
    """
    runs = session_summaries(sessionize(requests, idle_seconds=60 * idle_minutes))
    minutes = F.round((F.col("start") - F.lag("start").over(Window.partitionBy("client").orderBy("session"))) / 60).cast("long")
    # One row for each client and number of minutes: few, however many runs there are.
    counts = (runs.select("*", minutes.alias("minutes")).groupBy("client", "minutes")
              .agg(F.count("minutes").alias("n"), F.sum("requests").alias("requests"), F.min("start").alias("first"), F.max("start").alias("last")))
    alike = F.sum("n").over(Window.partitionBy("client").orderBy("minutes").rangeBetween(-1, 1))
    best = F.max(F.when(F.col("minutes").isNotNull(), F.struct("alike", "n", (-F.col("minutes")).alias("negative"))))
    clients = (counts.withColumn("alike", alike).groupBy("client")
               .agg(best.alias("best"), F.sum("n").alias("intervals"), F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.col("best.alike") / F.col("intervals")
    return (clients.filter((F.col("intervals") >= least_intervals) & (share >= regular))
            .select("client", (-F.col("best.negative")).alias("interval_minutes"), "intervals", share.alias("regular_share"), "requests",
                    F.timestamp_seconds("first").alias("first_run"), F.timestamp_seconds("last").alias("last_run")))


def scheduled_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with cleaned requests at fixed intervals."""
    return scheduled_runs(timed_requests(spark, data_dir)).withColumnRenamed("client", "remote_ip")
