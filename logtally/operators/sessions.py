"""Sessions: a client's requests split wherever it stays idle too long.

A plain window per client would sort all of one client's requests in one
task, and a single busy client can make a large share of the traffic.  Here
requests are first split into (client, time bucket) groups: sessions are cut
inside each bucket, then a small window over per-bucket summaries (first and
last request, number of local sessions) stitches sessions that run across a
bucket edge and numbers them per client.  Only the summaries are ordered per
client, and the requests join back to them on the same (client, bucket)
partitioning they were sessioned on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, client: str = "client", ts: str = "ts",
               idle_seconds: int = 1800, bucket_seconds: int = 300) -> DataFrame:
    """Number each client's sessions.

    ``events`` has a client column and ``ts`` in epoch seconds (NULLs are
    dropped).  A new session starts when the gap to the client's previous
    request exceeds ``idle_seconds``.  Returns the events with ``session``
    (1, 2, ... per client in time order).

    ``bucket_seconds`` bounds both sorts: one (client, bucket) group holds at
    most a client's requests of one bucket (set by its request rate, not by
    the data volume), and one client's summaries number at most the buckets
    in the time span (about 210,000 for two years of 5-minute buckets).
    """
    rows = events.filter(F.col(ts).isNotNull()).withColumn("_bucket", F.floor(F.col(ts) / bucket_seconds))
    in_bucket = Window.partitionBy(client, "_bucket").orderBy(ts)
    gap = F.col(ts) - F.lag(ts).over(in_bucket)
    starts = F.when(gap.isNull() | (gap > idle_seconds), F.lit(1)).otherwise(F.lit(0))
    rows = rows.withColumn("_local", F.sum(starts).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = rows.groupBy(client, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_local").alias("_n"))
    by_client = Window.partitionBy(client).orderBy("_bucket")
    carried = F.when(F.col("_first") - F.lag("_last").over(by_client) <= idle_seconds, F.lit(1)).otherwise(F.lit(0))
    buckets = buckets.withColumn("_carried", carried)
    total = F.sum(F.col("_n") - F.col("_carried")).over(by_client.rowsBetween(Window.unboundedPreceding, 0))
    buckets = buckets.select(client, "_bucket", (total - F.col("_n")).alias("_before"))
    joined = rows.join(buckets, on=[client, "_bucket"])
    return joined.withColumn("session", (F.col("_before") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_before")


def session_summaries(sessioned: DataFrame, client: str = "client", ts: str = "ts") -> DataFrame:
    """One row per (client, session): requests, start and end (epoch seconds)."""
    return sessioned.groupBy(client, "session").agg(
        F.count(F.lit(1)).alias("requests"), F.min(ts).alias("start"), F.max(ts).alias("end"))
