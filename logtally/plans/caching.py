"""What a response cache in front of the servers would have saved."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import byte_value, utc_log_seconds
from logtally.operators.filters import OK_STATUS_FRAGMENT, keep_lines_containing, status_ok
from logtally.operators.parse import parse_records
from logtally.plans.files import repeated_deliveries
from logtally.sources import tables

#: Seconds between the times of one target and those of the next on a common axis;
#: longer than any time span that a log can hold.
_APART = 1 << 40


def savings_by_lifetime(requests: DataFrame, lifetimes: Sequence[int]) -> DataFrame:
    """``year, month, lifetime, requests, hits, bytes_saved`` of one shared cache.

    ``requests`` has ``file_id, line_no, target, ts`` (seconds since the epoch) and
    ``size`` (bytes, NULL counts as 0); equal rows are copies and count once.  A request
    is a hit if its target was stored less than ``lifetime`` seconds before; otherwise it
    stores the target anew.

    All requests of a target within one second of a file become one row before they are
    put in order.  A target that everybody asks for thus costs the task that replays it
    at most a row per second and log file of that time, however many requests there are,
    and rows are streamed through that task, never held together.
    """
    line = F.struct("line_no", F.coalesce("size", F.lit(0)).alias("size"))
    # Spark finds the least struct by sorting, not in a hash table of all lines, and the
    # grouping by second reuses that order.
    lines = requests.repartition("file_id").groupBy("target", "ts", "file_id", "line_no", "size").agg(F.min(line).alias("line"))
    seconds = lines.groupBy("target", "ts", "file_id").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.min("line").getField("size").alias("first_size"))
    replayed = seconds.repartition("target").sortWithinPartitions("target", "ts", "file_id").drop("file_id").mapInPandas(
        lambda frames: _replay(frames, lifetimes), "ts long, requests long, size long, first_size long, stored array<boolean>")

    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    saved = []
    for i, lifetime in enumerate(lifetimes):
        stored = F.col("stored")[i]
        saved.append(F.struct(F.lit(lifetime).alias("lifetime"),
                              F.sum(F.col("requests") - stored.cast("long")).alias("hits"),
                              F.sum(F.col("size") - F.when(stored, F.col("first_size")).otherwise(0)).alias("bytes_saved")))
    months = replayed.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(F.sum("requests").alias("requests"), F.array(*saved).alias("saved"))
    return (months.select("year", "month", "requests", F.inline("saved"))
            .select("year", "month", "lifetime", "requests", "hits", "bytes_saved"))


def _replay(frames: Iterator[pd.DataFrame], lifetimes: Sequence[int]) -> Iterator[pd.DataFrame]:
    """Mark the seconds at which a target is stored, for each lifetime.

    Rows come by target and time.  All targets of a frame are replayed side by side:
    each step jumps from the stored copies to the first requests after they expire.
    """
    target, expires = None, [0] * len(lifetimes)  # of the last row so far
    for frame in frames:
        if frame.empty:
            continue
        targets, ts = frame["target"].to_numpy(), frame["ts"].to_numpy()
        starts = np.flatnonzero(np.append(True, targets[1:] != targets[:-1]))
        ends = np.append(starts[1:], len(ts))
        at = np.repeat(np.arange(len(starts)) * _APART, ends - starts) + ts
        stored = np.zeros((len(ts), len(lifetimes)), dtype=bool)
        for i, lifetime in enumerate(lifetimes):
            row, end = starts.copy(), ends
            if targets[0] == target:
                row[0] = np.searchsorted(at, expires[i])
            while len(row):
                row, end = row[row < end], end[row < end]
                stored[row, i] = True
                row = np.searchsorted(at, at[row] + lifetime)
            last = np.flatnonzero(stored[starts[-1]:, i])
            if len(last):
                expires[i] = ts[starts[-1] + last[-1]] + lifetime
        target = targets[-1]
        yield frame[["ts", "requests", "size", "first_size"]].assign(stored=list(stored))


def cache_savings(spark: SparkSession, data_dir: str, lifetimes: Sequence[int] = (300, 3600, 86400)) -> DataFrame:
    """Requests and bytes that a cache would have answered, by month (UTC) and lifetime in seconds.

    Successful GET requests count, those of bots and for static assets too; repeated
    deliveries and repeated rows count once.
    """
    records = parse_records(keep_lines_containing(tables.log_lines(spark, data_dir), [OK_STATUS_FRAGMENT]))
    repeats = repeated_deliveries(tables.log_files(spark, data_dir)).select("file_id")
    requests = (records.filter(status_ok() & F.col("request").startswith("GET "))
                .select("file_id", "line_no", F.split_part("request", F.lit(" "), F.lit(2)).alias("target"),
                        utc_log_seconds("date_time", "zone").alias("ts"), byte_value("bytes").alias("size"))
                .filter(F.col("ts").isNotNull()))
    return savings_by_lifetime(requests.join(repeats, "file_id", "left_anti"), lifetimes)
