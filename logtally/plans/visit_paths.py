"""The orders in which visitors commonly open ontologies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import utc_log_seconds
from logtally.operators.sessions import sessionize
from logtally.plans.files import repeated_deliveries
from logtally.plans.usage import counted_rows
from logtally.sources import tables


def common_paths(requests: DataFrame, min_sessions: int = 2, longest: int = 4, idle_minutes: int = 30, bucket_seconds: int = 300) -> DataFrame:
    """``path, visits, sessions, clients`` of paths found in ``min_sessions`` sessions or more.

    ``requests`` has ``client, ts`` (seconds since the epoch), ``file_id, line_no`` and
    ``ontology``.  Requests in a row for one ontology are one visit; a path is 2 to
    ``longest`` visits that directly follow each other in a session.

    A session can be endless (a script never idles), so requests are ordered within
    buckets of ``bucket_seconds``.  Each bucket then takes the next few visits from the
    buckets after it, and only buckets are ordered per session.
    """
    sessions = sessionize(requests, idle_seconds=idle_minutes * 60, bucket_seconds=bucket_seconds)
    in_order = F.sort_array(F.collect_list(F.struct("ts", "file_id", "line_no", "ontology")))
    buckets = (sessions.groupBy("client", "session", F.floor(F.col("ts") / bucket_seconds).alias("bucket"))
               .agg(F.transform(in_order, lambda r: r["ontology"]).alias("opened"))
               .select("client", "session", "bucket", F.filter("opened", lambda o, i: (i == 0) | (o != F.get("opened", i - 1))).alias("visits")))

    by_time = Window.partitionBy("client", "session").orderBy("bucket")
    goes_on = F.coalesce(F.get("visits", F.lit(0)) == F.lag(F.element_at("visits", -1)).over(by_time), F.lit(False))
    # A bucket that only goes on with the visit before it adds nothing.  Every other one
    # adds a visit at least, so that the next few buckets hold all visits that are needed.
    buckets = buckets.withColumn("goes_on", goes_on).filter(~F.col("goes_on") | (F.size("visits") > 1))
    own = F.when(F.col("goes_on"), F.slice("visits", 2, F.size("visits"))).otherwise(F.col("visits"))
    buckets = buckets.select("client", "session", "bucket", own.alias("visits"))
    ahead = [F.coalesce(F.lead(F.slice("visits", 1, longest - 1), i).over(by_time), F.array().cast("array<string>")) for i in range(1, longest)]
    buckets = buckets.select("client", "session", F.size("visits").alias("own"), F.concat("visits", F.slice(F.concat(*ahead), 1, longest - 1)).alias("visits"))

    def paths_from(start: Column) -> Column:
        return F.array(*(F.slice("visits", start, n) for n in range(2, longest + 1)))  # shorter at the session's end

    paths = F.flatten(F.transform(F.sequence(F.lit(1), F.col("own")), paths_from))
    found = buckets.select("client", "session", F.explode(F.array_distinct(paths)).alias("path")).filter(F.size("path") > 1).distinct()
    return (found.groupBy("path", "client").agg(F.count(F.lit(1)).alias("sessions"))
            .groupBy("path").agg(F.sum("sessions").alias("sessions"), F.count(F.lit(1)).alias("clients"))
            .filter(F.col("sessions") >= min_sessions)
            .select(F.array_join("path", " > ").alias("path"), F.size("path").alias("visits"), "sessions", "clients"))


def frequent_visit_paths(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    """Ontologies that visitors open one after another, to link them with each other.

    Takes the requests of the main report with a known client and a valid time;
    repeated deliveries and repeated rows count once.
    """
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir)).filter(F.col("remote_ip") != "")
    repeats = repeated_deliveries(tables.log_files(spark, data_dir)).select("file_id")
    requests = (rows.join(repeats, "file_id", "left_anti")
                .select("file_id", "line_no", F.col("remote_ip").alias("client"), utc_log_seconds("date_time", "zone").alias("ts"), "ontology")
                .filter(F.col("ts").isNotNull()).distinct())
    return common_paths(requests, min_sessions)
