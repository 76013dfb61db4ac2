"""Alerts on clients that exceed a request rate, kept right while lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import utc_log_seconds
from logtally.operators.parse import parse_records
from logtally.plans.files import repeated_deliveries
from logtally.sources import tables
from logtally.sources.storage import new_work_dir
from logtally.streaming.jobs import line_stream, table_glob

_COUNTS = "remote_ip string, ts long, requests long, day int, batch long"
_ALERTS = "remote_ip string, slot long, day int, first_over long, rows_over long, peak long, batch long"


def _day(ts: str) -> F.Column:
    return F.floor(F.col(ts) / 86400).cast("int")


def run_client_alerts(lines: DataFrame, files: DataFrame, work_dir: str, limit: int = 10, minutes: int = 60) -> DataFrame:
    """``remote_ip, day, first_over, rows_over, peak`` of clients over the limit.

    A request is over the limit if its client made ``limit`` requests or more, itself
    included, in the ``minutes`` up to it.  There is one row per client and day (UTC).

    Late lines count whenever they come, and lines that come twice count once: the
    stream's state holds the lines of each client and second.  Seconds that change in a
    micro-batch are stored in order of days, so that scans skip the others.  The batch then looks again at the slots of
    ``minutes`` that they touch and adds what it finds to ``<work_dir>/alerts``, so an
    alert is there as soon as the batch that causes it ends.  A slot holds a row per
    second at most, however busy its client.  A batch that is replayed after a stop
    replaces its own parts.
    """
    spark = lines.sparkSession
    span = minutes * 60
    counts_dir, alerts_dir = work_dir + "/counts", work_dir + "/alerts"
    spark.createDataFrame([], _ALERTS).write.mode("ignore").partitionBy("batch").parquet(alerts_dir)

    second = utc_log_seconds("date_time", "zone")
    requests = (parse_records(lines).filter(F.col("matched") & (F.col("remote_ip") != "") & second.isNotNull())
                .join(repeated_deliveries(files).select("file_id"), "file_id", "left_anti")
                .select("remote_ip", second.alias("ts"), F.struct("file_id", "line_no").alias("line")))
    counts = requests.groupBy("remote_ip", "ts").agg(F.size(F.collect_set("line")).cast("long").alias("requests"))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        part = "%s/batch=%d" % (counts_dir, batch_id)
        batch.withColumn("day", _day("ts")).repartition("day").sortWithinPartitions("day").write.mode("overwrite").parquet(part)
        stored = session.read.schema(_COUNTS).parquet(counts_dir)
        changed = stored.filter(F.col("batch") == batch_id)
        near = F.sequence(F.floor((F.col("ts") - span) / 86400), F.floor((F.col("ts") + span) / 86400))
        days = [r.day for r in changed.select(F.explode(near).alias("day")).distinct().collect()]  # as many as the logs' days
        found = _over_limit(stored.filter(F.col("day").isin(days)), changed, limit, span)
        found.write.mode("overwrite").parquet("%s/batch=%d" % (alerts_dir, batch_id))

    query = (counts.writeStream.outputMode("update").foreachBatch(update)
             .option("checkpointLocation", work_dir + "/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return client_alerts(spark, work_dir)


def _over_limit(stored: DataFrame, changed: DataFrame, limit: int, span: int) -> DataFrame:
    """Requests over the limit in the slots of ``span`` seconds that ``changed`` touches, by slot and day.

    A second matters to its own slot and to the next one.
    """
    own = F.floor(F.col("ts") / span)
    slots = F.explode(F.array(own, own + 1)).alias("slot")
    # A second that changed again has more requests than before.
    seconds = stored.groupBy("remote_ip", "ts").agg(F.max("requests").alias("requests")).select("*", slots)
    touched = changed.select("remote_ip", slots).distinct()
    recent = F.sum("requests").over(Window.partitionBy("remote_ip", "slot").orderBy("ts").rangeBetween(1 - span, 0))
    return (seconds.join(touched, ["remote_ip", "slot"], "left_semi").withColumn("recent", recent)
            .filter((F.col("recent") >= limit) & (F.col("slot") == own))
            .groupBy("remote_ip", "slot", _day("ts").alias("day"))
            .agg(F.min("ts").alias("first_over"), F.sum("requests").alias("rows_over"), F.max("recent").alias("peak")))


def client_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that ``run_client_alerts`` has written to ``work_dir`` so far.

    Later lines only ever add to a slot, so its newest figures are its largest ones.
    """
    found = spark.read.schema(_ALERTS).parquet(work_dir + "/alerts")
    slots = found.groupBy("remote_ip", "day", "slot").agg(
        F.min("first_over").alias("first_over"), F.max("rows_over").alias("rows_over"), F.max("peak").alias("peak"))
    return slots.groupBy("remote_ip", F.date_from_unix_date("day").alias("day")).agg(
        F.timestamp_seconds(F.min("first_over")).alias("first_over"), F.sum("rows_over").alias("rows_over"), F.max("peak").alias("peak"))


def live_client_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients over the request limit, one alert per day, from the log-line stream."""
    lines = line_stream(spark, table_glob(data_dir, tables.LOG_LINES))
    return run_client_alerts(lines, tables.log_files(spark, data_dir), new_work_dir(spark, "client_alerts"))
