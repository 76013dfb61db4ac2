"""Monthly ontology usage, made complete or freed of what distorts it.

The main report counts what the logs hold.  These reports add requests that the default
line pattern misses, scale months up for missing logs, take the better of two sources, or
tell requests of machines from those of people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.grammar import NAMED_CLIENT_PATTERN, RECORD_PATTERN
from logtally.operators import aggregate
from logtally.operators.components import materialise
from logtally.plans.files import covered_days, usage_by_server, usage_report_reconciliation
from logtally.plans.usage import USAGE_KEYS, counted_rows
from logtally.sources import tables
from logtally.sources.reports import write_single_csv
from logtally.sources.storage import new_work_dir


def usage_of_all_clients(lines: DataFrame, catalog: DataFrame, pattern: str = NAMED_CLIENT_PATTERN) -> DataFrame:
    """Usage counted with a line pattern of the caller's choice.

    ``recovered`` are the counted lines that do not fit the default pattern.
    """
    rows = counted_rows(lines, catalog, pattern=pattern)
    recovered = F.count_if(~F.col("value").rlike(RECORD_PATTERN))
    return rows.groupBy(*USAGE_KEYS).agg(F.count(F.lit(1)).alias("count"), recovered.alias("recovered")).select(*USAGE_KEYS, "count", "recovered")


def all_client_ontology_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None, pattern: str = NAMED_CLIENT_PATTERN) -> DataFrame:
    """Usage with requests from IPv6 addresses and host names, written as one CSV file."""
    report = usage_of_all_clients(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir), pattern)
    return write_single_csv(report, out_dir or new_work_dir(spark, "all_client_usage"))


def usage_by_verdict(lines: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Usage of clients reviewed as automated, as people, and not at all.

    A client's latest review holds; of reviews at the same time, ``automated`` wins.
    Requests are counted per client before they meet the reviews.
    """
    verdicts = labels.groupBy("client").agg(F.max(F.struct("reviewed_at", "automated")).getField("automated").alias("verdict"))
    per_client = aggregate.count_by(counted_rows(lines, catalog), [*USAGE_KEYS, "remote_ip"])
    judged = per_client.join(verdicts, F.col("remote_ip") == F.col("client"), "left")
    part = {"automated": F.col("verdict"), "manual": ~F.col("verdict"), "unreviewed": F.col("verdict").isNull()}
    sums = [F.sum(F.when(mine, F.col("count")).otherwise(0)).alias(name) for name, mine in part.items()]
    return judged.groupBy(*USAGE_KEYS).agg(F.sum("count").alias("requests"), *sums).select(*USAGE_KEYS, "requests", *part)


def usage_without_automated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the monthly usage comes from reviewed machines, and what remains."""
    return usage_by_verdict(*(read(spark, data_dir) for read in (tables.log_lines, tables.ontologies, tables.client_labels)))


def service_wide_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One figure per month and ontology from server reports and logs, which describe the same requests.

    For every server and month the source with the larger total holds, the logs on a tie.
    ``from_logs`` is the part that comes from logs.  Written as one CSV file.
    """
    both = usage_report_reconciliation(spark, data_dir)
    month = Window.partitionBy("server_id", "year", "month")
    logs = F.sum("counted").over(month) >= F.sum("reported").over(month)
    chosen = both.withColumn("logs", logs)
    report = (chosen.groupBy(*USAGE_KEYS)
              .agg(F.sum(F.when(F.col("logs"), F.col("counted")).otherwise(F.col("reported"))).alias("requests"),
                   F.sum(F.when(F.col("logs"), F.col("counted")).otherwise(0)).alias("from_logs"))
              .select(*USAGE_KEYS, "requests", "from_logs"))
    return write_single_csv(report, out_dir or new_work_dir(spark, "service_wide_usage"))


def server_months(covered: DataFrame) -> DataFrame:
    """``server_id, year, month, factor, silent`` from the first to the last covered day of each server.

    ``factor`` scales the month up to all of its days in that span.  In a ``silent`` month,
    which lies in the span as a whole, no day is covered; its factor is 1.
    """
    spans = covered.groupBy("server_id").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    months = spans.withColumn("start", F.explode(F.expr("sequence(trunc(first, 'MM'), last, interval 1 month)")))
    days = covered.groupBy("server_id", F.trunc("log_date", "MM").alias("start")).agg(F.count(F.lit(1)).alias("days"))
    span = F.datediff(F.least("last", F.last_day("start")), F.greatest("first", "start")) + 1
    return (months.join(days, ["server_id", "start"], "left")
            .select("server_id", F.year("start").alias("year"), F.month("start").alias("month"),
                    F.coalesce(span / F.col("days"), F.lit(1.0)).alias("factor"), F.col("days").isNull().alias("silent")))


def gap_adjusted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage scaled up for the days on which a server's logs are missing.

    ``silent_servers`` are those without any log in a month inside their span: their usage
    is still lacking.
    """
    lines, files = tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir)
    months = materialise(server_months(materialise(covered_days(lines, files))))
    usage = usage_by_server(lines, files, tables.ontologies(spark, data_dir)).join(months, ["server_id", "year", "month"], "left")
    adjusted = F.sum(F.col("count") * F.coalesce("factor", F.lit(1.0)))
    per_month = usage.groupBy(*USAGE_KEYS).agg(F.sum("count").alias("count"), adjusted.alias("adjusted"))
    silent = months.groupBy("year", "month").agg(F.count_if("silent").alias("silent_servers"))
    return (per_month.join(silent, ["year", "month"], "left")
            .select(*USAGE_KEYS, "count", "adjusted", F.coalesce("silent_servers", F.lit(0)).cast("bigint").alias("silent_servers")))
