"""Next-month usage forecast per allow-listed ontology.

A least-squares linear trend is fitted to each ontology's monthly counted
requests, from its first month with use to the last month in the data;
months without a counted request count as 0.  The fit needs only five sums
per ontology, so it is one aggregation over the monthly report: the zero
months enter through closed-form sums of the month index instead of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.usage import monthly_usage
from logtally.sources import tables


def trend_forecast(usage: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Forecast the month after the last month of ``usage`` for each ontology.

    ``usage`` has ``year, month, ontology, count``.  Returns ``ontology, year,
    month`` (the forecast month), ``forecast`` (never below 0), ``trend``
    (requests per month), ``history_months`` and ``last_count``.

    Months after that of ``as_of`` (today by default) are ignored, as stray
    dates in the logs would move every forecast.  To leave out an incomplete
    last month, give a day of the month before.
    """
    dated = usage.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    dated = dated.withColumn("_t", F.col("year") * 12 + F.col("month") - 1)
    day = F.current_date() if as_of is None else F.lit(as_of)
    dated = dated.filter(F.col("_t") <= F.year(day) * 12 + F.month(day) - 1)
    sums = dated.groupBy("ontology").agg(
        F.min("_t").alias("_t0"),
        F.sum("count").cast("double").alias("_sy"),
        F.sum(F.col("_t").cast("double") * F.col("count")).alias("_sty"),
        F.max_by("count", "_t").alias("_latest_count"),
        F.max("_t").alias("_latest"),
    )
    # The last month of the whole report, evaluated once as a scalar subquery.
    sums = sums.withColumn("_last", dated.agg(F.max("_t")).scalar())
    last = F.col("_last")
    last_count = F.when(F.col("_latest") == last, F.col("_latest_count")).otherwise(F.lit(0)).cast("bigint")
    n = (last - F.col("_t0") + 1).cast("double")
    # With s = t - t0 running over 0..n-1 (zero months included):
    s_sum = n * (n - 1) / 2
    ss_sum = (n - 1) * n * (2 * n - 1) / 6
    sy_sum = F.col("_sty") - F.col("_t0") * F.col("_sy")
    denominator = n * ss_sum - s_sum * s_sum
    slope = F.when(denominator > 0, (n * sy_sum - s_sum * F.col("_sy")) / denominator).otherwise(F.lit(0.0))
    intercept = (F.col("_sy") - slope * s_sum) / n
    target = last + 1
    return sums.select(
        "ontology",
        F.floor(target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        F.greatest(intercept + slope * n, F.lit(0.0)).alias("forecast"),
        slope.alias("trend"),
        n.cast("bigint").alias("history_months"),
        last_count.alias("last_count"),
    )


def usage_forecast(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Next month's requests per allow-listed ontology from the monthly usage history."""
    usage = monthly_usage(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))
    return trend_forecast(usage, as_of)
