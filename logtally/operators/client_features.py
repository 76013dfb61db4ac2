"""Per-client behaviour features, computed in one aggregation over records.

Each feature is a share or a log-scaled count, so clients with ten requests
and clients with ten million sit on comparable scales for the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import contains_any
from logtally.functions.grammar import API_TOKEN, ASSET_TOKENS

# Lower-cased user-agent fragments of crawlers, scripts and HTTP libraries.
AUTOMATION_AGENT_PATTERN = (
    "bot|crawl|spider|slurp|harvest|python|curl|wget|go-http|java|okhttp|libwww|scrapy|"
    "httpclient|headless|phantom|axios|node-fetch|ruby|perl|php|scan|monitor|probe|check"
)

FEATURES = (
    "log_requests", "log_agents", "automation_agent_share", "blank_agent_share", "no_referer_share",
    "api_share", "asset_share", "head_share", "error_share", "throttled_share", "query_share",
    "log_ontologies", "log_requests_per_day", "night_share", "log_mean_bytes",
)


def _share(predicate) -> F.Column:
    return F.avg(F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0)))


def _distinct_estimate(c: F.Column) -> F.Column:
    """Approximate distinct count (HLL sketch, about 1.6% error).

    Exact distinct counts of several columns in one aggregation make Spark
    expand every input row once per column before the shuffle; sketches
    aggregate map-side like plain counts, and features need no exactness.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 12)), F.lit(0))


def client_features(records: DataFrame) -> DataFrame:
    """One row per client address (``remote_ip`` other than ``''``) with the
    columns in ``FEATURES`` plus ``requests``.

    ``records`` are ontology-use records with the ``log_date`` helper.
    """
    agent = F.lower(F.col("user_agent"))
    hour = F.substring("date_time", 13, 2).try_cast("int")
    size = F.when(F.col("bytes").rlike(r"^[0-9]{1,18}$"), F.col("bytes").cast("double"))
    agg = records.filter(F.col("remote_ip") != F.lit("")).groupBy("remote_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        _distinct_estimate(F.col("user_agent")).alias("_agents"),
        _share(agent.rlike(AUTOMATION_AGENT_PATTERN)).alias("automation_agent_share"),
        _share(F.col("user_agent").isin("", "-")).alias("blank_agent_share"),
        _share(F.col("referer").isin("", "-")).alias("no_referer_share"),
        _share(F.col("request").contains(API_TOKEN)).alias("api_share"),
        _share(contains_any("request", ASSET_TOKENS)).alias("asset_share"),
        _share(F.col("request").startswith("HEAD ")).alias("head_share"),
        _share(F.col("status").rlike("^[45]")).alias("error_share"),
        _share(F.col("status") == F.lit("429")).alias("throttled_share"),
        _share(F.col("request").contains("?")).alias("query_share"),
        _distinct_estimate(F.when(F.col("ontology") != F.lit(""), F.col("ontology"))).alias("_ontologies"),
        _distinct_estimate(F.unix_date("log_date")).alias("_days"),
        _share((hour >= 0) & (hour < 6)).alias("night_share"),
        F.avg(size).alias("_mean_bytes"),
    )
    return agg.select(
        "remote_ip", "requests",
        F.log1p("requests").alias("log_requests"),
        F.log1p("_agents").alias("log_agents"),
        "automation_agent_share", "blank_agent_share", "no_referer_share", "api_share", "asset_share",
        "head_share", "error_share", "throttled_share", "query_share",
        F.log1p("_ontologies").alias("log_ontologies"),
        F.log1p(F.col("requests") / F.greatest(F.col("_days"), F.lit(1))).alias("log_requests_per_day"),
        "night_share",
        F.log1p(F.coalesce("_mean_bytes", F.lit(0.0))).alias("log_mean_bytes"),
    )


def latest_labels(reviews: DataFrame) -> DataFrame:
    """Each client's verdict from its latest review; at equal times ``true`` wins."""
    return reviews.groupBy("client").agg(
        F.max_by("automated", F.struct("reviewed_at", "automated")).alias("automated")
    ).select(F.col("client").alias("remote_ip"), F.col("automated"))
