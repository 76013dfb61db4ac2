"""Client-centred reports: active clients, per-client activity, the busiest
clients, heavy hitters and approximate summaries.

One client address (a harvesting script, say) can make a large share of all
requests.  Every report here aggregates with partial (map-side) counts first,
so that address costs one partial row per task, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import byte_value, utc_log_seconds
from logtally.functions.grammar import SEARCH_TOKEN
from logtally.operators import aggregate
from logtally.operators.filters import OK_STATUS_FRAGMENT, drop_static_assets, is_api, keep_lines_containing, status_ok
from logtally.operators.parse import add_ontology_path
from logtally.operators.ranking import top_k_with_ties
from logtally.operators.sessions import session_summaries, sessionize
from logtally.plans.files import repeated_deliveries
from logtally.plans.traffic import clean_requests
from logtally.plans.usage import USAGE_KEYS, counted_rows, ontology_records
from logtally.sources import tables


def _known_client() -> F.Column:
    return F.col("remote_ip") != F.lit("")


def _client_or_null() -> F.Column:
    return F.when(_known_client(), F.col("remote_ip"))


def monthly_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests and distinct client addresses per calendar month."""
    rows = clean_requests(tables.log_lines(spark, data_dir))
    return (rows.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct(_client_or_null()).alias("clients"))
            .select("year", "month", "requests", "clients"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients first seen in a month come back in later months.

    Per cohort (calendar month of a client's first cleaned request) and months
    since then: clients active and their share of the cohort.
    """
    rows = clean_requests(tables.log_lines(spark, data_dir)).filter(_known_client())
    active = rows.select("remote_ip", (F.col("year") * 12 + F.col("month") - 1).alias("_t")).distinct()
    cohort = active.withColumn("_first", F.min("_t").over(Window.partitionBy("remote_ip")))
    counts = cohort.groupBy("_first", (F.col("_t") - F.col("_first")).alias("months_later")).agg(F.count(F.lit(1)).alias("clients"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("clients"))).over(Window.partitionBy("_first"))
    return counts.select(F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"), (F.col("_first") % 12 + 1).alias("cohort_month"),
                         "months_later", "clients", (F.col("clients") / everyone).alias("share"))


def client_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and calendar month: cleaned requests, API requests and
    distinct ontologies touched (ids taken from the request path, no allow-list)."""
    rows = add_ontology_path(clean_requests(tables.log_lines(spark, data_dir)).filter(_known_client()))
    ontology = F.when(F.col("ontology") != F.lit(""), F.col("ontology"))
    return (rows.groupBy("year", "month", "remote_ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_api()).alias("api_requests"),
                 F.count_distinct(ontology).alias("ontologies"))
            .select("year", "month", "remote_ip", "requests", "api_requests", "ontologies"))


def ontology_co_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ontologies that the same clients request, with their overlap
    (clients of both by clients of either).

    Clients are first counted by the set of ontologies they use, so that only
    different sets are taken apart into pairs.  A set is at most as long as the
    catalog.  The pair of an ontology with itself holds its number of clients.
    """
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir)).filter(_known_client())
    used = rows.groupBy("remote_ip").agg(F.sort_array(F.collect_set("ontology")).alias("used"))
    sets = used.groupBy("used").agg(F.count(F.lit(1)).alias("clients"))
    firsts = sets.select("clients", "used", F.posexplode("used").alias("_at", "ontology_a"))
    pairs = (firsts.select("clients", "ontology_a", F.explode(F.slice("used", F.col("_at") + 1, F.size("used"))).alias("ontology_b"))
             .groupBy("ontology_a", "ontology_b").agg(F.sum("clients").alias("clients_both")))
    own = F.max(F.when(F.col("ontology_a") == F.col("ontology_b"), F.col("clients_both")))
    return (pairs.withColumn("clients_a", own.over(Window.partitionBy("ontology_a")))
            .withColumn("clients_b", own.over(Window.partitionBy("ontology_b")))
            .filter(F.col("ontology_a") != F.col("ontology_b"))
            .select("ontology_a", "ontology_b", "clients_a", "clients_b", "clients_both",
                    (F.col("clients_both") / (F.col("clients_a") + F.col("clients_b") - F.col("clients_both"))).alias("overlap")))


def requests_per_client_month(lines: DataFrame) -> DataFrame:
    """Cleaned requests per (year, month, client address)."""
    rows = clean_requests(lines).filter(_known_client())
    return aggregate.count_by(rows, ["year", "month", "remote_ip"], name="requests")


def top_clients_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses of each calendar month, ties kept."""
    per_client = requests_per_client_month(tables.log_lines(spark, data_dir))
    return top_k_with_ties(per_client, ["year", "month"], "requests", k)


def heavy_hitter_clients(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Client addresses making at least ``share`` of all cleaned requests.

    Counts per address are exact (partial aggregation keeps the hot address
    cheap).  The total is a scalar subquery over the same per-address counts,
    which Spark evaluates once and reuses, so no row goes to the driver.
    """
    rows = clean_requests(tables.log_lines(spark, data_dir)).filter(_known_client())
    per_client = aggregate.count_by(rows, ["remote_ip"], name="requests_estimate")
    total = per_client.agg(F.sum("requests_estimate")).scalar()
    return per_client.filter(F.col("requests_estimate") >= F.lit(share) * total)


def approx_distinct_clients(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Requests (exact) and an HLL sketch estimate of distinct client
    addresses per month and ontology of the main report.

    Uses Spark's DataSketches HLL aggregate: with ``2^14`` buckets the
    relative standard error is about 0.8%, so the estimate stays within 5% of
    the exact count.  A partial sketch holds only the addresses its task saw
    (a compact list while small, at most ``2^lg_config_k`` 4-bit buckets), so
    the shuffle stays small even with many map tasks and groups.
    """
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_client_or_null(), lg_config_k))
    return (rows.groupBy(*USAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("requests"), estimate.alias("clients_estimate"))
            .select(*USAGE_KEYS, "requests", "clients_estimate"))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile response size per allow-listed ontology.

    ``n`` is exact; the percentiles come from Spark's mergeable quantile
    sketch, whose rank error is at most ``n / accuracy`` (0.1% of ``n`` by
    default).  Each map task sends one sketch of at most about ``accuracy``
    entries per ontology, so the most requested ontology's merge stays small.
    """
    rows = counted_rows(tables.log_lines(spark, data_dir), tables.ontologies(spark, data_dir))
    sizes = rows.select("ontology", byte_value("bytes").alias("size")).filter(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = sizes.groupBy("ontology").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("ontology", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``client`` and ``ts`` (epoch seconds, NULL if not valid) of every cleaned request."""
    rows = clean_requests(tables.log_lines(spark, data_dir)).filter(_known_client())
    return rows.select(F.col("remote_ip").alias("client"), utc_log_seconds("date_time", "zone").alias("ts"))


def _sessioned_requests(spark: SparkSession, data_dir: str, idle_minutes: int) -> DataFrame:
    return sessionize(timed_requests(spark, data_dir), idle_seconds=idle_minutes * 60)


def _start_month(ts: str) -> list[F.Column]:
    day = F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def client_sessions(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Sessions of each client per calendar month (UTC): cleaned requests split
    wherever the client stays idle for more than ``idle_minutes``.

    One row per (year, month of the session start, client): ``sessions``,
    ``requests``, ``mean_session_seconds`` and ``longest_session_seconds``.
    Request times are converted to UTC with each line's offset, so sessions
    spanning servers in different zones are cut consistently; lines without a
    valid time are left out.
    """
    sessions = session_summaries(_sessioned_requests(spark, data_dir, idle_minutes))
    sessions = sessions.select(*_start_month("start"), F.col("client").alias("remote_ip"), "requests",
                               (F.col("end") - F.col("start")).alias("seconds"))
    return (sessions.groupBy("year", "month", "remote_ip")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("requests").cast("bigint").alias("requests"),
                 F.avg("seconds").alias("mean_session_seconds"),
                 F.max("seconds").cast("bigint").alias("longest_session_seconds"))
            .select("year", "month", "remote_ip", "sessions", "requests", "mean_session_seconds",
                    "longest_session_seconds"))


def session_entry_ontologies(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Where visits start: per calendar month (UTC, of the session start), the
    number of client sessions whose first allow-listed ontology request was
    each ontology.  Sessions that touch no listed ontology are not counted.
    """
    lines = tables.log_lines(spark, data_dir)
    listed = tables.allow_list(tables.ontologies(spark, data_dir)).withColumn("_listed", F.lit(True))
    rows = add_ontology_path(clean_requests(lines).filter(_known_client()))
    rows = rows.join(listed, on="ontology", how="left")
    events = rows.select(F.col("remote_ip").alias("client"), utc_log_seconds("date_time", "zone").alias("ts"),
                         F.when(F.col("_listed"), F.col("ontology")).alias("listed_ontology"))
    sessioned = sessionize(events, idle_seconds=idle_minutes * 60)
    per_session = sessioned.groupBy("client", "session").agg(
        F.min("ts").alias("start"),
        F.min(F.when(F.col("listed_ontology").isNotNull(),
                     F.struct(F.col("ts").alias("t"), F.col("listed_ontology").alias("o")))).alias("_first"),
        F.count("listed_ontology").alias("_listed_requests"),
    )
    entries = per_session.filter(F.col("_listed_requests") > 0).select(*_start_month("start"),
                                                                      F.col("_first.o").alias("ontology"))
    return aggregate.count_by(entries, ["year", "month", "ontology"], name="sessions")


def search_led_visits(spark: SparkSession, data_dir: str, within_minutes: int = 30, bucket_seconds: int = 300) -> DataFrame:
    """Searches per calendar month (UTC) and the ontology that the client opens next.

    A search leads to an ontology if the client's next search or ontology visit
    is a visit, ``within_minutes`` later at most; otherwise to none (NULL).
    Repeated deliveries and repeated rows count once.

    Requests are ordered within (client, ``bucket_seconds``), so that a busy
    client is never sorted in one task; the last request of a bucket is followed
    by the first one of the client's next bucket.
    """
    lines = keep_lines_containing(tables.log_lines(spark, data_dir), [OK_STATUS_FRAGMENT])
    rows = drop_static_assets(ontology_records(lines)).filter(status_ok() & _known_client())
    rows = rows.join(repeated_deliveries(tables.log_files(spark, data_dir)).select("file_id"), on="file_id", how="left_anti")
    listed = tables.allow_list(tables.ontologies(spark, data_dir)).withColumn("_listed", F.lit(True))
    search = F.col("request").contains(SEARCH_TOKEN)
    events = (rows.join(listed, on="ontology", how="left").filter(search | F.col("_listed"))
              .select("file_id", "line_no", F.col("remote_ip").alias("client"), utc_log_seconds("date_time", "zone").alias("ts"),
                      F.when(~search, F.col("ontology")).alias("visited"))
              .filter(F.col("ts").isNotNull()).distinct()
              .withColumn("_bucket", F.floor(F.col("ts") / bucket_seconds)))

    event = F.struct("ts", "file_id", "line_no", "visited")
    in_bucket = Window.partitionBy("client", "_bucket").orderBy("ts", "file_id", "line_no")
    inside = events.select(event.alias("event"), F.lead(event).over(in_bucket).alias("next")).filter(F.col("next").isNotNull())
    edges = events.groupBy("client", "_bucket").agg(F.min(event).alias("_first"), F.max(event).alias("event"))
    across = edges.select("event", F.lead("_first").over(Window.partitionBy("client").orderBy("_bucket")).alias("next"))
    soon = F.col("next.ts") - F.col("event.ts") <= within_minutes * 60
    searches = inside.union(across).filter(F.col("event.visited").isNull())
    led = searches.select(*_start_month("event.ts"), F.when(soon, F.col("next.visited")).alias("ontology"))
    return aggregate.count_by(led, ["year", "month", "ontology"], name="searches")
