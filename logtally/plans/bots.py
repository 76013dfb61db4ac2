"""Bot detection: clusters of addresses that share user agents, a classifier
trained on manually reviewed clients, and behaviour clusters of clients.

All three start from every log line parsed without filters, so the models see
the traffic the cleaning steps would otherwise hide.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import contains_any
from logtally.functions.grammar import BOT_TOKENS
from logtally.operators.client_features import FEATURES, client_features, latest_labels
from logtally.operators.components import left_components, materialise, right_labels
from logtally.operators.parse import add_ontology_path, parse_records
from logtally.sources import tables
from logtally.sources.storage import checkpoint_root


def agent_clusters(records: DataFrame) -> DataFrame:
    """Connected clusters of client addresses linked by shared user agents.

    One row per address (other than ``''``): ``component`` (smallest address
    of the cluster by byte order), ``clients`` and ``agents`` (addresses and
    distinct agent strings in it) and ``flagged`` (some agent of the cluster
    contains ``bot`` or ``crawler``).  Agents ``''`` and ``-`` link nothing.
    """
    known = records.filter(F.col("remote_ip") != F.lit(""))
    pairs = materialise(known.select(F.col("remote_ip").alias("left"), F.col("user_agent").alias("right")).distinct())
    nodes = pairs.select("left").distinct()
    edges = materialise(pairs.filter(~F.col("right").isin("", "-")))
    labels = materialise(left_components(nodes, edges))
    agents = (right_labels(edges, labels)
              .groupBy("label")
              .agg(F.count(F.lit(1)).alias("agents"), F.max(contains_any("right", BOT_TOKENS)).alias("flagged")))
    clients = labels.groupBy("label").agg(F.count(F.lit(1)).alias("clients"))
    # Saved first, so that Spark can split the join on a cluster of very many addresses.
    clusters = materialise(clients.join(agents, on="label", how="left"))
    return (labels.join(clusters, on="label")
            .select(F.col("left").alias("remote_ip"), F.col("label").alias("component"), "clients",
                    F.coalesce("agents", F.lit(0)).cast("bigint").alias("agents"),
                    F.coalesce("flagged", F.lit(False)).alias("flagged")))


def bot_cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of client addresses that share user-agent strings, flagged
    when a cluster contains a declared bot or crawler agent."""
    return agent_clusters(parse_records(tables.log_lines(spark, data_dir)))


def client_feature_table(lines: DataFrame) -> DataFrame:
    """Per-client features of all parsed lines, checkpointed: the models read
    them more than once, and the raw logs should be parsed only once."""
    checkpoint_root(lines.sparkSession)
    return client_features(add_ontology_path(parse_records(lines))).checkpoint()


def score_clients(features: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train on the labelled clients, score every client.

    ``labels`` has ``remote_ip, automated``.  A standardised logistic
    regression over the behaviour features; ``score`` is the probability of
    machine-made traffic.  Training data is one row per reviewed client, so
    the fit is small whatever the log volume.
    """
    train = (features.join(labels, on="remote_ip")
             .withColumn("label", F.col("automated").cast("double")))
    workflow = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=200),
    ])
    model = workflow.fit(train)
    scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    return scored.select("remote_ip", "score", (F.col("score") >= F.lit(threshold)).alias("automated"))


def bot_client_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every client address seen in the logs for machine-made traffic,
    learning from the latest manual review of each reviewed client."""
    features = client_feature_table(tables.log_lines(spark, data_dir))
    return score_clients(features, latest_labels(tables.client_labels(spark, data_dir)))


# Features that describe what a client requests, for behaviour clusters.
BEHAVIOUR_FEATURES = (
    "log_requests", "api_share", "asset_share", "log_ontologies", "error_share",
    "automation_agent_share", "no_referer_share", "query_share",
)


def behaviour_clusters(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """``k`` k-means clusters of clients over standardised behaviour features.

    The fit runs distributed over one row per client.
    """
    workflow = Pipeline(stages=[
        VectorAssembler(inputCols=list(BEHAVIOUR_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    clustered = workflow.fit(features).transform(features)
    return clustered.select("remote_ip", F.col("cluster").cast("int"), "requests", *BEHAVIOUR_FEATURES)


def client_behavior_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster client addresses by request behaviour (API share, asset share,
    ontologies touched, volume, errors, agent type)."""
    return behaviour_clusters(client_feature_table(tables.log_lines(spark, data_dir)), k)
