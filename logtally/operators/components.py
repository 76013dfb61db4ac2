"""Connected components as iterated DataFrame joins.

Every node is labelled with the smallest node of its component.  A round pulls the
smallest label over a node's links and jumps each label to its own label's label,
which halves path lengths.  Labels only ever fall, so the rounds end by themselves.

Edges and labels stay distributed.  Both are written to the session's checkpoint
folder, so that the lineage stays short, a lost executor repeats one round at most,
and Spark can split a join on a node that has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.sources.storage import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (its first two columns, in either direction).

    Returns ``node, label``, one row per node that has a link; a null end links nothing.
    """
    a, b = edges.columns[:2]
    one_way = edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("other"))
    links = materialise(one_way.union(one_way.select("other", "node")).distinct())
    labels = materialise(links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("label")))
    while True:
        pulled = (links.join(labels.select(F.col("node").alias("other"), F.col("label").alias("pulled")), "other")
                  .groupBy("node").agg(F.min("pulled").alias("pulled")))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        moved = F.least("label", "pulled", "grand")
        updated = materialise(labels.join(pulled, "node").join(parents, "label").select("node", moved.alias("label"), (moved < F.col("label")).alias("changed")))
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            return labels


def left_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every left node of a two-sided graph with the smallest left node connected to it.

    ``nodes`` has one column ``left`` (distinct); ``edges`` has ``left`` and
    ``right``.  Left nodes that share a right one are linked to the smallest of
    them, which keeps every connection.  Returns ``left, label``.
    """
    smallest = materialise(edges.groupBy("right").agg(F.min("left").alias("smallest")))
    labels = connected_components(edges.join(smallest, "right").select("left", "smallest"))
    return (nodes.join(labels.withColumnRenamed("node", "left"), "left", "left")
            .select("left", F.coalesce("label", "left").alias("label")))


def right_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Component label of each right node (all its left neighbours share it)."""
    return edges.join(labels, on="left").groupBy("right").agg(F.min("label").alias("label"))
