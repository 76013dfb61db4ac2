"""Mixing sources to target weights by Pareto order sampling.

A source whose target exceeds its size gives every document whole copies first.  What
remains of the target is filled in the order of ``odds(u) / odds(p)``: u is a
pseudo-random number of the document and p its wished chance of inclusion.  Taking
documents in this order until the remaining words are reached gives a sample of fixed
size with unequal chances.

The order is never sorted as a whole.  Sums over slices of it show where the last
document lies, and the mix is then a matter of comparing each document with that one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.operators.components import materialise
from logtally.sources.storage import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the sampling order that are summed before the last document is looked for.
SLICES = 4_096
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: str = "text") -> Column:
    """Words between spaces and the bytes 09-0D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words that each source gives, from ``source, source_size``, one row per source.

    ``share`` of all words is divided by weight; the sources take the weights in turn, in
    order of their names, null last.  No source gives more than ``most`` times its size;
    what that leaves over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")).withColumn("most", F.col("source_size") * F.lit(float(most)))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    return level.withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every))).select("source", "source_size", "target")


def add_copies(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, chance: Column | None = None, seed: int = 1) -> DataFrame:
    """``docs`` with ``size, source_size, target`` and ``copies``, how often the mix takes a row.

    These four replace existing columns of the same name.

    ``docs`` has ``doc_id, text, source``; see ``source_targets`` for the targets.  Within a
    source all documents are equally likely, or the likelier the higher ``chance`` (a
    positive number) is.  A source's words differ from its target by half of one document
    at most; rows that repeat a doc_id are taken together, and
    so are equal texts without one.  Null texts have size 0.  The
    result depends on the rows and the seed only.
    """
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    u = (F.pmod(number, F.lit(1 << 40)) + 0.5) / float(1 << 40)
    odds = u / (1 - u) / (F.lit(1.0) if chance is None else chance)
    sized = docs.select("doc_id", "source", word_count().alias("size"), odds.alias("_odds"), F.struct(*_columns(docs)).alias("_row"))
    lean = materialise(sized.drop("_row"))
    plan = _plan(lean, source_targets(lean.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    path = new_work_dir(docs.sparkSession, "mix")  # a file tells Spark its size, so that it broadcasts only a small plan
    plan.write.parquet(path)
    plan = docs.sparkSession.read.parquet(path).withColumnRenamed("source", "_source")
    taken = F.coalesce(F.struct("_odds", "doc_id") <= F.col("last"), F.lit(False)).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in ADDED], "size", "source_size", "target", (F.col("whole") + taken).alias("copies")))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col("`%s`" % c) for c in docs.columns]


def _plan(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: certain whole copies, and the last document in order that gets one more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialise(targets.withColumn("whole", F.floor(ratio + 1e-12).cast("int")))
    part = ratio - F.col("whole")
    rest = targets.where(part > 1e-12).select(F.col("source").alias("_source"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    # Inclusion odds only scale the odds of a source, so that these give the same order, in even slices.
    ranked = docs.join(rest, F.col("source").eqNullSafe(F.col("_source"))).withColumn("slice", F.floor(F.col("_odds") / (1 + F.col("_odds")) * SLICES))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = materialise(slices.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("source", "slice").orderBy("_odds", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = (ranked.drop("_source").join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
               .withColumn("middle", F.col("earlier") + F.sum("size").over(within) - F.col("size") / 2))
    last = reached.where(F.col("middle") <= F.col("rest")).groupBy("source").agg(F.max(F.struct("_odds", "doc_id")).alias("last"))
    return targets.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, ``most`` times at most.

    All first copies come before all second ones, so that copies do not end up side by side.
    """
    whole = docs.select("doc_id", "source", "text", F.struct(*_columns(docs)).alias("_whole"))
    taken = add_copies(whole, weights, share, most)
    return reduce(DataFrame.union, (taken.where(F.col("copies") > k).select("_whole.*") for k in range(most)))
