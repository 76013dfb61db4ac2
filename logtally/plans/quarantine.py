"""What unparsed lines have in common.

A quarantine of many lines usually has few causes: clients logged by name, a server with
another log format, cut lines.  The templates show them.  Quoted and bracketed fields are
masked, as are numbers; of the words that are left, those that are frequent at their place
in the line stay, and the others become ``*``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.components import materialise
from logtally.plans.records import route_lines
from logtally.sources import tables


def line_shape(value: str = "value") -> Column:
    """The line with the contents of its fields masked: ``"..."``, ``[...]`` and ``0`` for
    numbers, hexadecimal ones too."""
    fields = F.regexp_replace(F.regexp_replace(value, r'"[^"]*"', '"..."'), r"\[[^\]]*\]", "[...]")
    return F.regexp_replace(fields, r"[0-9a-fA-F]*[0-9][0-9a-fA-F]*", "0")


def line_templates(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Templates that at least ``share`` of the lines (column ``value``) fit.

    Returns ``template, lines, example`` (the smallest line that fits).  Lines whose
    template is rarer are one row with a null template, so that ``lines`` adds up to all
    lines.  A null line counts as an empty one.
    """
    value = F.coalesce("value", F.lit(""))
    shapes = materialise(lines.select(value.alias("value")).groupBy(F.split(line_shape(), " ").alias("words"))
                         .agg(F.count(F.lit(1)).alias("lines"), F.min("value").alias("example")))
    least = share * (shapes.agg(F.sum("lines")).first()[0] or 0)
    # A line of average length has words / share frequent ones at most, so one row can hold them.
    frequent = (shapes.select("lines", F.posexplode("words").alias("place", "word")).groupBy("place", "word")
                .agg(F.sum("lines").alias("lines")).filter(F.col("lines") >= least)
                .agg(F.collect_set(F.concat_ws(" ", "place", "word")).alias("frequent")))
    words = F.transform("words", lambda word, place: F.when(F.array_contains("frequent", F.concat_ws(" ", place, word)), word).otherwise("*"))
    figures = [F.sum("lines").alias("lines"), F.min("example").alias("example")]
    fitted = shapes.crossJoin(F.broadcast(frequent)).groupBy(F.array_join(words, " ").alias("template")).agg(*figures)
    return (fitted.groupBy(F.when(F.col("lines") >= least, F.col("template")).alias("template")).agg(*figures)
            .select("template", "lines", "example"))


def quarantine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The templates of all log lines that do not fit the line pattern."""
    return line_templates(route_lines(tables.log_lines(spark, data_dir)).filter(F.col("kind") == "quarantine"))
