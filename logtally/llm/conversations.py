"""Repairing the structure of conversations by the cheapest edits.

A sound conversation may begin with a system turn; then user and assistant take turns,
and the assistant has the last word.  Turns may be kept, deleted or given the other role,
and empty turns may be inserted.

Equal turns in a row form a run.  What one turn costs between any two states of the
conversation is a small min-plus matrix, and its binary powers, which are kept, carry
all paths over a run of any length in a few steps.  The choices are unrolled at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.operators.components import materialise

BLANKS = " \t\n\v\f\r"
DELETE, REROLE, INSERT, CUT_SHORT = 3, 2, 2, 1

#: States are what came last: nothing yet, system, user, assistant.  The role due next, by state.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Letters of a script: delete, insert a user or assistant turn, keep, give a turn the role user or assistant.
INSERTED, REROLED = {USER: "I", ASSISTANT: "J"}, {USER: "R", ASSISTANT: "S"}
#: Inserts that end a conversation in each state, as cost and script.
CLOSING = [(0, ""), (2 * INSERT, "IJ"), (INSERT, "J"), (0, "")]


@cache
def _one_turn(symbol: str) -> list[list[tuple | None]]:
    """From state to state: cost, place among the scripts of the same beginning, and script.

    ``symbol`` is the role's initial (``o`` for none that is known), as a capital if the text
    is cut short, or ``x`` for a turn that has to go.
    """
    table = []
    for begin in range(4):
        best: list[tuple | None] = [None] * 4
        state, cost, script = begin, 0, ""
        for _ in range(3):  # no, one or two inserts before the turn
            options = [(state, DELETE, "D")]
            if symbol != "x":
                late, due, role = CUT_SHORT * symbol.isupper(), DUE[state], ROLES.get(symbol.lower())
                options.append((due, REROLE + late, REROLED[due]))
                if role == due or (role, state) == (SYSTEM, START):
                    options.append((role, late, "K"))
            for end, price, edit in options:
                best[end] = min(filter(None, [best[end], (cost + price, script + edit)]))
            state, cost, script = DUE[state], cost + INSERT, script + INSERTED[DUE[state]]
        order = sorted(way[1] for way in best if way)
        table.append([way and (way[0], order.index(way[1]), way[1]) for way in best])
    return table


def _extended(paths: list[tuple | None], edits: list[list[tuple | None]]) -> list[tuple | None]:
    """The cheapest paths to each state, of equals the one first in order: cost, place and state passed.

    No script over as many turns begins another one, so that places decide like whole scripts.
    """
    best = [min(((path[0] + edit[end][0], path[1], edit[end][1], state) for state, (path, edit) in enumerate(zip(paths, edits, strict=True)) if path and edit[end]), default=None)
            for end in range(4)]
    order = sorted(way[1:3] for way in best if way)
    return [way and (way[0], order.index(way[1:3]), way[3]) for way in best]


@cache
def _turns(symbol: str, power: int) -> list[list[tuple | None]]:
    """Like ``_one_turn`` for ``2 ** power`` equal turns, with the state half-way for a script."""
    if not power:
        return _one_turn(symbol)
    half = _turns(symbol, power - 1)
    return [_extended(paths, half) for paths in half]


@lru_cache(maxsize=4_096)
def _script(symbol: str, power: int, begin: int, end: int) -> str:
    choice = _turns(symbol, power)[begin][end][2]
    return _script(symbol, power - 1, begin, choice) + _script(symbol, power - 1, choice, end) if power else choice


def cheapest_edits(runs: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and script for runs of ``(symbol, length)``; of equally cheap scripts the first in order."""
    paths: list[tuple | None] = [(0, 0, START), None, None, None]
    steps = []
    for symbol, length in runs:
        for power in range(length.bit_length()):
            if length >> power & 1:
                paths = _extended(paths, _turns(symbol, power))
                steps.append((symbol, power, [path and path[2] for path in paths]))
    cost, _, end = min((path[0] + CLOSING[state][0], path[1], state) for state, path in enumerate(paths) if path)
    scripts = [CLOSING[end][1]]
    for symbol, power, origins in reversed(steps):
        scripts.append(_script(symbol, power, origins[end], end))
        end = origins[end]
    return cost, "".join(reversed(scripts))


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation, their fault and whether their role is out of order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out, and so are
    turns without a ``conv_id``.  Turns go by ``turn``, null first, then by role and text.
    ``fault`` is the first that holds: ``blank`` (null or nothing but white space),
    ``duplicate`` (role and text came earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end), else null.  ``illegal``: role and role before are not a legal pair.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    end = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    initials = F.concat(F.lag(F.coalesce(F.left("role", F.lit(1)), F.lit(""))).over(conversation), F.coalesce(F.left("role", F.lit(1)), F.lit("")))
    return (turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("fault", F.when(F.coalesce(end, F.lit("")) == "", "blank").when(again, "duplicate").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
            .withColumn("place", F.row_number().over(conversation))
            .withColumn("illegal", F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False))))


def repair_plans(marked: DataFrame) -> DataFrame:
    """``conv_id, cost, script`` of the cheapest repair of every conversation of ``marked_turns``.

    A task reads its conversations turn by turn and keeps no texts, only runs.
    """
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*ROLES), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans():
            for conversation, turns in groupby(_rows(batches), itemgetter(0)):
                yield conversation, *cheapest_edits((kind, sum(1 for _ in same)) for kind, same in groupby(t[1] for t in turns))
        yield from _batches(plans(), schema)

    ordered = marked.select("conv_id", symbol.alias("symbol"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    schema = {"conv_id": ordered.schema["conv_id"].dataType.simpleString(), "cost": "bigint", "script": "string"}
    return ordered.mapInArrow(plan, ", ".join("%s %s" % x for x in schema.items()))


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id, place, step, role, text, edit``, in order of place and step.

    ``edit`` is a letter of the script.  An inserted turn has the place of the turn that it precedes.
    """
    edits = plans.select("conv_id", F.posexplode(F.regexp_extract_all("script", F.lit("([IJ]*[DKRS]|[IJ]+$)"))).alias("place", "edits"))
    joined = edits.withColumn("place", F.col("place") + 1).join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    return (joined.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit IN ('I', 'J', 'K', 'R', 'S')")
            .select("conv_id", "place", "step", role.alias("role"), F.when(F.col("edit").isin("I", "J"), "").otherwise(F.col("text")).alias("text"), "edit"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` are numbers missing between the first and the last turn.  ``audit`` has one
    letter per edit: Keep, Rerole, Delete, Insert; of equally cheap audits the first in
    order.  ``repaired_sha256`` is that of the repaired ``role:text``, joined by newlines.
    See ``marked_turns`` for the rest.
    """
    marked = materialise(marked_turns(turns))
    plans = materialise(repair_plans(marked))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = marked.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    audits = plans.select("conv_id", "cost", F.translate("script", "JS", "IR").alias("audit"))
    digests = _digests(repaired_turns(marked, plans).withColumn("line", F.concat_ws(":", "role", "text")))
    return (counts.join(audits, "conv_id").join(digests, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))


def _digests(lines: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's lines, read one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            for conversation, rows in groupby(_rows(batches), itemgetter(0)):
                whole = hashlib.sha256(next(rows)[1].encode())
                for _, line in rows:
                    whole.update(b"\n" + line.encode())
                yield conversation, whole.hexdigest()
        yield from _batches(digests(), schema)

    ordered = lines.select("conv_id", "line", "place", "step").repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    schema = {"conv_id": ordered.schema["conv_id"].dataType.simpleString(), "repaired_sha256": "string"}
    return ordered.mapInArrow(digest, ", ".join("%s %s" % x for x in schema.items()))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: Iterable[str]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some, strict=True)], list(names))
