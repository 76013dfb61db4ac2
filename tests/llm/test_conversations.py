"""Conversation repair against trying out all edits; all turns are made up for the tests."""

import hashlib
import random
from itertools import product

from logtally.llm import conversations
from logtally.llm.conversations import cheapest_edits

SCHEMA = "conv_id long, turn int, role string, text string"


def all_repairs(turns):
    """(cost, audit, lines) of every way to edit turns of ``(role, text, fault)`` into a sound conversation."""
    ways = [(0, "", [])]
    for role, text, fault in turns:
        ways = [(cost + 2 * len(new), audit + "I" * len(new), [*lines, *new]) for cost, audit, lines in ways for n in range(3) for new in product(("user:", "assistant:"), repeat=n)]
        late = int(fault == "truncated")
        edited = [(cost + 3, audit + "D", lines) for cost, audit, lines in ways]
        if fault in (None, "truncated"):
            edited += [(cost + late, audit + "K", [*lines, "%s:%s" % (role, text)]) for cost, audit, lines in ways]
            edited += [(cost + 2 + late, audit + "R", [*lines, "%s:%s" % (new, text)]) for cost, audit, lines in ways for new in ("user", "assistant")]
        ways = [way for way in edited if possible(way[2])]
    ends = [(cost + 2 * len(new), audit + "I" * len(new), [*lines, *new]) for cost, audit, lines in ways for n in range(3) for new in product(("user:", "assistant:"), repeat=n)]
    return [way for way in ends if possible(way[2]) and (not way[2] or way[2][-1][0] == "a")]


def possible(lines):
    roles = "".join(line[0] for line in lines)
    turns = roles.removeprefix("s")
    return turns == ("ua" * len(turns))[: len(turns)]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = (text or "").strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def test_cheapest_of_all_repairs(spark):
    rng = random.Random(12)
    texts = ["Yes.", "No!", "Why", "So? \n", " \t", "", None, "Then, "]
    rows, expected = [], {}
    for conversation in range(150):
        turns = sorted(((rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts)) for _ in range(rng.randint(1, 3))), key=lambda t: (t[0] or "", t[1] or "")) if conversation % 5 == 0 \
            else [(rng.choice(["user", "assistant"]), rng.choice(texts[:4])) for _ in range(rng.randint(1, 4))]
        rows += [(conversation, 2 * k, *turn) for k, turn in enumerate(turns)]
        found = faults(turns)
        cost, audit, lines = min(all_repairs([(*t, f) for t, f in zip(turns, found, strict=True)]))
        pairs = [(a[0] or "-")[0] + (b[0] or "-")[0] for a, b in zip(turns, turns[1:], strict=False)]
        expected[conversation] = (len(turns) - 1, *(found.count(x) for x in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
                                  cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    got = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == expected


def test_long_runs_equal_single_turns():
    rng = random.Random(5)
    for _ in range(50):
        runs = [(rng.choice("suaoSUAOx"), rng.randint(1, 70)) for _ in range(6)]
        cost, script = cheapest_edits(runs)
        assert (cost, script) == cheapest_edits([(symbol, 1) for symbol, n in runs for _ in range(n)])
        assert cost == sum({"D": 3, "I": 2, "J": 2, "K": 0, "R": 2, "S": 2}[x] for x in script) + sum(x != "D" and s.isupper() for x, s in zip(script.replace("I", "").replace("J", ""), "".join(s * n for s, n in runs), strict=True))
    cost, script = cheapest_edits([("u", 1_000_000)])
    assert (cost, len(script)) == (1_000_000, 1_000_000)


def test_odd_turns(spark):
    rows = [(1, None, "user", "First."), (1, 0, "assistant", "Second."), (1, 0, "assistant", "Second."), (None, 1, "user", "Lost."), (2, None, None, None), (3, 5, "system", "x. " * 50_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA + ", fault string, place int")
    got = {r.conv_id: r for r in conversations.repair_report(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()} == {
        1: (0, 0, 1, 0, 1, 3, "KKD"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 3, "D")}
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:First.\nassistant:Second.").hexdigest()
    assert got[2].repaired_sha256 == got[3].repaired_sha256 == empty
    assert conversations.repair_report(docs.limit(0)).collect() == []


def test_repaired_turns_are_sound(spark):
    rows = [(1, k, role, "Text %d." % k) for k, role in enumerate(["assistant", "user", "user", "assistant", "user"])]
    marked = conversations.marked_turns(spark.createDataFrame(rows, SCHEMA))
    turns = conversations.repaired_turns(marked, conversations.repair_plans(marked)).orderBy("place", "step").collect()
    roles = [r.role for r in turns]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert all((r.text == "") == (r.edit in "IJ") for r in turns)
