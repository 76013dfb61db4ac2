"""Secrets in documents: passwords, access keys, long hex strings, private keys.

All rules compile into one minimal automaton, and one pass over a text's bytes
tells whether it holds any secret at all.  Only in the few texts that do, each
rule's own automaton then finds the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.automaton import Automaton, byte_class


_MARK = re.compile(rb"-----(?:BEGIN |END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----+)")
#: Key lines without an END line: known fields, then base64 up to its first short piece, and a checksum.
_KEY_LINES = re.compile(rb"""(?x)
    (?: (?:[\s>"',|]|\\[nrt])*+ (?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+ )*+
    (?: (?:[\s>"',|]|\\[nrt])*+ [A-Za-z0-9+/=]{20,}+ )*+
    (?: (?<=[A-Za-z0-9+/=]{20}) (?:[\s>"',|]|\\[nrt])*+ [A-Za-z0-9+/=]++
      | (?:[\s>"',|]|\\[nrt])*+ [A-Za-z0-9+/=]++ (?=\s*+\Z|[\ \t"',]*+(?:[\r\n]|\\[nr])) )?+
    (?: (?:[\s>"',|]|\\[nrt])*+ =[A-Za-z0-9+/]{4} (?![A-Za-z0-9+/=]) )?+""")


def key_end(text: bytes, begin: int) -> int:
    """Where the private key ends whose BEGIN line ends at ``begin``: after its END line, or else after its last line."""
    mark = _MARK.search(text, begin)
    return (mark if mark and mark[0].startswith(b"-----END") else _KEY_LINES.match(text, begin)).end()


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` and then the longest run of ``run``, at least ``least`` long.

    Matches are the leftmost ones that do not overlap; a match whose run is too
    short still takes its place and is then dropped.  ``extend`` tells from a text and a
    match's end where the secret really ends.
    """

    kind: str
    head: str
    run: str
    least: int
    extend: Callable[[bytes, int], int] | None = None


#: Kinds in the order in which spans with one start are listed.
RULES = (
    Rule("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY( BLOCK)?----", "-", 1, key_end),
)

Spans = list[tuple[str, int, int]]


class Scanner:
    """Finds the spans of all rules in one text of UTF-8 bytes."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.any = Automaton.any_of(["%s%s{%d,}" % (r.head, r.run, r.least) for r in rules])
        self.rules = []
        for rule in rules:
            head = Automaton.of(rule.head)
            run = byte_class(rule.run)
            begins = run if not rule.head else {b for b in range(256) if head.table[0][b] >= 0}
            self.rules.append((rule, head, *(bytes(b in allowed for b in range(256)) for allowed in (begins, run))))
        self.rows: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": None}

    def holds_any(self, text: bytes) -> bool:
        self.rows = self.rows or self.any.linked_rows()
        start, accepting = self.rows
        last = reduce(getitem, text, start)
        return any(last is row for row in accepting)

    def spans(self, text: bytes) -> Spans:
        """Kind, start and end (exclusive) in bytes, by start and then in order of the rules."""
        if not self.holds_any(text):
            return []
        found = []
        for order, (rule, head, begins, run) in enumerate(self.rules):
            may_begin, in_run = text.translate(begins), text.translate(run)
            at = may_begin.find(1)
            while at >= 0:
                middle = head.longest(text, at)
                end = in_run.find(0, middle) if middle >= 0 else -1
                end = len(text) if middle >= 0 and end < 0 else end
                if middle < 0 or end == middle:
                    end = at + 1
                elif end - middle >= rule.least:
                    end = rule.extend(text, end) if rule.extend else end
                    found.append((at, order, end))
                at = may_begin.find(1, end)
        return [(self.rules[order][0].kind, at, end) for at, order, end in sorted(found)]


def _in_characters(text: bytes, spans: Spans) -> list[dict]:
    """The spans by code points instead of bytes."""
    places, at, count = {}, 0, 0
    for place in sorted({p for _, *ends in spans for p in ends}):
        count += len(text[at:place].decode("utf-8", "replace"))
        places[place] = count
        at = place
    return [{"kind": kind, "start": places[a], "end": places[b]} for kind, a, b in spans]


def _masked(text: bytes, spans: Spans, mask: bytes) -> str | None:
    """``text`` with ``mask`` for every stretch covered by spans; None if there is none."""
    out, at = [], 0
    for _, begin, end in spans:
        if begin >= at:
            out += [text[at:begin], mask]
        at = max(at, end)
    return b"".join([*out, text[at:]]).decode("utf-8", "replace") if spans else None


def _scan(docs: DataFrame, use: Callable[[bytes, Spans], object], kind: str, rules: tuple[Rule, ...]) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    @F.pandas_udf(kind)
    def scan(texts: pd.Series) -> pd.Series:
        scanner = shared.value
        return pd.Series([use(text, scanner.spans(text)) for text in (t or b"" for t in texts)], dtype=object)

    return scan(F.col("text").cast("binary"))


def add_secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (exclusive) of every secret in ``text``.

    Positions count code points.  A null text counts as empty and has no spans.
    """
    return docs.withColumn("spans", _scan(docs, _in_characters, "array<struct<kind: string, start: long, end: long>>", rules))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are."""
    hidden = mask.encode()
    return docs.withColumn("text", F.coalesce(_scan(docs, lambda text, spans: _masked(text, spans, hidden), "string", rules), F.col("text")))
