"""Deterministic automata over bytes, compiled from regular expressions.

The syntax is literals, escapes, ``[a-z]`` classes, groups, ``|``, ``?``, ``*``,
``+``, ``{n}`` and ``{n,}``.  Several expressions compile into one automaton by
subset construction, which is then minimised.
"""

from __future__ import annotations

import re
from functools import cache

_TOKEN = re.compile(r"\[(?:\\.|[^\]])*\]|\\x[0-9a-fA-F]{2}|\\.|\{\d+,?\}|.", re.S)


class _Graph:
    """Nodes with byte-set edges and empty moves (Thompson's construction)."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, begin: int) -> int:
        """Append ``pattern`` at node ``begin``; returns its last node."""
        tree, rest = _alternatives(_TOKEN.findall(pattern))
        if rest:
            raise ValueError("unbalanced group in %r" % pattern)
        return self._put(tree, begin)

    def _put(self, tree: tuple, begin: int) -> int:
        kind, *parts = tree
        if kind == "bytes":
            end = self.node()
            self.edges[begin].append((parts[0], end))
            return end
        if kind == "sequence":
            for part in parts[0]:
                begin = self._put(part, begin)
            return begin
        if kind == "any":
            end = self.node()
            for part in parts[0]:
                first = self.node()
                self.empty[begin].append(first)
                self.empty[self._put(part, first)].append(end)
            return end
        part, least, most = parts
        for _ in range(least):
            begin = self._put(part, begin)
        first, end = self.node(), self.node()
        self.empty[begin] += [first, end]
        last = self._put(part, first)
        self.empty[last] += [end] if most == 1 else [first, end]
        return end

    def closure(self, nodes: set[int]) -> frozenset[int]:
        todo, seen = list(nodes), set(nodes)
        while todo:
            for n in self.empty[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


def _alternatives(tokens: list[str]) -> tuple[tuple, list[str]]:
    branches: list[list[tuple]] = [[]]
    while tokens and tokens[0] != ")":
        token, *tokens = tokens
        if token == "|":
            branches.append([])
        elif token in ("?", "*", "+") or token[0] == "{" and len(token) > 1:
            least = {"?": 0, "*": 0, "+": 1}.get(token)
            part = branches[-1].pop()
            if least is None and not token.endswith(",}"):
                branches[-1] += [part] * int(token[1:-1])
            else:
                branches[-1].append(("repeat", part, int(token[1:-2]) if least is None else least, 1 if token == "?" else None))
        elif token == "(":
            part, tokens = _alternatives(tokens)
            tokens = tokens[1:]
            branches[-1].append(part)
        else:
            branches[-1].append(("bytes", byte_class(token)))
    return (("any", [("sequence", b) for b in branches]) if len(branches) > 1 else ("sequence", branches[0])), tokens


def _alike(behaviour: list[tuple]) -> tuple[list[int], list[int]]:
    """Classes of bytes that behave alike, and one byte of each class."""
    numbers: dict[tuple, int] = {}
    classes = [numbers.setdefault(x, len(numbers)) for x in behaviour]
    return classes, [classes.index(k) for k in range(len(numbers))]


@cache
def byte_class(token: str) -> frozenset[int]:
    """The bytes that one literal, escape or ``[...]`` stands for."""
    return frozenset(b for b in range(128) if re.fullmatch(token if len(token) > 1 else re.escape(token), chr(b)))


class Automaton:
    """``table[state][byte]`` is the next state; -1 rejects whatever follows."""

    def __init__(self, table: list[list[int]], accepts: list[bool]) -> None:
        self.table, self.accepts = _minimised(table, accepts)

    @classmethod
    def of(cls, pattern: str, search: bool = False) -> Automaton:
        """Subset construction over one expression.

        With ``search`` a match may begin anywhere, and a text is accepted for
        good once the expression has matched.
        """
        graph = _Graph()
        start = graph.node()
        end = graph.add(pattern, start)
        letters_of = [letters for edges in graph.edges for letters, _ in edges]
        classes, samples = _alike([tuple(b in letters for letters in letters_of) for b in range(256)])
        origin = graph.closure({start})

        def after(nodes: frozenset[int], b: int) -> frozenset[int]:
            reached = graph.closure({target for n in nodes for letters, target in graph.edges[n] if b in letters})
            return reached | origin if search else reached

        return cls._explored(origin, after, lambda nodes: end in nodes, classes, samples, search)

    @classmethod
    def any_of(cls, patterns: list[str]) -> Automaton:
        """One automaton that searches for all expressions at once: its states are
        the sets of states in which the single ones are together."""
        parts = [cls.of(pattern, search=True) for pattern in patterns]
        classes, samples = _alike(list(zip(*(column for part in parts for column in part.table), strict=True)))
        return cls._explored(
            (0,) * len(parts), lambda states, b: tuple(part.table[s][b] for part, s in zip(parts, states, strict=True)),
            lambda states: any(part.accepts[s] for part, s in zip(parts, states, strict=True)), classes, samples, True)

    @classmethod
    def _explored(cls, origin, after, accepted, classes: list[int], samples: list[int], lasting: bool) -> Automaton:
        numbers, queue, table, accepts = {origin: 0}, [origin], [], []
        for state in queue:
            accepts.append(accepted(state))
            if lasting and accepts[-1]:
                table.append([len(table)] * len(samples))
                continue
            row = []
            for b in samples:
                following = after(state, b)
                if following and following not in numbers:
                    numbers[following] = len(numbers)
                    queue.append(following)
                row.append(numbers[following] if following else -1)
            table.append(row)
        small = cls(table, accepts)
        small.table = [[row[k] for k in classes] for row in small.table]
        return small

    def linked_rows(self) -> tuple[list, list]:
        """The start row and the rows that accept; every entry of a row is the next row itself."""
        rows = [[None] * 256 for _ in self.table]
        for row, numbers in zip(rows, self.table, strict=True):
            row[:] = [rows[k] if k >= 0 else None for k in numbers]
        return rows[0], [row for row, accepts in zip(rows, self.accepts, strict=True) if accepts]

    def longest(self, text: bytes, begin: int) -> int:
        """End of the longest match that begins at ``begin``, or -1."""
        state, found = 0, begin if self.accepts[0] else -1
        for at in range(begin, len(text)):
            state = self.table[state][text[at]]
            if state < 0:
                break
            if self.accepts[state]:
                found = at + 1
        return found


def _minimised(table: list[list[int]], accepts: list[bool]) -> tuple[list[list[int]], list[bool]]:
    """Merge states that no text can tell apart (Moore's refinement)."""
    group = [int(a) for a in accepts]
    while True:
        names: dict[tuple, int] = {}
        finer = [names.setdefault((group[s], *(group[t] if t >= 0 else -1 for t in table[s])), len(names)) for s in range(len(table))]
        if len(names) == len(set(group)):
            break
        group = finer
    first = {g: s for s, g in reversed(list(enumerate(finer)))}
    return [[finer[t] if t >= 0 else -1 for t in table[first[g]]] for g in range(len(first))], [accepts[first[g]] for g in range(len(first))]
