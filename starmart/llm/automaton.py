"""Regular expressions compiled together into one minimal deterministic byte automaton.

Patterns use literals, character classes, groups, alternation and repetition.  They match
bytes; non-ASCII characters match only a class that holds all of them (``\\x80-\\xff``), and case
folding covers A-Z only.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser

import numpy as np

BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """``moves[state + byte]`` is the next state; states are multiples of 256, 0 is the start.

    States from ``accepting`` on end a match of the patterns listed in ``patterns[state]``.
    In an anchored automaton ``dead`` is the state that no match leaves; otherwise it is -1.
    """

    moves: list[int]
    accepting: int
    patterns: dict[int, tuple[int, ...]]
    dead: int


class _Graph:
    """Non-deterministic steps: each node has byte-set edges and free edges."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def closure(self, nodes) -> frozenset[int]:
        seen = set(nodes)
        todo = list(seen)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)

    def add(self, parts, end: int, any_case: bool) -> int:
        """Add a parsed pattern that leads to ``end``; returns its first node."""
        for kind, value in reversed(list(parts)):
            end = self._item(str(kind), value, end, any_case)
        return end

    def _item(self, kind, value, end, any_case):
        start = self.node()
        if kind in ("LITERAL", "IN"):
            allowed = _allowed([(kind, value)] if kind == "LITERAL" else value)
            if any_case:
                allowed |= {ord(chr(b).swapcase()) for b in allowed if b < 128 and chr(b).isalpha()}
            self.edges[start].append((frozenset(allowed), end))
        elif kind == "SUBPATTERN":
            self.free[start].append(self.add(value[3], end, any_case))
        elif kind == "BRANCH":
            self.free[start] += [self.add(option, end, any_case) for option in value[1]]
        elif kind == "MAX_REPEAT":
            least, most, parts = value
            if most == _parser.MAXREPEAT:
                again = self.node()
                self.free[again] += [end, self.add(parts, again, any_case)]
                end = again
            else:
                last = end
                for _ in range(most - least):
                    optional = self.node()
                    self.free[optional] += [last, self.add(parts, end, any_case)]
                    end = optional
            for _ in range(least):
                end = self.add(parts, end, any_case)
            self.free[start].append(end)
        else:
            raise ValueError(f"unsupported pattern element: {kind}")
        return start


def _allowed(items) -> set[int]:
    found: set[int] = set()
    for kind, value in items:
        if str(kind) == "LITERAL":
            found.add(value)
        elif str(kind) == "RANGE":
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"unsupported class element: {kind}")
    if max(found) > 127 and not found.issuperset(range(128, BYTES)):
        raise ValueError("patterns are limited to ASCII, or to all other characters at once")
    return found


def compile_patterns(patterns: list[tuple[str, bool]], anchored: bool) -> Automaton:
    """Compile (pattern, any_case) pairs by subset construction and merge equal states.

    An anchored automaton matches from where it is started; otherwise a match may begin at
    any byte.
    """
    graph = _Graph()
    ends = [graph.node() for _ in patterns]
    starts = [graph.add(_parser.parse(pattern), end, any_case) for (pattern, any_case), end in zip(patterns, ends)]
    classes: dict[tuple, int] = {}
    edge_sets = sorted({allowed for edges in graph.edges for allowed, _ in edges}, key=sorted)
    byte_class = [classes.setdefault(tuple(b in s for s in edge_sets), len(classes)) for b in range(BYTES)]
    samples = [byte_class.index(c) for c in range(len(classes))]
    begin = graph.closure(starts)
    always = frozenset() if anchored else begin
    steps = [[graph.closure(end for allowed, end in edges if byte in allowed) for byte in samples]
             for edges in graph.edges]
    live = [node for node, edges in enumerate(graph.edges) if edges]
    states, table, todo = {begin: 0}, [], [begin]
    for state in todo:
        rows = [steps[node] for node in state.intersection(live)]
        row = []
        for column in range(len(samples)):
            after = always.union(*[moves[column] for moves in rows])
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        table.append(row)
    accepts = [tuple(i for i, end in enumerate(ends) if end in state) for state in todo]
    return _minimal(np.array(table), accepts, np.array(byte_class), anchored)


def _minimal(table: np.ndarray, accepts: list[tuple[int, ...]], byte_class: np.ndarray, anchored: bool) -> Automaton:
    """Merge states that no continuation tells apart, and number accepting states last."""
    kinds = sorted(set(accepts), key=lambda a: (len(a) > 0, a))
    block = np.array([kinds.index(a) for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    groups = [int(np.flatnonzero(block == b)[0]) for b in range(block.max() + 1)]
    order = sorted(groups, key=lambda s: (len(accepts[s]) > 0, block[s] != block[0], s))
    number = np.empty(len(order), np.int64)
    number[block[order]] = np.arange(len(order))
    moves = number[block[table[order]]][:, byte_class] * BYTES
    quiet = sum(not accepts[s] for s in order)
    dead = [i * BYTES for i in range(quiet) if (moves[i] == i * BYTES).all()] if anchored else []
    return Automaton(moves.ravel().tolist(), quiet * BYTES,
                     {i * BYTES: accepts[s] for i, s in enumerate(order) if accepts[s]}, dead[0] if dead else -1)
