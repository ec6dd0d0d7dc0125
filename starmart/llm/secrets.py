"""Credentials in texts, found by one combined automaton in a single pass over the bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, functions as F

from starmart.llm.automaton import compile_patterns


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``group`` of a match must have ``least`` characters or more; a shorter match is dropped
    but still uses up its text.  Where ``rest`` follows a match of ``pattern``, it belongs to
    the secret.
    """

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0
    rest: str = ""


# A key goes up to its END line, whatever its lines hold but five hyphens.  If that line is
# missing, as in a text cut short, the key is its armour headers and lines of base64.
_KEY_NAME = r"[A-Z ]*PRIVATE KEY( BLOCK)?-----"
_KEY_GAP = r"([\x20\t\r\n]|\\[nr])+"
_WHOLE_KEY = r"(-{0,4}[\x00-\x2c\x2e-\xff])*-----END " + _KEY_NAME
_CUT_KEY = (rf"({_KEY_GAP}[A-Za-z-]+:[\x20-\x7e]*)*({_KEY_GAP}[A-Za-z0-9+/=]{{16,}})+"
            rf"({_KEY_GAP}[A-Za-z0-9+/=]+)?")

# Runs of one class are matched whole, so their least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         any_case=True, group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN " + _KEY_NAME, rest=f"({_WHOLE_KEY}|{_CUT_KEY})?"),
)
SPANS = "array<struct<kind: string, start: long, end: long>>"


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of every rule."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.together = compile_patterns([(r.pattern, r.any_case) for r in rules], anchored=False)
        self.alone = [compile_patterns([(r.pattern + r.rest, r.any_case)], anchored=True) for r in rules]
        self.checks = [re.compile((r.pattern + r.rest).encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def _match(self, rule: int, data: bytes, start: int, limit: int) -> tuple[int, int] | None:
        """The first match beginning in [start, limit), as long as it goes."""
        one = self.alone[rule]
        moves, accepting, dead = one.moves, one.accepting, one.dead
        opening = [byte for byte in range(256) if moves[byte] != dead]
        skip = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in opening) + b"]")
        found = skip.search(data, start, limit)
        while found:
            state, end, at = 0, -1, found.start()
            for position in range(at, len(data)):
                state = moves[state + data[position]]
                if state >= accepting:
                    end = position + 1
                elif state == dead:
                    break
            if end >= 0:
                return at, end
            found = skip.search(data, at + 1, limit)
        return None

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of each secret, in order of start, then rule; in bytes."""
        moves, accepting, patterns = self.together.moves, self.together.accepting, self.together.patterns
        found, used, state = [], [0] * len(self.rules), 0
        for position, byte in enumerate(data):
            state = moves[state + byte]
            if state >= accepting:
                for rule in patterns[state]:
                    if position < used[rule]:
                        continue
                    match = self._match(rule, data, used[rule], position + 1)
                    used[rule] = match[1] if match else position + 1
                    if match and self._long_enough(rule, data[match[0]:match[1]]):
                        found.append((match[0], rule, match[1]))
        return sorted(found)

    def _long_enough(self, rule: int, text: bytes) -> bool:
        return not self.rules[rule].least or len(
            self.checks[rule].fullmatch(text)[self.rules[rule].group]) >= self.rules[rule].least


_scanner = lru_cache(Scanner)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of each whole text as an array of (kind, start, end).

    Positions count code points, ends are exclusive; spans are ordered by start, then by the
    order of the rules.  Null, empty and clean texts give an empty array.  Spans of one kind
    never overlap, those of different kinds may.
    """
    scanner = _scanner(rules)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            data = (value.as_py() or "").encode()
            row, byte_at, char_at = [], 0, 0
            for start, rule, end in scanner.scan(data):
                char_at += len(data[byte_at:start].decode())
                byte_at = start
                row.append({"kind": rules[rule].kind, "start": char_at, "end": char_at + len(data[start:end].decode())})
            out.append(row)
        return pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(done, span):
        before = F.when(span["start"] >= done["at"], F.concat(
            done["text"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
            F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), before.alias("text"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda done: F.concat(
        done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))).otherwise(text)
