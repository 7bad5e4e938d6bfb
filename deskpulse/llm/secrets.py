"""Find secrets such as passwords, access keys and tokens in texts.

All rules run as one automaton over a text's UTF-8 bytes.  Where it accepts, the
match's start is found by the rule's reversed automaton and its end by the
rule's own, which takes as much as it can.  Matches of one rule don't overlap;
the leftmost one counts.  A match that is too short is dropped after it has
taken its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm.automaton import compile_automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the pattern's ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secrets, in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----"),
)


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = tuple(rules)
        self.every = compile_automaton([r.pattern for r in rules], anywhere=True)
        self.forwards = [compile_automaton([r.pattern], anywhere=False) for r in rules]
        self.backwards = [compile_automaton([r.pattern], anywhere=False, backwards=True) for r in rules]

    @cached_property
    def _patterns(self) -> list[re.Pattern[bytes]]:
        return [re.compile(r.pattern.encode()) for r in self.rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``kind, start, end`` in characters, by start and then by the order of the rules."""
        data = text.encode()
        found, done = [], [0] * len(self.rules)
        table, accepting, accepted, state = self.every.table, self.every.accepting, self.every.accepted, self.every.start
        for i, byte in enumerate(data):
            state = table[state + byte]
            if state >= accepting:
                for r in accepted[state]:
                    if i >= done[r]:
                        self._take(data, r, i + 1, done, found)
        found.sort()
        if data.isascii():
            return [(self.rules[r].kind, start, end) for start, r, end in found]
        out, at, characters = [], 0, 0
        for start, r, end in found:
            characters += len(data[at:start].decode())
            out.append((self.rules[r].kind, characters, characters + end - start))  # matches are ASCII
            at = start
        return out

    def _take(self, data: bytes, r: int, end: int, done: list[int], found: list[tuple[int, int, int]]) -> None:
        """Add rule ``r``'s match that can end at ``end``, if it starts after the rule's last one."""
        back = self.backwards[r]
        state, start = back.start, -1
        for i in range(end - 1, done[r] - 1, -1):
            state = back.table[state + data[i]]
            if state >= back.accepting:
                start = i
            elif state == 0:
                break
        if start < 0:
            return
        end = done[r] = self.forwards[r].longest(data, start, len(data))
        match = self._patterns[r].fullmatch(data, start, end)
        if match and len(match[self.rules[r].group]) >= self.rules[r].least:
            found.append((start, r, end))


def find_secrets(docs: DataFrame, text_column: str = "text", spans_column: str = "secrets", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with an array of ``kind, start, end`` per whole text in ``spans_column`` (replaced if it exists).

    Positions are in characters, the end exclusive.  NULL and empty texts have no
    spans; all rows and other columns stay as they are.
    """
    docs = docs.drop(spans_column)
    place, scanner = docs.columns.index(text_column), SecretScanner(rules)
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t)] if t else [] for t in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, spans_column])

    names = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*names, f"`{spans_column}` array<struct<kind: string, start: bigint, `end`: bigint>>"]))
