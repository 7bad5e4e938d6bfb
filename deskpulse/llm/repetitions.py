"""Find stretches of words that repeat with a fixed period, and collapse them to one copy.

A *run* is a stretch of consecutive words with smallest period q, at least
``LEAST_WORDS`` and at least 2q words long, that can't be made longer without
breaking the period.

If words i.. and j.. agree for exactly m words and the words before i and j differ
(a *maximal pair*), the stretch from i to j + m has period j - i and can't be made
longer.  So the maximal pairs with j - i <= m are the runs; where several pairs give
the same stretch, the smallest distance is its period.

The pairs come from the tree of suffixes, walked from the deepest shared prefixes to
the shallowest.  A node keeps the places where its shared prefix starts, in order and
listed by the word before them.  When two nodes meet, each place of the smaller one looks
for places of the larger one that are near enough and follow another word.  Only texts
in which some six words repeat get such a tree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.shingles import mix, text_bytes

LEAST_WORDS = 12
#: Both copies in a maximal pair of a run agree for at least this many words.
LEAST_SHARED = LEAST_WORDS // 2
#: Texts are searched together in blocks of about this many words.
BLOCK_WORDS = 1 << 18

_FACTORS = mix(np.arange(1, LEAST_SHARED + 1, dtype=np.uint64)) | np.uint64(1)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Node:
    """Places that share a prefix: all in order, and by the number of the word before them."""

    __slots__ = ("places", "after")

    def __init__(self, place: int, before: int) -> None:
        self.places = [place]
        self.after = {before: [place]}

    def near(self, place: int, before: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` away that follow another word than ``before``."""
        low, high = bisect_left(self.places, place - reach), bisect_right(self.places, place + reach)
        if low == high:
            return
        if high - low <= len(self.after):
            mine = self.after.get(before, ())
            for other in self.places[low:high]:
                at = bisect_left(mine, other)
                if at == len(mine) or mine[at] != other:
                    yield other
        else:
            for word, places in self.after.items():
                if word != before:
                    yield from places[bisect_left(places, place - reach):bisect_right(places, place + reach)]

    def take(self, other: _Node) -> None:
        for place in other.places:
            insort(self.places, place)
        for word, places in other.after.items():
            mine = self.after.setdefault(word, [])
            for place in places:
                insort(mine, place)


def _merge(a: _Node, b: _Node, shared: int, before: list[int], found: dict[tuple[int, int], int]) -> _Node:
    """The node of both, after noting the runs among pairs with one place in each."""
    large, small = (a, b) if len(a.places) >= len(b.places) else (b, a)
    for place in small.places:
        for other in large.near(place, before[place], shared):
            period = abs(place - other)
            if period + shared >= LEAST_WORDS:
                stretch = min(place, other), period + shared
                found[stretch] = min(found.get(stretch, period), period)
    large.take(small)
    return large


def _shared_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next four words occur elsewhere too, in the order of their suffixes, and how many words each shares with the next.

    The order is refined by comparing twice as many words each time.
    """
    n = len(words)
    labels = np.zeros(n + 1, np.int64)
    labels[n] = -1
    active, keys, reach = np.arange(n), words.astype(np.int64), 1
    levels, shared = [], active[:0]
    while len(active):
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        old = labels[active]
        firsts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        sizes = np.diff(np.append(firsts, len(keys)))
        old_firsts = np.concatenate(([0], np.flatnonzero(old[1:] != old[:-1]) + 1))
        old_sizes = np.diff(np.append(old_firsts, len(keys)))
        labels = labels.copy()
        labels[active] = old + np.repeat(firsts, sizes) - np.repeat(old_firsts, old_sizes)
        levels.append((reach, labels))
        active = active[np.repeat(sizes > 1, sizes)]
        if reach == 4:
            shared = active
        keys = labels[active] * (n + 1) + labels[np.minimum(active + reach, n)] + 1
        reach *= 2
    places = shared[np.argsort(labels[shared])]
    a, b = places[:-1].copy(), places[1:].copy()
    common = np.zeros(len(a), np.int64)
    for reach, labels in reversed(levels):
        same = labels[a] == labels[b]
        for part in (a, b, common):
            part[same] += reach
    return places, common


def _runs(words: np.ndarray, before: list[int]) -> list[tuple[int, int, int]]:
    """``start, period, length`` of all runs, in order."""
    found: dict[tuple[int, int], int] = {}
    places, common = _shared_suffixes(words)
    waiting: list[tuple[_Node, int]] = []
    for place, shared in zip(places.tolist(), [*common.tolist(), 0]):
        if shared < LEAST_SHARED and not waiting:
            continue
        node = _Node(place, before[place])
        while waiting and waiting[-1][1] >= shared:
            other, depth = waiting.pop()
            node = _merge(other, node, depth, before, found)
        if shared >= LEAST_SHARED:
            waiting.append((node, shared))
    return sorted((start, period, length) for (start, length), period in found.items())


def _may_repeat(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which ``LEAST_SHARED`` words may repeat; texts have no words in common."""
    n = max(0, len(words) - LEAST_SHARED + 1)
    sums = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        sums += mix(words[k:k + n].astype(np.uint64)) * factor
    order = np.argsort(sums)
    again = order[1:][sums[order[1:]] == sums[order[:-1]]]
    return np.unique(np.searchsorted(ends, again, "right"))


def find_runs(texts: list[list[bytes]]) -> dict[int, list[tuple[int, int, int]]]:
    """The runs (``start, period, length``, in order) of each text of words that has any, by the text's number."""
    numbers, parts = count(), []
    for words in texts:
        seen: dict[bytes, int] = {}
        parts.append(np.fromiter(map(seen.setdefault, words, numbers), np.int64, len(words)))
    ends = np.cumsum([len(p) for p in parts])
    found = {}
    for i in _may_repeat(np.concatenate(parts) if parts else np.zeros(0, np.int64), ends):
        runs = _runs(parts[i], [-1, *parts[i].tolist()])
        if runs:
            found[int(i)] = runs
    return found


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    keep = bytearray(b"\1") * len(words)
    for start, period, length in runs:
        keep[start + period:start + length] = bytes(length - period)
    return b" ".join([word for word, kept in zip(words, keep) if kept])


def _blocks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    data, offsets = text_bytes(column)
    block, size = [], 0
    for a, b in zip(offsets, offsets[1:]):
        block.append(data[a:b].tobytes().split())
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def collapse_repetitions(docs: DataFrame, text_column: str = "text", runs_column: str = "runs") -> DataFrame:
    """``docs`` with repeated words cut out of the text and the runs in ``runs_column`` (replaced if it exists).

    Words are runs of bytes other than ASCII white space, numbered from 0.  Of
    every run only the words of its first period stay; a word goes if any run drops
    it.  The text becomes its remaining words, joined by one space (NULL: empty).
    ``runs_column`` lists ``start, length, period``, by start and period.  Rows and
    other columns stay as they are; an empty table gives an empty result.
    """
    docs = docs.drop(runs_column).withColumn(text_column, F.col(text_column).cast("string"))
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in _blocks(batch.column(place)):
                found = find_runs(block)
                rows = batch.slice(at, len(block))
                at += len(block)
                columns = rows.columns
                columns[place] = pa.array([_collapse(words, found[i]) if i in found else b" ".join(words)
                                           for i, words in enumerate(block)], pa.binary()).cast(pa.string())
                runs = pa.array([[{"start": s, "length": n, "period": p} for s, p, n in found.get(i, ())] for i in range(len(block))], _RUNS)
                yield pa.RecordBatch.from_arrays([*columns, runs], [*rows.schema.names, runs_column])

    names = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*names, f"`{runs_column}` array<struct<start:bigint,length:bigint,period:bigint>>"]))


def repetition_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is how often the longest run repeats its period, in
    thousandths.  Ties go to the smallest start, then period.
    """
    found = collapse_repetitions(docs.select(F.col(id_column), F.col(text_column).alias("text")))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest).withColumns({"length": F.col("longest.length"), "period": -F.col("longest.period")})
            .select(id_column, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "length", "period",
                    F.expr("1000 * length div period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
