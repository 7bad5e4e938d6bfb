"""One deterministic automaton for many regular expressions over bytes.

The expressions become a nondeterministic automaton, subset construction makes
it deterministic, and states that no input can tell apart are merged.  The
result is one array of transitions, so a scan looks at each byte once whatever
the number of expressions.

Supported are literals, classes, groups, alternation and greedy repetition, all
of ASCII characters; letters match in either case after ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

Steps = list[tuple[frozenset[int] | None, int]]  # (bytes, or None for a free move; next state)


@dataclass(frozen=True)
class Automaton:
    """``table[state + byte]`` is the next state; states are multiples of 256, those from ``accepting`` on accept."""

    table: list[int]
    start: int
    accepting: int
    accepted: dict[int, tuple[int, ...]]  # numbers of the expressions that end in an accepting state

    def longest(self, data: bytes, at: int, until: int) -> int:
        """End of the longest match that starts at ``at``, or -1."""
        state, found, table = self.start, -1, self.table
        for i in range(at, until):
            state = table[state + data[i]]
            if state >= self.accepting:
                found = i + 1
            elif state == 0:
                break
        return found


def _bytes_of(item: tuple, any_case: bool) -> frozenset[int]:
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        found = {value}
    elif kind == "RANGE":
        found = set(range(value[0], value[1] + 1))
    elif kind == "IN":
        found = {b for part in value for b in _bytes_of(part, any_case)}
    else:
        raise ValueError(f"{kind} is not supported")
    if max(found) > 127:
        raise ValueError("only ASCII characters are supported")
    if any_case:
        found |= {b ^ 32 for b in found if chr(b).isalpha()}
    return frozenset(found)


def _add(items: Sequence[tuple], start: int, steps: list[Steps], any_case: bool, backwards: bool) -> int:
    """Add the states of a sequence of parsed items after ``start`` and return the state that ends it."""
    def new() -> int:
        steps.append([])
        return len(steps) - 1

    for kind, value in reversed(list(items)) if backwards else items:
        name = str(kind)
        if name == "SUBPATTERN":
            start = _add(value[3], start, steps, any_case, backwards)
        elif name == "BRANCH":
            end = new()
            for branch in value[1]:
                steps[_add(branch, start, steps, any_case, backwards)].append((None, end))
            start = end
        elif name == "MAX_REPEAT":
            least, most, inner = value
            for _ in range(least):
                start = _add(inner, start, steps, any_case, backwards)
            if most == syntax.MAXREPEAT:
                loop = new()
                steps[start].append((None, loop))
                steps[_add(inner, loop, steps, any_case, backwards)].append((None, loop))
                start = loop
            else:
                end = new()
                for _ in range(most - least):
                    steps[start].append((None, end))
                    start = _add(inner, start, steps, any_case, backwards)
                steps[start].append((None, end))
                start = end
        else:
            end = new()
            steps[start].append((_bytes_of((kind, value), any_case), end))
            start = end
    return start


def _minimal(table: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A class number for every state: states of one class accept alike after any input."""
    classes, n = kinds, 0
    while True:
        _, classes = np.unique(np.column_stack((classes, classes[table])), axis=0, return_inverse=True)
        classes = classes.ravel()
        if classes.max() + 1 == n:
            return classes
        n = classes.max() + 1


def compile_automaton(patterns: Sequence[str], anywhere: bool, backwards: bool = False) -> Automaton:
    """The automaton of all patterns; with ``anywhere`` a match may start at any byte, ``backwards`` reads from its end."""
    steps: list[Steps] = [[]]
    ends: dict[int, int] = {}
    for number, pattern in enumerate(patterns):
        steps.append([])
        steps[0].append((None, len(steps) - 1))
        parsed = syntax.parse(pattern)
        ends[_add(list(parsed), len(steps) - 1, steps, bool(parsed.state.flags & re.IGNORECASE), backwards)] = number

    def reach(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for taken, target in steps[todo.pop()]:
                if taken is None and target not in states:
                    states.add(target)
                    todo.append(target)
        return frozenset(states)

    used = sorted({taken for state in steps for taken, _ in state if taken}, key=sorted)
    signature = [tuple(b in taken for taken in used) for b in range(256)]
    samples = {s: b for b, s in enumerate(signature)}  # bytes that no expression tells apart share a column
    begin = reach({0})
    numbers, rows, order = {frozenset(): 0, begin: 1}, [], [frozenset(), begin]
    for states in order:
        row = {}
        for sign, byte in samples.items():
            after = {target for s in states for taken, target in steps[s] if taken and byte in taken}
            after = reach(after | {0}) if anywhere and states else reach(after)
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row[sign] = numbers[after]
        rows.append([row[s] for s in signature])
    accepts = [tuple(sorted({ends[s] for s in states if s in ends})) for states in order]
    sets = {a: i for i, a in enumerate(sorted(set(accepts)))}
    classes = _minimal(np.array(rows), np.array([sets[a] for a in accepts]))

    members = {c: i for i, c in reversed(list(enumerate(classes)))}
    ranked = sorted(members, key=lambda c: (bool(accepts[members[c]]), members[c]))  # the dead state stays first
    place = {c: i for i, c in enumerate(ranked)}
    table = [place[classes[t]] * 256 for c in ranked for t in rows[members[c]]]
    accepted = {place[c] * 256: accepts[members[c]] for c in ranked if accepts[members[c]]}
    return Automaton(table, place[classes[1]] * 256, min(accepted, default=len(table)), accepted)
