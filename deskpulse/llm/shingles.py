"""Sets of hashed word n-grams, computed for a whole Arrow column at a time.

Words are runs of bytes other than ASCII white space; the letters A-Z count as
a-z.  A text's set holds the hashes of its distinct runs of ``SHINGLE_WORDS``
words; a shorter text is one n-gram of all its words, and a text without words
(or a NULL) has the empty set.

A word's hash is a polynomial over its bytes modulo 2**64.  With running sums
over a block of texts, the hashes of all words come from a few NumPy
operations, because the multiplier is odd and so has an inverse that moves
each word's sum back to position zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in blocks of about this many bytes, which bounds the memory of the running sums.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_WORD_FACTORS = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (NULL: empty)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray, powers: np.ndarray,
                 inverses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; ``offsets`` start at 0."""
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.empty(len(data) + 1, bool)  # a text or a gap ends just before this byte
    before[0], before[1:] = True, gap
    before[offsets] = True
    starts = np.flatnonzero(~gap & before[:-1])
    after = np.empty(len(data), bool)
    after[:-1], after[-1:] = gap[1:], True
    cuts = offsets[(offsets > 0) & (offsets <= len(data))] - 1
    after[cuts] = True
    ends = np.flatnonzero(~gap & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of the column, the ascending array of its distinct shingle hashes."""
    data, all_offsets = text_bytes(column)
    powers = inverses = np.zeros(0, np.uint64)
    for first, last in _blocks(all_offsets):
        offsets = all_offsets[first:last + 1] - all_offsets[first]
        block = data[all_offsets[first]:all_offsets[last]]
        if len(block) > len(powers):
            powers, inverses = _powers(_BASE, len(block)), _powers(_BASE_INVERSE, len(block))
        words, text = _word_hashes(block, offsets, powers, inverses)
        counts = np.bincount(text, minlength=last - first)
        starts = np.concatenate(([0], np.cumsum(counts)))
        runs = max(0, len(words) - SHINGLE_WORDS + 1)
        rolled = np.zeros(runs, np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += words[k:k + runs] * _WORD_FACTORS[k]
        rolled = mix(rolled)
        for i in range(last - first):
            n, at = int(counts[i]), int(starts[i])
            if n >= SHINGLE_WORDS:
                yield np.unique(rolled[at:at + n - SHINGLE_WORDS + 1])
            elif n:
                whole = (words[at:at + n] * _WORD_FACTORS[:n]).sum(dtype=np.uint64) + np.uint64(n)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
