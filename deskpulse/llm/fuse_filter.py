"""Binary fuse filters: static sets of 64-bit hashes in about 18 bits a key.

A key has one slot in each of three neighbouring segments; the XOR of the three
slots equals the key's 16-bit fingerprint.  Membership has no false negatives
and about one false positive in 65,536.  The slots are filled by peeling: keys
that are alone in some slot are set aside round by round and written back in
reverse, each round as NumPy operations on all its keys.
"""

from __future__ import annotations

import math

import numpy as np

from deskpulse.llm.shingles import mix

_LEAST_SEGMENT, _LARGEST_SEGMENT = 4, 1 << 18
_ATTEMPTS = 100


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash, one per row."""
    start = ((hashes >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (start + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & inside)
    third = (start + np.uint64(2 * segment)) ^ (hashes & inside)
    return np.stack((start, second, third)).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint16)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """``seed, segment length, number of start segments, slots`` of a filter that holds ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(max(1 << int(math.log(n) / math.log(3.33) + 2.25), _LEAST_SEGMENT), _LARGEST_SEGMENT)
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, _ATTEMPTS):
        hashes = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        used = np.bincount(slots.ravel(), minlength=size)
        members = np.zeros(size, np.int64)  # XOR of the numbers of the keys in each slot
        for row in slots:
            np.bitwise_xor.at(members, row, np.arange(len(keys)))
        order, left = [], len(keys)
        while left:
            alone = np.flatnonzero(used == 1)
            peeled, at = np.unique(members[alone], return_index=True)
            if not len(peeled):
                break
            order.append((peeled, alone[at]))
            left -= len(peeled)
            for row in slots[:, peeled]:
                np.subtract.at(used, row, 1)
                np.bitwise_xor.at(members, row, peeled)
        if left:
            continue
        table, prints = np.zeros(size, np.uint16), _fingerprints(hashes)
        for peeled, own in reversed(order):
            a, b, c = table[slots[:, peeled]]
            table[own] = prints[peeled] ^ a ^ b ^ c  # the own slot is still 0
        return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed lets the filter be built; are the keys hashes?")


def may_contain(built: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold; every key it was built from is among them."""
    seed, segment, segments, table = built
    hashes = mix(keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    a, b, c = np.frombuffer(table, np.uint16)[_slots(hashes, segment, segments)]
    return (a ^ b ^ c) == _fingerprints(hashes)
