"""SimHash fingerprints and their groups against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

from xxhash import xxh64_intdigest

from deskpulse.llm import simhash
from deskpulse.llm.simhash import fingerprint, grid_masks, similar_fingerprints

SCHEMA = "doc_id long, text string, print string"


def expected_print(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    """Smallest id reachable from each id, by comparing every pair of fingerprints."""
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: find(d) for d in prints}


def documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", "straße", "x y", "A"]
    rows = [(-5, None), (0, ""), (1, " \t\n"), (2, "One two"), (3, "one  TWO"), (4, "one two three four"), (5, "É"), (6, "é")]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 40, 400, 2000]))
        for _ in range(rng.choice([1, 2, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((100 + 7 * len(rows), rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark):
    rows = documents(1)
    prints = {d: expected_print(t) for d, t in rows}
    df = spark.createDataFrame([(d, t, "other") for d, t in rows], SCHEMA).repartition(5)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in similar_fingerprints(df).collect()}
    groups = expected_groups(prints)
    assert got == {d: (f"{p:016x}", groups[d]) for d, p in prints.items()}
    assert len(set(groups.values())) < len({p for p in prints.values()})


def test_any_four_groups_of_bits_are_left_out_together():
    masks = grid_masks()
    assert len(masks) == 30 and all(m.bit_count() == 32 for m in masks)
    for groups in combinations(range(16), 4):
        changed = sum(0xF << 4 * g for g in groups)
        assert any(not mask & changed for mask in masks)


def linked_groups(spark, prints):
    links = simhash._links(spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long"))
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in links.collect():
        a, b = a % (1 << 64), b % (1 << 64)
        assert a != b and (a ^ b).bit_count() <= 4
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {p: find(p) for p in prints}


def test_links_of_scattered_and_crowded_fingerprints(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for size in (2, 30, 400):  # the last group crowds its cells
        centre = rng.getrandbits(64)
        for _ in range(size):
            prints.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(0, 5))))
    for _ in range(100):  # chains of exactly four and five changed bits
        start = rng.getrandbits(64)
        prints |= {start, start ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 5])))}
    assert linked_groups(spark, prints) == expected_groups({p: p for p in prints})


def test_odd_rows(spark):
    df = spark.createDataFrame([(7, "a b", ""), (7, "a b", ""), (None, "a  B", ""), (None, "other words", ""), (9, None, ""), (8, "", "")], SCHEMA)
    got = sorted(((r["doc_id"], r["component_id"]) for r in similar_fingerprints(df).collect()), key=str)
    assert got == sorted([(7, 7), (7, 7), (None, 7), (None, None), (9, 8), (8, 8)], key=str)
    assert similar_fingerprints(df.limit(0)).count() == 0


def test_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(str(i * i) for i in range(5000)).encode()
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "PART", 7)
    assert fingerprint(text) == whole
