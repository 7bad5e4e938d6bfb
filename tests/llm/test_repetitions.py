"""Runs of repeated words against a search of every period at every place."""

import hashlib
import random

from deskpulse.llm.repetitions import collapse_repetitions, find_runs, repetition_report


def expected_runs(words):
    """``start, period, length`` of all runs: for each period the longest stretches that keep it, smallest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def random_words(rng):
    alphabet = [b"a", b"b", b"c", b"dd", "é".encode()][:rng.choice([1, 2, 3, 5])]
    words = []
    while len(words) < rng.choice([0, 5, 30, 120, 300]):
        part = rng.choices(alphabet, k=rng.randrange(1, 9))
        words += part * rng.choice([1, 1, 2, 5, 20])
    return words[:300]


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(600)]
    found = find_runs(texts)
    for i, words in enumerate(texts):
        assert found.get(i, []) == expected_runs(words), words
    assert len(found) > 200


def test_nothing_is_found_across_texts():
    half = [b"%d" % i for i in range(8)]
    assert find_runs([half, half, [], half + half[:3]]) == {}
    assert find_runs([[], half + half]) == {1: [(0, 8, 16)]}
    assert find_runs([]) == {}


def test_collapsed_texts_and_report(spark):
    rows = [(1, "x " + "A b\n" * 6 + "end", "k"), (1, "x " + "A b\n" * 6 + "end", "k"), (None, None, None), (3, " \t", "k"),
            (4, "a " * 100_000, "k"), (5, "a b c " * 20_000 + "z", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_repetitions(df, runs_column="found").collect()
    texts = sorted((r["doc_id"] or 0, r["text"], r["runs"]) for r in got if r["doc_id"])
    assert texts == [(1, "x A b end", "k")] * 2 + [(3, "", "k"), (4, "a", "k"), (5, "a b c z", "k")]
    report = {r["doc_id"]: tuple(r)[1:] for r in repetition_report(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert report[1] == (1, 1, 12, 2, 6000, digest("1,12,2\n"), digest("x A b end"))
    assert report[5][:5] == (1, 0, 60_000, 3, 20_000_000)
    assert report[None] == report[3] == (0, None, None, None, None, digest(""), digest(""))
    assert repetition_report(df.limit(0)).count() == 0
