"""The n-gram similarity join against a brute-force comparison of all pairs."""

import random
import re

from deskpulse.llm import ngram_join
from deskpulse.llm.ngram_join import similar_groups

SCHEMA = "doc_id long, text string, n_shingles string"


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", "straße", " x"]
    passage = rng.choices(vocabulary, k=60)
    rows = [(-5, None), (0, ""), (1, " \t\n"), (2, "One two"), (3, "one  TWO"), (4, "one two three four five"), (5, "É"), (6, "é")]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                words += passage
            rows.append((100 + 7 * len(rows), rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark):
    for seed in (1, 2):
        rows = documents(seed)
        df = spark.createDataFrame([(d, t, "other") for d, t in rows], SCHEMA).repartition(5)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(df).collect()}
        assert got == brute_force(rows)


def test_groups_stay_the_same_when_few_ngrams_may_be_marked(spark, monkeypatch):
    rows = documents(3)
    monkeypatch.setattr(ngram_join, "MOST_REPEATED", 20)
    got = similar_groups(spark.createDataFrame([(d, t, "") for d, t in rows], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"a{i}" for i in range(50))
    df = spark.createDataFrame([(7, text, ""), (7, text, ""), (None, text, ""), (9, text + " end", ""), (None, "b", "")], SCHEMA)
    got = sorted(map(tuple, similar_groups(df).collect()), key=str)
    assert got == sorted([(7, 46, 7), (7, 46, 7), (None, 46, 7), (9, 47, 7), (None, 1, None)], key=str)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_text(spark):
    text = " ".join(str(i) for i in range(300_000))
    df = spark.createDataFrame([(2, text, ""), (1, text.replace(" 77 ", " x "), "")], SCHEMA)
    assert {tuple(r) for r in similar_groups(df).collect()} == {(2, 299_996, 1), (1, 299_996, 1)}


def test_one_id_with_different_texts(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(400)) for w in "ab")
    df = spark.createDataFrame([(5, a, ""), (5, b, ""), (7, a + " end", ""), (9, b + " end", "")], SCHEMA)
    assert sorted(map(tuple, similar_groups(df).collect())) == [(5, 396, 5), (5, 396, 5), (7, 397, 5), (9, 397, 5)]
