"""Fingerprints: estimates against exact sets, merging, and odd texts."""

import random
import re

from pyspark.sql import functions as F

from deskpulse.llm import fingerprints as fp

SCHEMA = "doc_id long, a string, b string, hash string"


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def both(spark, rows):
    df = spark.createDataFrame([(i, a, b, "") for i, (a, b) in enumerate(rows)], SCHEMA)
    return fp.with_fingerprint(fp.with_fingerprint(df, F.col("a"), "fa"), F.col("b"), "fb")


def test_estimates(spark):
    rng, rows = random.Random(1), []
    for keep in range(0, 1001, 50):
        words = [f"w{rng.randrange(10**6)}" for _ in range(1000)]
        rows.append((" ".join(words), "\t".join(words[:keep] + [f"v{rng.randrange(10**6)}" for _ in range(600)]).upper()))
    df = both(spark, rows).select("doc_id", fp.resemblance(F.col("fa"), F.col("fb")), fp.containment(F.col("fb"), F.col("fa")),
                                  fp.distinct_shingles(F.col("fa")))
    for i, likeness, contained, count in df.collect():
        a, b = map(shingles, rows[i])
        assert abs(likeness - len(a & b) / len(a | b)) < 0.16
        assert abs(contained - len(a & b) / len(b)) < 0.25
        assert abs(count / len(a) - 1) < 0.3


def test_short_texts_are_exact(spark):
    rows = [(None, ""), ("a", "A "), ("a b", "b a"), (" \n", "x"), ("a b c d e f", "a b c d e g"), ("x y " * 300_000, "y x " * 9)]
    got = both(spark, rows).select("doc_id", fp.resemblance(F.col("fa"), F.col("fb")).alias("r"), F.size("fa").alias("n")).orderBy("doc_id").collect()
    assert [r["r"] for r in got] == [1.0, 1.0, 0.0, 0.0, 1 / 3, 1.0]
    assert [r["n"] for r in got] == [0, 1, 1, 0, 2, 2]


def test_parts_merge_to_the_whole(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("key"), F.concat(F.lit("one two three four "), "id").alias("text"))
    parts = fp.with_fingerprint(df, F.col("text"), "fingerprint").union(spark.sql("SELECT 9L, 'x', CAST(array() AS array<bigint>)"))
    merged = {r["key"]: r["fingerprint"] for r in fp.merge_parts(parts, ["key"]).collect()}
    for key in range(3):
        every = sorted(r[0] for r in parts.where(F.col("key") == key).select(F.explode("fingerprint")).collect())
        assert merged[key] == every[:fp.SKETCH_SIZE]
    assert merged[9] == []
    assert fp.merge_parts(parts.limit(0), ["key"]).count() == 0
