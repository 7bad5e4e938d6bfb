"""Exact duplicates: filters, snapshots and whole results against a plain grouping."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import exact_dedup
from deskpulse.llm.exact_dedup import find_duplicates, group_batch, known_texts, take_snapshot
from deskpulse.llm.fuse_filter import build_filter, may_contain


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filter_has_no_false_negatives(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(-2**63, 2**63 - 1, n), rng.integers(-2**63, 2**63 - 1, 100_000)
    built = build_filter(np.concatenate((keys, keys[:5])))
    assert may_contain(built, keys).all()
    assert may_contain(built, others).sum() < 20


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted(((d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for d in ids))


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_every_row_finds_its_group(spark, monkeypatch, batches):
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 20)
    rng = random.Random(3)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "a b ", "x" * 300_000] + [f"text\n{i}" for i in range(90)]
    rows = [(i, rng.choice(texts) if i % 3 else "copied  everywhere") for i in range(-20, 400)]
    df = spark.createDataFrame([(d, t, "z") for d, t in rows], "doc_id long, text string, digest string").repartition(4)
    assert sorted(map(tuple, find_duplicates(df, batches=batches).collect())) == expected(rows)


def test_null_and_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], schema)
    got = sorted((tuple(r)[:4] for r in find_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (None, None, 1, True)], key=str)
    assert find_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_equal_hashes_do_not_make_equal_texts(spark):
    stored = group_batch(spark.createDataFrame([(1, "old"), (2, "same")], "id long, text string"))
    clash = spark.createDataFrame([(3, "new"), (4, "same")], "id long, text string")
    incoming = group_batch(clash).withColumn("hash", F.when(F.col("text") == "new", F.xxhash64(F.lit("old"))).otherwise(F.col("hash")))
    assert [r["known_id"] for r in known_texts(incoming, take_snapshot(stored)).collect()] == [2]


def test_copies_of_later_batches_come_from_the_matches(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (8, "a"), (9, "a")], "doc_id long, text string")
    assert {tuple(r)[:3] for r in find_duplicates(df).collect()} == {(i, 1, 4) for i in (1, 2, 8, 9)}
    monkeypatch.setattr(exact_dedup, "known_texts", lambda groups, snapshot: known_texts(groups, snapshot).limit(0))
    assert {tuple(r)[:3] for r in find_duplicates(df).collect()} == {(1, 1, 2), (2, 1, 2), (8, 8, 2), (9, 8, 2)}


def test_a_small_snapshot_screens_a_large_batch_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 50)
    stored = take_snapshot(group_batch(spark.createDataFrame([(1, "7"), (2, "other")], "id long, text string")))
    incoming = group_batch(spark.range(10, 2010).select("id", (F.col("id") - 10).cast("string").alias("text")))
    dealt, _ = exact_dedup._dealt(incoming, stored)
    assert max(r["count"] for r in dealt.groupBy("bucket", "part").count().collect()) < 150
    assert [r["known_id"] for r in known_texts(incoming, stored).collect()] == [1]
