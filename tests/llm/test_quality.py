"""The quality model: accuracy on labelled documents held out from training, and odd tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from deskpulse.llm.quality import FEATURES, fit_quality, score_quality, train_quality


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod("doc_id", F.lit(4)) == 1
    model = train_quality(docs, labels.where(~held_out))
    rows = score_quality(docs, model).join(labels.where(held_out), "doc_id").select("score", "quality").toPandas()
    good, bad = (rows["score"][rows["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.93
    assert ((rows["score"] >= 0.7) == rows["quality"]).mean() > 0.95


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.5)).astype(float)
    model = fit_quality(x[:3000], y[:3000])
    assert (2, 5) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, None, None), (1, "", ""), (2, "a " * 500_000, ""), (2, "a " * 500_000, "")], "doc_id long, text string, score string")
    model = train_quality(df, spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int"))
    assert all(0 <= r["score"] <= 1 for r in score_quality(df, model).collect())
    assert score_quality(df.limit(0), model).count() == 0
