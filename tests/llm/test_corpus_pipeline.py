"""The pipeline as a whole and each stage on odd rows."""

import os

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_on_the_small_tables(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    result = corpus_pipeline.run(spark, location)
    assert result.where("not decodes or n_tokens <> size(token_ids)").count() == 0
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_on_odd_rows(spark, data_root, name, stage):
    location = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", "en", "s", 0), (-7, "same", None, None, 4), (-7, "same", None, None, 4),
                                 (-6, None, None, "s", None), (-5, "a b c " * 50_000, "en", "s", 1)], docs.schema)
    for rows in (odd.selectExpr("*", "1 size", "2 id", "'x' node"), docs.limit(0)):
        out = stage(spark, rows, location)
        kept = out.collect()
        if name != "token ids":
            assert out.columns == rows.columns
        assert bool(kept) == bool(rows.count())
