"""Versioned tables, schema checks and restart safety of the incremental jobs."""

import os

import pytest
from compare import assert_same_rows, data_dir
from pyspark.sql import functions as F

from deskpulse.plans import jobs
from deskpulse.plans.oracle_sql import ORACLES
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import SchemaMismatch, validate_schema


def test_incomplete_versions_are_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t", watermark=5)
    stopped = tmp_path / "t" / "v99991231T235959999999_deadbeef0000_wm9"
    os.makedirs(stopped)
    assert store.watermark("t") == 5
    assert store.read("t").count() == 3


def test_schema_mismatch_fails(spark):
    df = spark.createDataFrame([(1, "x")], "ticket_id long, field_name string")
    with pytest.raises(SchemaMismatch):
        validate_schema(df, "ticket_field_history")
    wrong = spark.createDataFrame([(1, 2)], "id long, name long")
    with pytest.raises(SchemaMismatch):
        validate_schema(wrong.withColumn("x", F.lit(1)), "desk_user")


def test_increments_with_a_stopped_run_equal_the_full_log(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path)
    for cutoff in ("2024-04-01 00:00:00", "2024-10-01 00:00:00"):
        jobs.merge_field_history_increments(spark, folder, cutoff=cutoff, store_root=root)
    store = TableStore(spark, root)
    table_dir = os.path.join(root, "clean_field_history")
    os.makedirs(os.path.join(table_dir, "v99991231T235959999999_cafe00000000_wm1"))
    again = jobs.merge_field_history_increments(spark, folder, cutoff="2024-10-01 00:00:00", store_root=root)
    final = jobs.merge_field_history_increments(spark, folder, store_root=root)
    assert again.count() <= final.count()
    assert_same_rows(final, folder, ORACLES["clean_field_history"])
    assert store.watermark("clean_field_history") is not None


def test_incremental_metrics_equal_a_full_run(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path)
    for cutoff in ("2024-06-01 00:00:00", None, None):
        out = jobs.incremental_ticket_metrics(spark, folder, cutoff=cutoff, store_root=root)
    assert_same_rows(out, folder, ORACLES["incremental_ticket_metrics"])


def test_publish_registers_all_views(spark):
    counts = {r.view_name: r.rows for r in jobs.publish_metric_views(spark, data_dir("sf0.001"), "single").collect()}
    assert set(counts) == {"reply_time", "first_resolution_time", "full_resolution_time", "wait_times",
                           "ticket_metrics", "sla_metric_by_ticket", "sla_response_time_targets"}
    for name, rows in counts.items():
        assert spark.table(name).count() == rows
    assert counts["ticket_metrics"] == jobs.ticket_activity_metrics(spark, data_dir("sf0.001")).count()
