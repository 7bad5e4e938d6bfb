"""Approximate statistics stay within their stated error against exact values."""

import math

from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.functions.timecalc import month_start
from deskpulse.operators import durations as D
from deskpulse.plans import jobs
from deskpulse.sources.tables import load_tables


def test_distinct_requesters_within_three_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.month: r for r in jobs.approx_distinct_requesters_monthly(spark, folder).collect()}
    exact = (load_tables(spark, folder).ticket.groupBy(month_start("created_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("t"), F.countDistinct("requester_id").alias("d")).collect())
    for row in exact:
        assert got[row.month].tickets == row.t
        assert abs(got[row.month].requesters - row.d) <= 0.03 * row.d and got[row.month].requesters >= 1


def _within(values, q, returned):
    n = len(values)
    lo = min(max(math.ceil(q * n) - math.ceil(0.01 * n), 1), n)
    hi = min(max(math.ceil(q * n) + math.ceil(0.01 * n), 1), n)
    return values[lo - 1] <= returned <= values[hi - 1]


def test_reply_time_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    values = {}
    for r in (D.reply_time_single(t).join(t.ticket.select(F.col("id").alias("ticket_id"), "priority"), "ticket_id")
              .where(F.col("reply_time_in_calendar_minutes").isNotNull()).collect()):
        values.setdefault(r.priority, []).append(r.reply_time_in_calendar_minutes)
    for row in jobs.approx_reply_time_quantiles(spark, folder).collect():
        v = sorted(values[row.priority])
        assert row.answered == len(v)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within(v, q, row[name]), (row.priority, name)


def test_resolution_time_quantiles_by_group_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    t = load_tables(spark, folder)
    values = {}
    for r in (D.full_resolution_time_multi(t).join(t.ticket.select(F.col("id").alias("ticket_id"), "group_id"), "ticket_id")
              .where(F.col("full_resolution_time_in_business_minutes").isNotNull()).collect()):
        values.setdefault(r.group_id, []).append(r.full_resolution_time_in_business_minutes)
    rows = jobs.approx_resolution_time_quantiles_by_group(spark, folder).collect()
    assert {r.group_id for r in rows} == set(values)
    for row in rows:
        v = sorted(values[row.group_id])
        assert row.solved == len(v)
        assert _within(v, 0.5, row.p50) and _within(v, 0.9, row.p90), row.group_id
