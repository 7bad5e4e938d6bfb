"""Forecasts of new tickets: made-up counts worked out by hand, and accuracy on weeks that were held back."""

from collections import Counter
from datetime import date, datetime, timedelta

from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.operators.volume_forecast import forecast_daily_volume
from deskpulse.sources.tables import load_tables


def test_made_up_weeks(spark):
    """One group gets 2 and 4 tickets on Mondays in turn, the group NULL a single ticket."""
    monday = datetime(2024, 1, 1, 12)
    made = [(7, monday + timedelta(days=7 * w)) for w in range(8) for _ in range(2 + 2 * (w % 2))]
    rows = spark.createDataFrame([*made, (None, datetime(2024, 2, 20, 12)), (7, datetime(2024, 2, 26, 12))], "group_id long, created_at timestamp")
    got = {(r.group_id, r.day): r for r in forecast_daily_volume(rows, 1, (1, 2)).collect()}
    assert {d for _, d in got} == {date(2024, 2, 26) + timedelta(days=n) for n in range(7)} and len(got) == 14
    first = got[7, date(2024, 2, 26)]
    assert (first.expected_tickets, first.weeks_averaged) == (3, 2)
    assert abs(first.mean_error - 1 / 7) < 1e-9 and abs(first.last_week_error - 2 / 7) < 1e-9
    young = got[None, date(2024, 2, 27)]
    assert (young.expected_tickets, young.weeks_averaged, young.mean_error, young.last_week_error) == (1, 2, None, None)
    assert sum(r.expected_tickets for r in got.values()) == 4
    assert forecast_daily_volume(rows.limit(0)).isEmpty()


def test_better_than_repeating_last_week(spark):
    tickets = load_tables(spark, data_dir("sf0.1")).ticket
    actual = Counter({(r.group_id, r.day): r["count"] for r in tickets.groupBy("group_id", F.to_date("created_at").alias("day")).count().collect()})
    error, repeated = 0, 0
    for end in ("2024-09-02", "2024-11-04", "2024-12-30"):
        known = tickets.where(F.col("created_at") < F.lit(end).cast("timestamp"))
        for r in forecast_daily_volume(known).collect():
            weeks = -(-(r.day - date.fromisoformat(end) + timedelta(days=2)).days // 7)
            error += abs(actual[r.group_id, r.day] - r.expected_tickets)
            repeated += abs(actual[r.group_id, r.day] - actual[r.group_id, r.day - timedelta(days=7 * weeks)])
    assert 0 < error < 0.9 * repeated, (error, repeated)
