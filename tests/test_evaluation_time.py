"""The evaluation time follows the clock unless it is set."""

from datetime import datetime, timedelta, timezone

from builders import build_tables, status, ticket

from deskpulse.operators.timelines import status_timeline
from deskpulse.session import evaluation_time, use_evaluation_time


def test_recent_changes_are_not_cut(spark):
    before = spark.conf.get("deskpulse.as_of")
    spark.conf.unset("deskpulse.as_of")
    process_before = use_evaluation_time(None)
    try:
        recent = (datetime.now(timezone.utc) - timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S")
        t = build_tables(spark, tickets=[ticket(1, recent)], history=[status(1, recent, "open")])
        rows = status_timeline(t.history, evaluation_time(spark)).collect()
        assert len(rows) == 1 and rows[0]["end_time"] > rows[0]["start_time"]
    finally:
        use_evaluation_time(process_before)
        spark.conf.set("deskpulse.as_of", before)
