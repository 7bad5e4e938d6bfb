"""Hourly overdue alerts against the watchlist at single checks."""

from datetime import datetime, timedelta

import pytest
from builders import assign, build_tables, change, comment, policy, sla_event, status, ticket, utc
from compare import data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deskpulse.operators.overdue_alerts import alert_timetable
from deskpulse.operators.sla_watchlist import running_clocks, sla_watchlist
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import EVENT_TIMES, load_tables
from deskpulse.streaming.jobs import stream_overdue_alerts

FIRST = "2024-01-01 00:00:00"


@pytest.mark.parametrize("folder, checks", [("sf0.001", ("2024-03-05 17:00:00", "2024-07-01 12:00:00", "2025-03-01 00:00:00")),
                                            ("odd", ("2024-06-12 09:00:00",))])
def test_alerts_on_at_a_check_are_the_overdue_clocks(spark, folder, checks):
    t = load_tables(spark, data_dir(folder))
    alerts = alert_timetable(t, FIRST).collect()
    assert len({tuple(r[:4]) for r in alerts}) == len(alerts) > 0
    # The busiest hour of raised alerts, and the one before it, show when alerts go on.
    raised = [r.raised_at for r in alerts]
    busiest = max(sorted(set(raised)), key=raised.count)
    for at in (*map(datetime.fromisoformat, checks), busiest, busiest - timedelta(hours=1)):
        on = {tuple(r[:3]): r for r in alerts if r.raised_at <= at and (r.cleared_at is None or r.cleared_at > at)}
        overdue = {tuple(r[:3]): r.breach_time for r in sla_watchlist(t, str(at)).where("state = 'overdue'").collect()}
        assert on.keys() == overdue.keys(), at
        assert all(overdue[k] == r.breach_time for k, r in on.items() if r.raised_at == at)


def test_deadlines_are_worked_out_only_for_clocks_that_can_be_overdue(spark):
    """A made-up ticket whose reply is due one hour after 09:30."""
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")], history=[change(1, "priority", "2024-01-08 09:00", "high")],
                     assignments=[assign(1, 1, "2024-01-08 09:00")], sla_events=[sla_event(1, "reply_time", "2024-01-08 09:30")],
                     policies=[policy("first_reply_time", "high", 60)])
    for last_look, due in ((utc("2024-01-08 10:30"), []), (utc("2024-01-08 10:31"), [utc("2024-01-08 10:30")])):
        looks = spark.createDataFrame([(1, last_look)], "ticket_id long, last_look timestamp")
        assert [r.breach_time for r in running_clocks(t, "2024-01-08 10:00:00", looks).collect()] == due


def test_alerts_follow_the_clock_without_new_rows(spark, tmp_path):
    """Two made-up tickets due at 10:30; the first is solved at 13:15, the second answered at 10:00."""
    t = build_tables(
        spark, tickets=[ticket(i, "2024-01-08 09:00") for i in (1, 2)],
        history=[change(i, "priority", "2024-01-08 09:00", "high") for i in (1, 2)] + [status(1, "2024-01-08 13:15", "solved")],
        comments=[comment(1, 2, "2024-01-08 10:00")], assignments=[assign(i, 1, "2024-01-08 09:00") for i in (1, 2)],
        sla_events=[sla_event(i, "reply_time", "2024-01-08 09:30") for i in (1, 2)], policies=[policy("first_reply_time", "high", 60)])
    sources = {table: str(tmp_path / table) for table in EVENT_TIMES}
    ticks, root, checkpoint = (str(tmp_path / x) for x in ("ticks", "store", "checkpoint"))

    def deliver(after, until):
        for table, happened in EVENT_TIMES.items():
            rows = t.raw(table).withColumn("_synced_at", F.col(happened))
            rows.where(F.col(happened).between(F.lit(after).cast("timestamp"), F.lit(until).cast("timestamp"))).coalesce(1).write.mode("append").parquet(sources[table])

    def run(at, store=TableStore):
        if at:
            spark.range(1).select(F.lit(at).cast("timestamp").alias("at")).coalesce(1).write.mode("append").parquet(ticks)
        clock = spark.readStream.schema("at timestamp").parquet(ticks)
        stream_overdue_alerts(spark, sources, t, store(spark, root), checkpoint, "2024-01-08 00:00:00", clock).awaitTermination()
        return [tuple(r)[3:] for r in TableStore(spark, root).read("overdue_alerts").collect()]

    class Stopped(TableStore):
        def write(self, df, name, watermark=None, writer=None):
            written = super().write(df, name, watermark, writer)
            if name == "overdue_alerts":
                raise OSError("stopped after the alerts were stored, before the stream noted it")
            return written

    deliver("2024-01-08 00:00", "2024-01-08 12:00")
    assert run("2024-01-08 10:59:00") == []
    raised = (utc("2024-01-08 11:00"), utc("2024-01-08 10:30"))
    with pytest.raises(StreamingQueryException):
        run("2024-01-08 11:05:00", Stopped)
    assert run(None) == [(*raised, None)]
    deliver("2024-01-08 12:01", "2024-01-08 14:00")
    assert run("2024-01-08 13:20:00") == [(*raised, None)]
    assert run("2024-01-08 14:00:00") == [(*raised, utc("2024-01-08 14:00"))]
