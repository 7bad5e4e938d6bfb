"""Jobs that look back at several cutoffs at once, against runs over tables cut at each of them."""

from collections import Counter
from datetime import datetime

import pytest
from builders import assign, build_tables, status, ticket
from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.operators.sla import REPLY_METRICS, sla_response_time_targets
from deskpulse.plans import jobs
from deskpulse.plans.ticket_metrics import ticket_metrics
from deskpulse.sources import partitions
from deskpulse.sources.schemas import TABLE_NAMES
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import HelpDeskTables, load_tables
from deskpulse.sources.versions import ticket_versions

AS_OF = "2025-03-01 00:00:00"
CUTOFFS = ("2024-04-01 00:00:00", "2024-05-01 00:00:00", "2025-04-01 00:00:00")


def delivered_by(spark, cutoff, tables):
    t = load_tables(spark, data_dir("sf0.001"))
    return HelpDeskTables.from_frames(spark, {n: t.raw(n).where(F.col("_synced_at") <= F.lit(cutoff).cast("timestamp")) if n in tables else t.raw(n)
                                              for n in TABLE_NAMES})


def month(at):
    return at.date().replace(day=1)


def expected_report(spark, close):
    """Figures of each month, counted row by row in plain Python."""
    t = delivered_by(spark, close, ("ticket_field_history", "ticket_comment", "ticket_schedule", "sla_policy_event"))
    counts, last = Counter(), {}
    for r in sorted(t.history.where("field_name = 'status'").select("ticket_id", "updated", "value").distinct().collect(),
                    key=lambda r: (r.ticket_id, r.updated, r.value or "")):
        counts["solves", month(r.updated)] += r.value == "solved" and last.get(r.ticket_id) != "solved"
        last[r.ticket_id] = r.value
    staff = {r.id for r in t.desk_user.collect() if r.role in ("agent", "admin")}
    replies = [r for r in t.comment_events.collect() if r.public and r.user_id in staff]
    for r in replies:
        counts["staff_replies", month(r.created)] += 1
    for r in sla_response_time_targets(t, AS_OF).where(F.col("metric").isin(*REPLY_METRICS) & F.col("breach_time").isNotNull()).collect():
        answered = any(c.ticket_id == r.ticket_id and r.sla_start_time <= c.created <= r.breach_time for c in replies)
        counts["missed_deadlines", month(r.breach_time)] += not answered
    return counts


def test_month_reports_equal_counts_over_what_was_delivered(spark):
    rows = jobs.month_close_service_report(spark, data_dir("sf0.001"), CUTOFFS).collect()
    names = ("solves", "staff_replies", "missed_deadlines")
    previous = {}
    for close in CUTOFFS:
        expected = expected_report(spark, close)
        report = {r.month: r for r in rows if r.report_date == datetime.fromisoformat(close).date()}
        assert len(report) == {"2024-04": 3, "2024-05": 4, "2025-04": 15}[close[:7]]
        for m, r in report.items():
            figures = tuple(r[n] for n in names)
            assert figures == tuple(expected[n, m] for n in names), (close, m)
            assert r.restated == (m in previous and previous[m] != figures)
        previous = {m: tuple(r[n] for n in names) for m, r in report.items()}
    assert any(r.restated for r in rows)


def metrics_by_day(spark, cutoff):
    t = delivered_by(spark, cutoff, partitions.DELIVERED_TABLES)
    day = {r.id: r.created_at.date() for r in t.ticket.select("id", "created_at").collect()}
    return {r.ticket_id: (day[r.ticket_id], tuple(r)) for r in ticket_metrics(t, "multi", AS_OF).collect()}


def test_a_stopped_refresh_continues_and_rewrites_only_changed_days(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    write = TableStore.write

    def stop_at_second_log(self, df, name, watermark=None, writer=None):
        if watermark == partitions.micros(CUTOFFS[1]):
            raise OSError("stopped after the partitions were written, before the run was logged")
        return write(self, df, name, watermark, writer)

    monkeypatch.setattr(TableStore, "write", stop_at_second_log)
    with pytest.raises(OSError):
        jobs.ticket_metrics_partition_refresh(spark, folder, CUTOFFS, AS_OF, root)
    monkeypatch.undo()
    log = [tuple(r) for r in jobs.ticket_metrics_partition_refresh(spark, folder, CUTOFFS, AS_OF, root).collect()]
    assert sorted(log) == sorted(map(tuple, jobs.ticket_metrics_partition_refresh(spark, folder, CUTOFFS, AS_OF, root).collect()))

    before, expected = {}, []
    for cutoff in CUTOFFS:
        now = metrics_by_day(spark, cutoff)
        tickets = Counter(day for day, _ in now.values())
        changed = Counter(row[0] for ticket, row in now.items() if before.get(ticket) != row)
        expected += [(datetime.fromisoformat(cutoff), day, tickets[day], n) for day, n in changed.items()]
        before = now
    assert sorted(log) == sorted(expected)
    stored = partitions.read_partitions(TableStore(spark, root), "ticket_metrics_by_day").collect()
    assert len(stored) == len(before) and {r.ticket_id: (r.created_day, tuple(r)[1:]) for r in stored} == before


def test_described_versions_begin_with_the_delivery_of_the_ticket(spark):
    built = build_tables(spark, [ticket(7, "2024-01-08 09:00")],
                         [status(7, f"2024-0{m}-10 09:00", value) for m, value in ((1, "new"), (2, "open"), (3, "solved"), (4, "closed"))],
                         assignments=[assign(7, 1, "2024-01-08 09:00")])
    frames = {n: built.raw(n) for n in TABLE_NAMES}
    frames["ticket_field_history"] = frames["ticket_field_history"].withColumn("_synced_at", F.col("updated"))
    frames["ticket_schedule"] = frames["ticket_schedule"].withColumn("_synced_at", F.col("created_at"))
    frames["ticket"] = frames["ticket"].withColumn("_synced_at", F.lit("2024-03-05 00:00:00").cast("timestamp"))
    t = HelpDeskTables.from_frames(spark, frames)
    cutoffs = [f"2024-0{m}-01 00:00:00" for m in (2, 3, 4, 5)]
    for described, expected in ((False, [0, 1, 2, 3]), (True, [2, 3])):
        known, versions = ticket_versions(t, cutoffs, partitions.DELIVERED_TABLES, described=described)
        assert sorted(r.version for r in versions.collect()) == expected
        # Each version still holds every change delivered by then.
        assert known.raw("ticket_field_history").count() == sum(v + 1 for v in expected)
