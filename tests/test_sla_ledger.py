"""The deadline ledger, breach minutes by group and the watchlist against plain Python over the same tables."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from builders import assign, build_tables, change, comment, policy, rows_by, sla_event, status, ticket, ts, utc
from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.operators import sla as S
from deskpulse.operators.sla_ledger import breach_minutes_by_group, deadline_ledger
from deskpulse.operators.sla_watchlist import sla_watchlist
from deskpulse.operators.timelines import first_schedule
from deskpulse.sources.tables import load_tables

AS_OF = "2025-03-01 00:00:00"
MINUTE = timedelta(minutes=1)


def floor_minute(at):
    return at.replace(second=0, microsecond=0)


def opening_hours(start, weeks, slots, standard, daylight):
    """Merged dated slots of the weeks from the one holding ``start``."""
    midnight = start.replace(hour=0, minute=0)
    sunday = midnight - timedelta(days=(midnight.weekday() + 1) % 7)
    windows = []
    for n in range(weeks + 1):
        week = sunday + timedelta(days=7 * n)
        offset = max((o for a, b, o in daylight if a <= week + timedelta(days=1) <= b), default=standard)
        windows += [[week + timedelta(minutes=s - 60 * offset), week + timedelta(minutes=e - 60 * offset)] for s, e in slots]
    merged = []
    for s, e in sorted(windows):
        s = max(s, start)
        if merged and s <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], e)
        elif s < e:
            merged.append([s, e])
    return merged


def without_pauses(stretches, pauses):
    for p, r in pauses:
        r = r or datetime.max
        stretches = [[s, e] for a, b in stretches for s, e in ((a, min(b, p)), (max(a, r), b)) if s < e] if p < r else stretches
    return sorted(stretches)


def expected_ledger(t):
    instances = S.sla_metric_by_ticket(t)
    pauses = {}
    sessions = S.sla_pauses(t, instances)
    for r in sessions.collect():
        pauses.setdefault((r.ticket_id, r.metric), []).append((floor_minute(r.pause_time), r.resume_time and floor_minute(r.resume_time)))
    schedules = {r.ticket_id: r.schedule_id for r in first_schedule(t.ticket_schedule).collect()}
    slots, zones, daylight = {}, {}, {}
    for r in t.schedule.collect():
        slots.setdefault(r.id, set()).add((r.start_time, r.end_time))
        zones[r.id] = r.time_zone
    standard = {r.time_zone: r.standard_offset for r in t.time_zone.collect()}
    for r in t.daylight_time.collect():
        daylight.setdefault(r.time_zone, []).append((r.daylight_start, r.daylight_end, r.daylight_offset))
    weeks = {tuple(r[:3]): r.weeks for r in S.sla_horizon(instances, t, S.sla_total_paused(sessions, AS_OF)).collect()}
    rows = []
    for r in instances.where("business_hours").collect():
        key, zone = (r.ticket_id, r.metric, r.instance_id), zones.get(schedules.get(r.ticket_id))
        if weeks.get(key) is None or zone not in standard:
            continue
        open_hours = opening_hours(floor_minute(r.sla_applied_at), weeks[key], slots[schedules[r.ticket_id]], standard[zone], daylight.get(zone, []))
        left = r.target
        for s, e in without_pauses(open_hours, pauses.get(key[:2], [])):
            left -= (e - s) // MINUTE
            rows.append((*key, s, e, (e - s) // MINUTE, left))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_and_deadlines(spark, folder):
    t = load_tables(spark, data_dir(folder))
    got = sorted(map(tuple, deadline_ledger(t, AS_OF).collect()))
    assert got == expected_ledger(t) and len(got) > 500
    reached = {}
    for *key, _, end, _, left in got:
        if left <= 0:
            reached.setdefault(tuple(key), end + left * MINUTE)
    business = {tuple(r) for r in S.sla_metric_by_ticket(t).where("business_hours and target > 0").select(*S.INSTANCE_KEY).collect()}
    deadlines = {tuple(r[:3]): r.breach_time for r in S.sla_response_time_targets(t, AS_OF).collect()}
    assert {k: deadlines[k] for k in business} == {k: reached.get(k) for k in business}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minutes_of_breached_deadlines_by_group(spark, folder):
    t = load_tables(spark, data_dir(folder))
    instances = {tuple(r[:3]): r for r in S.sla_metric_by_ticket(t).where("business_hours").select(*S.INSTANCE_KEY, "target").collect()}
    breached = {tuple(r[:3]): r.breach_time for r in S.sla_instance_outcomes(t, AS_OF).where("outcome = 'breached'").collect()}
    ledger = {}
    for *key, start, end, _, _ in deadline_ledger(t, AS_OF).collect():
        ledger.setdefault(tuple(key), []).append((start, end))
    groups = {}
    for r in t.history.where("field_name = 'group_id'").collect():
        groups.setdefault(r.ticket_id, set()).add((r.updated, r.value is not None, r.value or ""))
    expected = {}
    for key in breached.keys() & instances.keys():
        changes, at, held = sorted(groups.get(key[0], [])), 0, Counter()
        current = None
        for start, end in sorted(ledger[key]):
            minute = start
            while minute < min(end, breached[key]):
                while at < len(changes) and floor_minute(changes[at][0]) <= minute:
                    value = changes[at][2]
                    current = int(value) if value.lstrip("-").isdigit() else None
                    at += 1
                held[current] += 1
                minute += MINUTE
        assert sum(held.values()) == instances[key].target
        expected |= {(*key, group): n for group, n in held.items()}
    rows = breach_minutes_by_group(t, AS_OF).collect()
    assert {tuple(r[:4]): r.held_minutes for r in rows} == expected and len(rows) == len(expected) > 0
    assert all(abs(r.share - r.held_minutes / instances[tuple(r[:3])].target) < 1e-9 for r in rows)


def made_up_tables(spark):
    return build_tables(
        spark, tickets=[ticket(i, "2024-01-08 09:00") for i in range(1, 7)],
        history=[change(i, "priority", "2024-01-08 09:00", "high") for i in range(1, 7)]
        + [status(2, "2024-01-08 11:00", "solved"), status(3, "2024-01-08 11:00", "pending"), status(4, "2024-01-08 12:30", "solved"),
           status(6, "2024-01-08 11:00", None)],
        comments=[comment(1, 1, "2024-01-08 10:00"), comment(2, 5, "2024-01-08 10:00", public=False), comment(3, 3, "2024-01-08 10:00")],
        assignments=[assign(i, 1, "2024-01-08 09:00") for i in range(1, 7)],
        sla_events=[sla_event(i, metric, "2024-01-08 09:30") for i in range(1, 7) for metric in ("reply_time", "requester_wait_time")],
        policies=[policy("first_reply_time", "high", 60), policy("requester_wait_time", "high", 180)])


def test_watchlist_of_made_up_tickets(spark):
    got = sorted(tuple(r) for r in sla_watchlist(delivered_at_once(made_up_tables(spark)), "2024-01-08 12:00:00").collect())
    reply, wait = ((utc("2024-01-08 09:30"), utc(f"2024-01-08 {end}")) for end in ("10:30", "12:30"))
    assert got == [(1, "requester_wait_time", 1, *wait, 30, "running"), (3, "requester_wait_time", 1, wait[0], None, None, "no_deadline"),
                   (4, "first_reply_time", 1, *reply, -90, "overdue"), (4, "requester_wait_time", 1, *wait, 30, "running"),
                   (5, "first_reply_time", 1, *reply, -90, "overdue"), (5, "requester_wait_time", 1, *wait, 30, "running"),
                   (6, "first_reply_time", 1, *reply, -90, "overdue"), (6, "requester_wait_time", 1, *wait, 30, "running")]


def delivered_at_once(t):
    """The tables with every event delivered when it happened."""
    for table, happened in (("ticket_field_history", "updated"), ("ticket_comment", "created"), ("ticket_schedule", "created_at"), ("sla_policy_event", "time")):
        t._raw[table] = t.raw(table).withColumn("_synced_at", F.col(happened))
    return t


def test_later_deliveries_leave_the_watchlist_alone(spark):
    at = "2024-07-01 12:00:00"
    whole, cut = load_tables(spark, data_dir("sf0.001")), load_tables(spark, data_dir("sf0.001"))
    for table in ("ticket_field_history", "ticket_comment", "ticket_schedule", "sla_policy_event"):
        cut._raw[table] = cut.raw(table).where(F.col("_synced_at") <= F.lit(ts("2024-07-01 12:00")))
    rows = sorted(map(str, sla_watchlist(whole, at).collect()))
    assert rows == sorted(map(str, sla_watchlist(cut, at).collect())) and rows
