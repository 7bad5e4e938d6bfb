"""Business-hours SLA deadlines against a minute-by-minute walk in plain Python.

The walk reads the instances, pause sessions and horizons from Spark (each
of which has its own SQL check) and then, independently of the Spark ledger,
dates every slot minute by minute (each minute once, even where slots of
adjacent weeks overlap), skips paused minutes and stops at the target.
"""

import bisect
from datetime import datetime, timedelta

from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.operators import sla as S
from deskpulse.operators.timelines import first_schedule
from deskpulse.sources.tables import load_tables

AS_OF = "2025-03-01 00:00:00"
MINUTE = timedelta(minutes=1)


def _floor_minute(ts: datetime) -> datetime:
    return ts.replace(second=0, microsecond=0)


def _sunday(ts: datetime) -> datetime:
    day = ts.replace(hour=0, minute=0, second=0, microsecond=0)
    return day - timedelta(days=(day.weekday() + 1) % 7)


def _expected(start, target, weeks, slots, zone_offset, daylight, pauses):
    if weeks is None or zone_offset is None:
        return None
    begin = _floor_minute(start)
    week0 = _sunday(begin)
    windows = []
    for n in range(weeks + 1):
        w = week0 + timedelta(days=7 * n)
        probe = w + timedelta(days=1)
        offset = next((o for a, b, o in daylight if a <= probe <= b), zone_offset)
        for s, e in slots:
            windows.append((w + timedelta(minutes=s - 60 * offset), w + timedelta(minutes=e - 60 * offset)))
    merged = []
    for s, e in sorted(windows):
        if merged and s <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], e)
        else:
            merged.append([s, e])
    starts = [p for p, _ in pauses]
    count = 0
    for s, e in merged:
        m = max(s, begin)
        while m < e:
            i = bisect.bisect_right(starts, m) - 1
            paused = i >= 0 and (pauses[i][1] is None or m < pauses[i][1])
            if not paused:
                count += 1
                if count >= target:
                    return m + MINUTE
            m += MINUTE
    return None


def test_business_deadlines_match_a_minute_walk(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    inst = S.sla_metric_by_ticket(t)
    pauses_df = S.sla_pauses(t, inst)
    paused = S.sla_total_paused(pauses_df, AS_OF)
    horizon = {(r.ticket_id, r.metric, r.instance_id): r.weeks for r in S.sla_horizon(inst, t, paused).collect()}
    firsts = {r.ticket_id: r.schedule_id for r in first_schedule(t.ticket_schedule).collect()}
    slots, zones = {}, {}
    for r in t.schedule.collect():
        slots.setdefault(r.id, set()).add((r.start_time, r.end_time))
        zones[r.id] = r.time_zone
    offsets = {r.time_zone: r.standard_offset for r in t.time_zone.collect()}
    daylight = {}
    for r in t.daylight_time.collect():
        daylight.setdefault(r.time_zone, []).append((r.daylight_start, r.daylight_end, r.daylight_offset))
    pauses = {}
    for r in pauses_df.collect():
        end = None if r.resume_time is None else _floor_minute(r.resume_time)
        pauses.setdefault((r.ticket_id, r.metric), []).append((_floor_minute(r.pause_time), end))
    got = {(r.ticket_id, r.metric, r.instance_id): r.breach_time
           for r in S.sla_response_time_targets(t, AS_OF).collect()}
    checked = 0
    for r in inst.where(F.col("business_hours")).collect():
        key = (r.ticket_id, r.metric, r.instance_id)
        sid = firsts.get(r.ticket_id)
        expected = None
        if sid in slots:
            expected = _expected(r.sla_applied_at, r.target, horizon.get(key), sorted(slots[sid]),
                                 offsets.get(zones[sid]), daylight.get(zones[sid], []),
                                 sorted(pauses.get((r.ticket_id, r.metric), [])))
        assert got[key] == expected, (key, got[key], expected)
        checked += 1
    assert checked > 20
