"""Small help-desk tables built in memory for hand-derived test cases.

All names, ids and times here are made up for the tests.  Schedules:

* 1: UTC, Monday to Friday 09:00-17:00
* 2: UTC, Monday to Friday 13:00-21:00
* 3: zone ``West`` (UTC-5, UTC-4 in daylight time), 09:00-17:00 local

Unless a case says otherwise Monday is 2024-01-08.
"""

from __future__ import annotations

from datetime import datetime, timezone

from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.tables import HelpDeskTables

UTC = timezone.utc


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]'."""
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            continue
    raise ValueError(text)


def utc(text: str) -> datetime:
    """A naive UTC datetime, as Spark returns timestamps in a UTC session."""
    return ts(text).replace(tzinfo=None)


def _slots(schedule_id: int, zone: str, start: int, end: int, shift: int):
    return [dict(id=schedule_id, name=f"schedule {schedule_id}", start_time=1440 * d + start,
                 end_time=1440 * d + end, start_time_utc=1440 * d + start + shift,
                 end_time_utc=1440 * d + end + shift, time_zone=zone, created_at=ts("2023-01-01 00:00"))
            for d in range(1, 6)]


SCHEDULES = _slots(1, "UTC", 540, 1020, 0) + _slots(2, "UTC", 780, 1260, 0) + _slots(3, "West", 540, 1020, 300)
TIME_ZONES = [dict(time_zone="UTC", standard_offset=0.0), dict(time_zone="West", standard_offset=-5.0)]
DAYLIGHT = [
    dict(time_zone="West", year=2024, daylight_start=ts("2024-03-10 07:00"),
         daylight_end=ts("2024-11-03 06:00"), daylight_offset=-4.0),
    dict(time_zone="West", year=2023, daylight_start=ts("2024-01-14 07:00"),
         daylight_end=ts("2024-01-28 06:00"), daylight_offset=-4.0),
]

STAFF = [dict(id=1, role="agent"), dict(id=2, role="admin"), dict(id=3, role="agent")]
REQUESTER = 100


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    fields = [f.name for f in SCHEMAS[table].fields]
    return [tuple(r.get(f) for f in fields) for r in rows]


def build_tables(spark, tickets=(), history=(), comments=(), assignments=(), sla_events=(),
                 policies=(), users=None, schedules=None) -> HelpDeskTables:
    """Bind in-memory tables; omitted columns are filled with neutral values."""
    users = list(users if users is not None else STAFF + [dict(id=REQUESTER, role="end-user")])
    synced = ts("2025-02-01 00:00")
    tables = {
        "ticket": [dict(status="open", via_channel="web", requester_id=REQUESTER, updated_at=synced,
                        _synced_at=synced, **t) for t in tickets],
        "ticket_field_history": [dict(_synced_at=synced, **h) for h in history],
        "ticket_comment": [dict(body="text", via_channel="web", _synced_at=synced, **c) for c in comments],
        "desk_user": [dict(name=f"user {u['id']}", time_zone="UTC", active=True,
                           created_at=ts("2023-01-01 00:00"), **u) for u in users],
        "ticket_schedule": [dict(_synced_at=synced, **a) for a in assignments],
        "schedule": list(schedules if schedules is not None else SCHEDULES),
        "time_zone": TIME_ZONES,
        "daylight_time": DAYLIGHT,
        "sla_policy_event": [dict(_synced_at=synced, **e) for e in sla_events],
        "sla_policy_metric_history": [dict(sla_policy_title="policy", **p) for p in policies],
    }
    frames = {name: spark.createDataFrame(_rows(name, rows), SCHEMAS[name]) for name, rows in tables.items()}
    return HelpDeskTables.from_frames(spark, frames)


def ticket(tid: int, created: str, **extra) -> dict:
    return dict(id=tid, created_at=ts(created), **extra)


def status(tid: int, at: str, value: str | None, user: int | None = 1) -> dict:
    return dict(ticket_id=tid, field_name="status", value=value, updated=ts(at), user_id=user)


def change(tid: int, field: str, at: str, value: str | None, user: int | None = 1) -> dict:
    return dict(ticket_id=tid, field_name=field, value=value, updated=ts(at), user_id=user)


def comment(cid: int, tid: int, at: str, user: int = 1, public: bool | None = True) -> dict:
    return dict(id=cid, ticket_id=tid, user_id=user, public=public, created=ts(at))


def assign(tid: int, schedule_id: int, at: str) -> dict:
    return dict(ticket_id=tid, schedule_id=schedule_id, created_at=ts(at))


def sla_event(tid: int, metric: str, at: str, instance: int = 1, policy: int | None = 1) -> dict:
    return dict(ticket_id=tid, instance_id=instance, metric=metric, sla_policy_id=policy, time=ts(at))


def policy(metric: str, priority: str, target: int, business_hours: bool | None = True,
           at: str = "2023-12-01 00:00", policy_id: int = 1) -> dict:
    return dict(sla_policy_id=policy_id, metric=metric, priority=priority, target=target,
                business_hours=business_hours, sla_policy_updated_at=ts(at))


def rows_by(df, key: str = "ticket_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
