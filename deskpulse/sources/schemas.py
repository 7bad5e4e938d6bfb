"""Declared schemas of the ten raw help-desk tables.

A table is read with exactly these columns and types; a missing column or a
column of another type fails the read instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _B, _D, _TS = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ticket": _schema(
        ("id", _L), ("created_at", _TS), ("updated_at", _TS), ("status", _S),
        ("priority", _S), ("assignee_id", _L), ("requester_id", _L), ("group_id", _L),
        ("subject", _S), ("description", _S), ("via_channel", _S), ("_synced_at", _TS)),
    "ticket_field_history": _schema(
        ("ticket_id", _L), ("field_name", _S), ("value", _S), ("updated", _TS),
        ("user_id", _L), ("_synced_at", _TS)),
    "ticket_comment": _schema(
        ("id", _L), ("ticket_id", _L), ("user_id", _L), ("public", _B), ("created", _TS),
        ("body", _S), ("via_channel", _S), ("_synced_at", _TS)),
    "desk_user": _schema(
        ("id", _L), ("name", _S), ("email", _S), ("role", _S), ("time_zone", _S),
        ("active", _B), ("created_at", _TS)),
    "ticket_schedule": _schema(
        ("ticket_id", _L), ("schedule_id", _L), ("created_at", _TS), ("_synced_at", _TS)),
    "schedule": _schema(
        ("id", _L), ("name", _S), ("start_time", _L), ("end_time", _L),
        ("start_time_utc", _L), ("end_time_utc", _L), ("time_zone", _S), ("created_at", _TS)),
    "time_zone": _schema(("time_zone", _S), ("standard_offset", _D)),
    "daylight_time": _schema(
        ("time_zone", _S), ("year", _L), ("daylight_start", _TS), ("daylight_end", _TS),
        ("daylight_offset", _D)),
    "sla_policy_event": _schema(
        ("ticket_id", _L), ("instance_id", _L), ("metric", _S), ("sla_policy_id", _L),
        ("time", _TS), ("_synced_at", _TS)),
    "sla_policy_metric_history": _schema(
        ("sla_policy_id", _L), ("sla_policy_title", _S), ("metric", _S), ("priority", _S),
        ("target", _L), ("business_hours", _B), ("sla_policy_updated_at", _TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: Columns that identify a copy of the same row, per table.  Event tables are
#: redelivered with a new ``_synced_at``; comments are identified by id; the
#: fixed dimension tables are compared on every column.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "ticket_field_history": ("ticket_id", "field_name", "value", "updated", "user_id"),
    "ticket_schedule": ("ticket_id", "schedule_id", "created_at"),
    "sla_policy_event": ("ticket_id", "instance_id", "metric", "sla_policy_id", "time"),
    "ticket_comment": ("id",),
}


def copy_key(table: str) -> tuple[str, ...]:
    """Columns whose equality makes two rows of ``table`` copies of one another."""
    return COPY_KEYS.get(table, tuple(f.name for f in SCHEMAS[table].fields))
