"""Cleaning and validating the raw tables.

* ``clean_field_history`` / ``clean_ticket_comments``: one row per change or
  comment, with the first delivery time and the number of copies;
* ``clean_table``: any raw table with its copies removed (the rule per table
  is in ``deskpulse.sources.schemas.COPY_KEYS``);
* ``quarantine_history``: changes that cannot be used, with the reason;
* profiles: per-field quality, references to missing rows, schedule slot checks.

Copies are removed with grouped aggregations on the copy key, which combine
map-side and spread over the key's hash, so repeated rows of a busy ticket do
not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.sources.schemas import SCHEMAS, copy_key
from deskpulse.sources.tables import HelpDeskTables

CHANGE_KEY = ["ticket_id", "field_name", "value", "updated", "user_id"]
VALID_STATUSES = ("new", "open", "pending", "hold", "solved", "closed")
VALID_PRIORITIES = ("low", "normal", "high", "urgent")


def clean_field_history(raw_history: DataFrame) -> DataFrame:
    """One row per distinct change, with its first delivery time and number of copies."""
    return raw_history.groupBy(*CHANGE_KEY).agg(
        F.min("_synced_at").alias("first_synced_at"), F.count(F.lit(1)).alias("copies"))


def clean_ticket_comments(raw_comments: DataFrame) -> DataFrame:
    """One row per comment id; the latest delivery supplies the columns."""
    cols = ["ticket_id", "user_id", "public", "created", "body", "via_channel"]
    return (raw_comments.groupBy("id")
            .agg(F.max_by(F.struct(*cols), F.col("_synced_at")).alias("c"),
                 F.min("_synced_at").alias("first_synced_at"), F.count(F.lit(1)).alias("copies"))
            .select("id", *[F.col(f"c.{x}").alias(x) for x in cols], "first_synced_at", "copies"))


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` with copies removed; of each set of copies the earliest delivery is kept."""
    key = list(copy_key(table))
    cols = [f.name for f in SCHEMAS[table].fields]
    rest = [c for c in cols if c not in key]
    if not rest:
        return raw.select(*cols).distinct()
    order = "_synced_at" if "_synced_at" in rest else None
    if table == "ticket_comment":
        picked = F.max_by(F.struct(*rest), F.col("_synced_at"))
    elif order:
        picked = F.min_by(F.struct(*rest), F.col(order))
    else:
        picked = F.min(F.struct(*rest))
    deduped = raw.groupBy(*key).agg(picked.alias("__r"))
    return deduped.select(*key, *[F.col(f"__r.{c}").alias(c) for c in rest]).select(*cols)


def quarantine_history(t: HelpDeskTables) -> tuple[DataFrame, DataFrame]:
    """Split the clean change log into (usable changes, failing changes with a reason).

    Checks in order, first failure wins: unknown ticket, invalid status,
    invalid priority, change before the ticket's creation.
    """
    changes = t.history
    tickets = t.ticket.select(F.col("id").alias("__tid"), F.col("created_at").alias("__created"))
    joined = changes.join(tickets, F.col("ticket_id") == F.col("__tid"), "left")
    is_status = F.col("field_name") == "status"
    is_priority = F.col("field_name") == "priority"
    reason = (F.when(F.col("__tid").isNull(), "unknown_ticket")
              .when(is_status & (F.col("value").isNull() | ~F.col("value").isin(*VALID_STATUSES)), "bad_status")
              .when(is_priority & F.col("value").isNotNull() & ~F.col("value").isin(*VALID_PRIORITIES),
                    "bad_priority")
              .when(F.col("updated") < F.col("__created"), "before_creation"))
    checked = joined.withColumn("reason", reason).drop("__tid", "__created")
    usable = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull())
    return usable, failing


def history_quality_report(t: HelpDeskTables, late_after_hours: int = 24) -> DataFrame:
    """Per field: rows, distinct changes, cleared values, same-instant conflicts, late rows, tickets."""
    raw = t.raw("ticket_field_history")
    late = (F.unix_micros("_synced_at") - F.unix_micros("updated")) > F.lit(late_after_hours * 3_600_000_000)
    per_row = raw.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.countDistinct("ticket_id").alias("tickets"))
    changes = clean_field_history(raw)
    per_change = changes.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"))
    distinct_values = changes.select("field_name", "ticket_id", "updated", "value").distinct()
    tied = (distinct_values.groupBy("field_name", "ticket_id", "updated").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).groupBy("field_name").agg(F.count(F.lit(1)).alias("tied_instants")))
    out = per_row.join(per_change, "field_name", "left").join(tied, "field_name", "left")
    return out.select("field_name", "rows", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                      F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
                      F.coalesce("tied_instants", F.lit(0)).cast("long").alias("tied_instants"),
                      "late_rows", "tickets")


#: (reference name, source table, source column, target table, target column)
REFERENCES = [
    ("ticket_field_history.ticket_id", "ticket_field_history", "ticket_id", "ticket", "id"),
    ("ticket_comment.ticket_id", "ticket_comment", "ticket_id", "ticket", "id"),
    ("ticket_schedule.ticket_id", "ticket_schedule", "ticket_id", "ticket", "id"),
    ("sla_policy_event.ticket_id", "sla_policy_event", "ticket_id", "ticket", "id"),
    ("ticket.assignee_id", "ticket", "assignee_id", "desk_user", "id"),
    ("ticket.requester_id", "ticket", "requester_id", "desk_user", "id"),
    ("ticket_field_history.user_id", "ticket_field_history", "user_id", "desk_user", "id"),
    ("ticket_comment.user_id", "ticket_comment", "user_id", "desk_user", "id"),
    ("ticket_schedule.schedule_id", "ticket_schedule", "schedule_id", "schedule", "id"),
    ("sla_policy_event.sla_policy_id", "sla_policy_event", "sla_policy_id", "sla_policy_metric_history",
     "sla_policy_id"),
    ("schedule.time_zone", "schedule", "time_zone", "time_zone", "time_zone"),
]


def orphan_reference_report(t: HelpDeskTables) -> DataFrame:
    """Per reference: non-NULL values checked, values missing from the target, distinct missing values.

    Each reference is first reduced to (value, count) pairs, so the anti-join
    with the target moves one row per distinct value, not one per row.
    """
    parts = []
    for name, src, col, dst, key in REFERENCES:
        values = (t.raw(src).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v"))
                  .agg(F.count(F.lit(1)).alias("n")))
        target = (t.raw(dst).select(F.col(key).alias("v")).where(F.col("v").isNotNull()).distinct()
                  .withColumn("found", F.lit(True)))
        flagged = values.join(target, "v", "left")
        absent = F.col("found").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
            F.coalesce(F.sum(F.when(absent, F.col("n"))), F.lit(0)).cast("long").alias("missing"),
            F.count(F.when(absent, F.lit(1))).alias("distinct_missing"))
            .select(F.lit(name).alias("reference"), "checked", "missing", "distinct_missing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schedule_slot_check(schedule: DataFrame, time_zone: DataFrame) -> DataFrame:
    """Per schedule slot: expected UTC start, UTC consistency, week overflow, overlap, length."""
    s = schedule.select(F.col("id").alias("schedule_id"), "start_time", "end_time", "start_time_utc",
                        "end_time_utc", "time_zone").distinct()
    with_zone = s.join(time_zone, "time_zone", "left")
    shift = F.col("standard_offset") * F.lit(60.0)
    exp_start = F.round(F.col("start_time") - shift).cast("long")
    exp_end = F.round(F.col("end_time") - shift).cast("long")
    checked = with_zone.select(
        "schedule_id", "start_time", "end_time",
        exp_start.alias("expected_utc_start"),
        F.when(exp_start.isNotNull(), (F.col("start_time_utc") == exp_start) & (F.col("end_time_utc") == exp_end))
        .alias("utc_consistent"),
        ((F.col("start_time_utc") < 0) | (F.col("end_time_utc") > 10080)).alias("outside_week"),
        (F.col("end_time") - F.col("start_time")).alias("slot_minutes"))
    other = s.select(F.col("schedule_id").alias("__sid"), F.col("start_time").alias("__s"),
                     F.col("end_time").alias("__e"))
    cond = ((F.col("schedule_id") == F.col("__sid")) & (F.col("start_time") != F.col("__s"))
            & (F.col("start_time") < F.col("__e")) & (F.col("__s") < F.col("end_time")))
    overlapping = (s.join(other, cond).select("schedule_id", "start_time").distinct()
                   .withColumn("overlaps", F.lit(True)))
    out = checked.join(overlapping, ["schedule_id", "start_time"], "left")
    return out.select("schedule_id", "start_time", "expected_utc_start", "utc_consistent", "outside_week",
                      F.coalesce("overlaps", F.lit(False)).alias("overlaps"), "slot_minutes")
