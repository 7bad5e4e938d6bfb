"""Timelines, milestones and temporal joins over the change log.

Each function takes de-duplicated inputs (see ``HelpDeskTables``) and returns
a lazy DataFrame.  Ordering within a ticket is always by time, then by value
ascending with NULL first, so ties at one instant have a fixed order: all but
the last of the tied rows get zero length.  Previous/next rows come from
``ordered_steps``, which spreads a very busy ticket over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordered import ordered_steps
from deskpulse.functions.timecalc import earlier_of_open, minutes_between, whole_seconds_between

SOLVED = "solved"


def field_changes(history: DataFrame, field: str | None = None) -> DataFrame:
    """Distinct changes (ticket_id, field_name, value, updated), optionally for one field."""
    h = history if field is None else history.where(F.col("field_name") == F.lit(field))
    return h.select("ticket_id", "field_name", "value", "updated").distinct()


def field_value_timeline(history: DataFrame, field: str | None = None) -> DataFrame:
    """Validity interval of every value of every field: ``[start_time, end_time)``.

    ``end_time`` is the next change of the same ticket and field, NULL for the last.
    """
    changes = field_changes(history, field)
    keys = ["ticket_id"] if field else ["ticket_id", "field_name"]
    linked = ordered_steps(changes, keys, ["updated", "value"], following={"next_updated": "updated"})
    return linked.select("ticket_id", "field_name", "value",
                         F.col("updated").alias("start_time"),
                         F.col("next_updated").alias("end_time"))


def priority_timeline(history: DataFrame) -> DataFrame:
    """Priority intervals per ticket; the last stays open (NULL end)."""
    return (field_value_timeline(history, "priority")
            .select("ticket_id", F.col("value").alias("priority"), "start_time", "end_time"))


def status_timeline(history: DataFrame, as_of: str) -> DataFrame:
    """Status intervals per ticket; the last one is closed at ``as_of``."""
    return (field_value_timeline(history, "status")
            .select("ticket_id", F.col("value").alias("status"), "start_time",
                    F.coalesce(F.col("end_time"), F.to_timestamp(F.lit(as_of))).alias("end_time")))


def status_transitions(history: DataFrame) -> DataFrame:
    """Every status change with the status it replaced (NULL for a ticket's first)."""
    changes = field_changes(history, "status")
    linked = ordered_steps(changes, ["ticket_id"], ["updated", "value"], preceding={"prev_value": "value"})
    return linked.select("ticket_id", "updated", F.col("value").alias("status"),
                         F.col("prev_value").alias("prev_status"))


def schedule_timeline(assignments: DataFrame) -> DataFrame:
    """Schedule assignment intervals; each lasts until the next, the last is open."""
    a = assignments.select("ticket_id", "schedule_id", "created_at").distinct()
    linked = ordered_steps(a, ["ticket_id"], ["created_at", "schedule_id"], following={"next_created_at": "created_at"})
    return linked.select("ticket_id", "schedule_id", F.col("created_at").alias("start_time"),
                         F.col("next_created_at").alias("end_time"))


def first_reply_at(comment_events: DataFrame, staff_ids: DataFrame) -> DataFrame:
    """Earliest public comment by a staff member per ticket: ``responded_at``."""
    replies = (comment_events.where(F.col("public"))
               .join(staff_ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi"))
    return replies.groupBy("ticket_id").agg(F.min("created").alias("responded_at"))


def solve_milestones(history: DataFrame) -> DataFrame:
    """First and last change to exactly 'solved', on any field, per ticket."""
    return (history.where(F.col("value") == F.lit(SOLVED))
            .groupBy("ticket_id")
            .agg(F.min("updated").alias("first_solved_at"), F.max("updated").alias("last_solved_at")))


def schedule_as_of(assignments: DataFrame, anchors: DataFrame, anchor_col: str) -> DataFrame:
    """As-of join: the assignment made most recently strictly before each anchor.

    ``anchors`` has ``ticket_id`` and ``anchor_col``.  Ties at one instant go
    to the greatest schedule id.  Tickets without an earlier assignment get no row.
    """
    a = assignments.select("ticket_id", "schedule_id", "created_at").distinct()
    x = anchors.select("ticket_id", F.col(anchor_col).alias("anchor_time")).where(F.col("anchor_time").isNotNull())
    pairs = a.join(x, "ticket_id").where(F.col("created_at") < F.col("anchor_time"))
    latest = F.max(F.struct("created_at", "schedule_id"))
    return (pairs.groupBy("ticket_id", "anchor_time").agg(latest.alias("m"))
            .select("ticket_id", F.col("m.schedule_id").alias("schedule_id"),
                    F.col("m.created_at").alias("assigned_at"), "anchor_time"))


def first_schedule(assignments: DataFrame) -> DataFrame:
    """Each ticket's earliest assignment (ties: smallest schedule id)."""
    earliest = F.min(F.struct("created_at", "schedule_id"))
    return (assignments.groupBy("ticket_id").agg(earliest.alias("m"))
            .select("ticket_id", F.col("m.schedule_id").alias("schedule_id"),
                    F.col("m.created_at").alias("assigned_at")))


def segment_minutes(stop: Column) -> Column:
    """Calendar minutes of an assignment interval up to a stop instant, 0 where it starts later; NULL without a stop."""
    stop_time = earlier_of_open(stop, F.col("end_time"))
    return F.when(stop.isNotNull(), F.greatest(F.lit(0).cast("long"), minutes_between("start_time", stop_time)))


def schedule_segments(timeline: DataFrame, stops: DataFrame, stop_col: str) -> DataFrame:
    """Cut assignment intervals at a stop instant and measure each in calendar minutes.

    Segments starting after the stop keep a row with 0 minutes.  Tickets
    without a stop get no rows.
    """
    s = stops.select("ticket_id", F.col(stop_col).alias("stop")).where(F.col("stop").isNotNull())
    seg = timeline.join(s, "ticket_id")
    stop_time = earlier_of_open(F.col("stop"), F.col("end_time"))
    return seg.select("ticket_id", "schedule_id", "start_time", stop_time.alias("stop_time"),
                      segment_minutes(F.col("stop")).alias("calendar_minutes"))


def status_schedule_intervals(history: DataFrame, assignments: DataFrame, as_of: str) -> DataFrame:
    """Status intervals cut by the schedule assignments in force: one piece per pair that overlaps.

    Instead of pairing every status interval of a ticket with every one of
    its assignment intervals, status changes and assignments are merged into
    one time-ordered stream per ticket; the status and the schedule in force
    are carried forward, and each event holds until the next one (the last
    until ``as_of``).  The result equals the pairwise intersection, in time
    linear in the number of events.  Ties at one instant follow the timeline
    order (status value, then schedule id); pieces shorter than one whole
    second are dropped.
    """
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    statuses = field_changes(history, "status").select(
        "ticket_id", F.col("updated").alias("at"), F.lit(1).alias("kind"), F.col("value").alias("sv"),
        none_l.alias("sid"), F.struct(F.col("value").alias("v")).alias("st"),
        F.lit(None).cast("struct<v:bigint>").alias("sc"))
    schedules = assignments.select("ticket_id", "schedule_id", "created_at").distinct().select(
        "ticket_id", F.col("created_at").alias("at"), F.lit(0).alias("kind"), none_s.alias("sv"),
        F.col("schedule_id").alias("sid"), F.lit(None).cast("struct<v:string>").alias("st"),
        F.struct(F.col("schedule_id").alias("v")).alias("sc"))
    events = statuses.unionByName(schedules)
    linked = ordered_steps(events, ["ticket_id"], ["at", "kind", "sv", "sid"],
                           filled={"cur_st": "st", "cur_sc": "sc"}, following={"next_at": "at"})
    cutoff = F.to_timestamp(F.lit(as_of))
    pieces = (linked.where(F.col("cur_st").isNotNull() & F.col("cur_sc").isNotNull())
              .select("ticket_id", F.col("cur_st.v").alias("status"), F.col("cur_sc.v").alias("schedule_id"),
                      F.col("at").alias("piece_start"),
                      F.least(F.coalesce(F.col("next_at"), cutoff), cutoff).alias("piece_end")))
    return pieces.where(whole_seconds_between("piece_start", "piece_end") >= 1)
