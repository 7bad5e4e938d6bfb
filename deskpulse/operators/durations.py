"""Reply, resolution and wait durations in calendar and business minutes.

Two modes:

* **single** measures from ticket creation to a stop event on one schedule:
  the assignment made most recently strictly before the stop (for wait
  times, before the last solve);
* **multi** splits the time over every schedule the ticket had: each
  assignment is a segment running until the next assignment or the stop,
  and each segment is measured on its own schedule.  The multi clock starts
  at the first assignment.

Business minutes are NULL when nothing touches a business-hours slot and 0
when only slot edges are touched.  Every metric comes from joins and
aggregations on ``ticket_id``; no ticket is processed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.business_time import with_business_minutes
from deskpulse.operators.timelines import (first_reply_at, schedule_as_of, schedule_timeline,
                                           segment_minutes, solve_milestones,
                                           status_schedule_intervals, status_timeline)
from deskpulse.functions.timecalc import minutes_between
from deskpulse.sources.tables import HelpDeskTables

#: Durations that end with a reply or a solve.
STOP_METRICS = ("reply_time", "first_resolution_time", "full_resolution_time")
#: Status classes of the wait-time metrics.
AGENT_WAIT_STATUSES = ("pending",)
REQUESTER_WAIT_STATUSES = ("new", "open", "hold")
ON_HOLD_STATUSES = ("hold",)
WAIT_CLASSES = {
    "agent_wait_time": AGENT_WAIT_STATUSES,
    "requester_wait_time": REQUESTER_WAIT_STATUSES,
    "on_hold_time": ON_HOLD_STATUSES,
}


def _zero():
    return F.lit(0).cast("long")


def _tickets(t: HelpDeskTables) -> DataFrame:
    return t.ticket.select(F.col("id").alias("ticket_id"), "created_at")


def _stops(t: HelpDeskTables, metrics: Sequence[str]) -> DataFrame:
    """One row per ticket with any of the metrics' stop events: their instants, in columns named by metric."""
    replies = first_reply_at(t.comment_events, t.staff_ids).withColumnRenamed("responded_at", "reply_time")
    solves = solve_milestones(t.history).withColumnsRenamed(
        {"first_solved_at": "first_resolution_time", "last_solved_at": "full_resolution_time"})
    if "reply_time" not in metrics:
        found = solves
    elif len(metrics) == 1:
        found = replies
    else:
        found = replies.join(solves, "ticket_id", "full")
    return found.select("ticket_id", *metrics)


def _minute_columns(metrics: Sequence[str]) -> list[str]:
    return [f"{m}_in_{kind}_minutes" for m in metrics for kind in ("calendar", "business")]


def single_schedule_durations(t: HelpDeskTables, metrics: Sequence[str] = STOP_METRICS) -> DataFrame:
    """Minutes from creation to each metric's stop event, on the schedule in force before the stop.

    One row per ticket; NULL when the stop never happened.
    """
    stops = _stops(t, metrics)

    def in_force(metric: str) -> Column:
        earlier = F.when(F.col("created_at") < F.col(metric), F.struct("created_at", "schedule_id"))
        return F.max(earlier)["schedule_id"].alias(f"__{metric}_schedule")

    schedules = t.ticket_schedule.join(stops, "ticket_id").groupBy("ticket_id").agg(*map(in_force, metrics))
    out = _tickets(t).join(stops, "ticket_id", "left").join(schedules, "ticket_id", "left")
    for m in metrics:
        calendar = F.when(F.col(m).isNotNull(), F.greatest(_zero(), minutes_between("created_at", m)))
        out = with_business_minutes(out.withColumn(f"{m}_in_calendar_minutes", calendar), "created_at",
                                    f"{m}_in_calendar_minutes", f"__{m}_schedule", t.slot_arrays, f"{m}_in_business_minutes")
    return out.select("ticket_id", *_minute_columns(metrics))


def multi_schedule_durations(t: HelpDeskTables, metrics: Sequence[str] = STOP_METRICS) -> DataFrame:
    """Minutes to each metric's stop event summed over every assignment segment, each on its own schedule.

    One row per ticket with any stop and an assignment; NULL where a metric's stop never happened.
    """
    segments = schedule_timeline(t.ticket_schedule).join(_stops(t, metrics), "ticket_id")
    for m in metrics:
        segments = with_business_minutes(segments.withColumn(f"{m}_in_calendar_minutes", segment_minutes(F.col(m))), "start_time",
                                         f"{m}_in_calendar_minutes", "schedule_id", t.slot_arrays, f"{m}_in_business_minutes")
    return segments.groupBy("ticket_id").agg(*[F.sum(c).cast("long").alias(c) for c in _minute_columns(metrics)])


def _for_solved_tickets(t: HelpDeskTables, durations: DataFrame) -> DataFrame:
    solved = _tickets(t).select("ticket_id").join(solve_milestones(t.history), "ticket_id", "left_semi")
    return solved.join(durations, "ticket_id", "left")


def reply_time_single(t: HelpDeskTables) -> DataFrame:
    return single_schedule_durations(t, ["reply_time"])


def first_resolution_time_single(t: HelpDeskTables) -> DataFrame:
    return single_schedule_durations(t, ["first_resolution_time"])


def full_resolution_time_single(t: HelpDeskTables) -> DataFrame:
    return single_schedule_durations(t, ["full_resolution_time"])


def reply_time_multi(t: HelpDeskTables) -> DataFrame:
    """One row per ticket."""
    return _tickets(t).select("ticket_id").join(multi_schedule_durations(t, ["reply_time"]), "ticket_id", "left")


def first_resolution_time_multi(t: HelpDeskTables) -> DataFrame:
    """Only solved tickets have a row."""
    return _for_solved_tickets(t, multi_schedule_durations(t, ["first_resolution_time"]))


def full_resolution_time_multi(t: HelpDeskTables) -> DataFrame:
    """Only solved tickets have a row."""
    return _for_solved_tickets(t, multi_schedule_durations(t, ["full_resolution_time"]))


def _wait_sums(pieces: DataFrame) -> list:
    aggs = []
    for name, statuses in WAIT_CLASSES.items():
        in_class = F.col("status").isin(*statuses)
        aggs.append(F.sum(F.when(in_class, F.col("calendar")).otherwise(_zero())).cast("long")
                    .alias(f"{name}_in_calendar_minutes"))
        aggs.append(F.sum(F.when(in_class, F.col("business"))).cast("long").alias(f"__b_{name}"))
    aggs.append(F.max(F.col("business").isNotNull()).alias("__touched"))
    return aggs


def _wait_columns() -> list:
    cols = [F.col("ticket_id")]
    for name in WAIT_CLASSES:
        cols.append(F.coalesce(F.col(f"{name}_in_calendar_minutes"), _zero()).alias(f"{name}_in_calendar_minutes"))
        cols.append(F.when(F.col("__touched"), F.coalesce(F.col(f"__b_{name}"), _zero()))
                    .alias(f"{name}_in_business_minutes"))
    return cols


def wait_times_single(t: HelpDeskTables, as_of: str) -> DataFrame:
    """Time per status class; business time on the schedule in force before the last solve.

    One row per ticket.  Business columns are NULL unless the ticket was
    solved, had an assignment before that, and some status interval touches
    a slot.
    """
    timeline = status_timeline(t.history, as_of)
    last_solve = solve_milestones(t.history).select("ticket_id", "last_solved_at")
    sched = schedule_as_of(t.ticket_schedule, last_solve, "last_solved_at").select("ticket_id", "schedule_id")
    pieces = (timeline.withColumn("calendar", minutes_between("start_time", "end_time"))
              .join(sched, "ticket_id", "left"))
    measured = with_business_minutes(pieces, "start_time", "calendar", "schedule_id",
                                     t.slot_arrays, "business")
    sums = measured.groupBy("ticket_id").agg(*_wait_sums(measured))
    return _tickets(t).select("ticket_id").join(sums, "ticket_id", "left").select(*_wait_columns())


def wait_times_multi(t: HelpDeskTables, as_of: str) -> DataFrame:
    """Time per status class, each status piece measured on the schedule in force then.

    One row per ticket with at least one status-and-schedule piece.
    """
    pieces = status_schedule_intervals(t.history, t.ticket_schedule, as_of)
    pieces = pieces.withColumn("calendar", minutes_between("piece_start", "piece_end"))
    measured = with_business_minutes(pieces, "piece_start", "calendar", "schedule_id",
                                     t.slot_arrays, "business")
    sums = measured.groupBy("ticket_id").agg(*_wait_sums(measured))
    return sums.select(*_wait_columns())
