"""Per-ticket activity metrics from the change log and comments.

All eleven columns come from two grouped aggregations on ``ticket_id`` (one
over the change log joined to the ticket's assignee and requester, one over
comments) plus the reopen count from the status transitions, instead of one
pass over the change log per column.  Aggregations combine map-side, so a very
busy ticket does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.timelines import SOLVED, status_transitions
from deskpulse.sources.tables import HelpDeskTables

ACTIVITY_COLUMNS = [
    "group_stations", "assignee_stations", "reopens", "replies", "assignee_updated_at",
    "requester_updated_at", "status_updated_at", "initially_assigned_at", "assigned_at",
    "solved_at", "latest_comment_added_at",
]


def _distinct_values_or_null(field: str) -> F.Column:
    """Number of distinct non-NULL values of a field; NULL when the field never changed."""
    is_field = F.col("field_name") == F.lit(field)
    values = F.collect_set(F.when(is_field & F.col("value").isNotNull(), F.col("value")))
    return F.when(F.max(is_field), F.size(values)).cast("long")


def history_activity(history: DataFrame) -> DataFrame:
    """Columns derived from the change log alone, one row per ticket with changes."""
    is_status = F.col("field_name") == F.lit("status")
    is_assignee = F.col("field_name") == F.lit("assignee_id")
    return history.groupBy("ticket_id").agg(
        _distinct_values_or_null("group_id").alias("group_stations"),
        _distinct_values_or_null("assignee_id").alias("assignee_stations"),
        F.max(F.when(is_status, F.col("updated"))).alias("status_updated_at"),
        F.min(F.when(is_assignee, F.col("updated"))).alias("initially_assigned_at"),
        F.max(F.when(is_assignee, F.col("updated"))).alias("assigned_at"),
        F.max(F.when(F.col("value") == F.lit(SOLVED), F.col("updated"))).alias("solved_at"),
    )


def people_activity(history: DataFrame, ticket: DataFrame) -> DataFrame:
    """Latest change by the ticket's current assignee and by its requester.

    The change log is first reduced to one row per (ticket, user), so the
    join to ``ticket`` never sees a busy ticket's raw rows.
    """
    last_by_user = (history.where(F.col("user_id").isNotNull())
                    .groupBy("ticket_id", "user_id").agg(F.max("updated").alias("__last")))
    people = ticket.select(F.col("id").alias("ticket_id"), "assignee_id", "requester_id")
    joined = people.join(last_by_user, "ticket_id")
    return joined.groupBy("ticket_id").agg(
        F.max(F.when(F.col("user_id") == F.col("assignee_id"), F.col("__last"))).alias("assignee_updated_at"),
        F.max(F.when(F.col("user_id") == F.col("requester_id"), F.col("__last"))).alias("requester_updated_at"))


def reopen_counts(history: DataFrame) -> DataFrame:
    """Status changes to 'open' directly after 'solved', per ticket with any."""
    return (status_transitions(history)
            .where((F.col("status") == F.lit("open")) & (F.col("prev_status") == F.lit(SOLVED)))
            .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("reopens")))


def comment_activity(comment_events: DataFrame, staff_ids: DataFrame) -> DataFrame:
    """Staff public replies and the latest comment time, one row per ticket with comments."""
    staff = staff_ids.select(F.col("id").alias("__staff"))
    c = comment_events.join(staff, F.col("user_id") == F.col("__staff"), "left")
    is_reply = F.coalesce(F.col("public"), F.lit(False)) & F.col("__staff").isNotNull()
    return c.groupBy("ticket_id").agg(
        F.count(F.when(is_reply, F.lit(1))).alias("__replies"),
        F.max("created").alias("latest_comment_added_at"))


def ticket_activity_metrics(t: HelpDeskTables) -> DataFrame:
    """One row per ticket with hand-offs, reopens, staff replies and milestone times."""
    tickets = t.ticket.select(F.col("id").alias("ticket_id"))
    out = (tickets
           .join(history_activity(t.history), "ticket_id", "left")
           .join(people_activity(t.history, t.ticket), "ticket_id", "left")
           .join(reopen_counts(t.history), "ticket_id", "left")
           .join(comment_activity(t.comment_events, t.staff_ids), "ticket_id", "left"))
    return out.select(
        "ticket_id", "group_stations", "assignee_stations",
        F.coalesce(F.col("reopens"), F.lit(0).cast("long")).alias("reopens"),
        F.when(F.col("__replies") > 0, F.col("__replies")).cast("long").alias("replies"),
        "assignee_updated_at", "requester_updated_at", "status_updated_at",
        "initially_assigned_at", "assigned_at", "solved_at", "latest_comment_added_at")
