"""SLA clocks that are running at an instant, as they could be known at that instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecalc import add_minutes, truncate_to_minute, truncated_minutes_between
from deskpulse.operators import sla
from deskpulse.operators.timelines import SOLVED
from deskpulse.sources.tables import HelpDeskTables


def sla_watchlist(t: HelpDeskTables, at: str) -> DataFrame:
    """Every SLA instance whose clock still runs at ``at``, with the minutes left to its deadline.

    Only events that had happened and been delivered by then count, so rows that
    arrive later never change a past list.  A clock stops when the ticket is solved
    or closed and, for reply and update times, with the first public staff comment
    after its start.  ``minutes_left`` is negative once the deadline has passed.
    ``state`` is ``running``, ``overdue`` or ``no_deadline`` (such as a paused clock).
    """
    now = F.to_timestamp(F.lit(at))
    state = (F.when(F.col("breach_time").isNull(), "no_deadline").when(F.col("breach_time") < now, "overdue").otherwise("running"))
    return running_clocks(t.known_at(at), at).select(
        *sla.INSTANCE_KEY, "sla_start_time", "breach_time", truncated_minutes_between(now, "breach_time").alias("minutes_left"),
        state.alias("state"))


def running_clocks(known: HelpDeskTables, as_of: str | Column, last_looks: DataFrame | None = None) -> DataFrame:
    """Deadlines of the instances whose clock is not stopped by any event in ``known``, with the ticket's last ``status``.

    Where ``last_looks`` gives a time (``last_look``) per ``ticket_id``, clocks are left out that
    can't be overdue by then: no deadline comes before its target has passed in calendar time.
    Deadlines are worked out for the remaining clocks only.
    """
    status = (known.history.where("field_name = 'status'").groupBy("ticket_id")
              .agg(F.max(F.struct("updated", "value"))["value"].alias("status")))
    replies = (known.comment_events.where("public").join(known.staff_ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
               .groupBy("ticket_id").agg(F.max("created").alias("replied")))
    ended = F.coalesce(F.col("status").isin(SOLVED, "closed"), F.lit(False))
    answered = ~F.col("metric").isin(*sla.PAUSABLE_METRICS) & F.coalesce(F.col("replied") >= F.col("sla_applied_at"), F.lit(False))
    clocks = sla.sla_metric_by_ticket(known)
    if last_looks is not None:
        earliest = add_minutes(truncate_to_minute("sla_applied_at"), F.col("target"))
        clocks = clocks.join(last_looks, "ticket_id").where(earliest < F.col("last_look")).drop("last_look")
    running = (clocks.join(status, "ticket_id", "left").join(replies, "ticket_id", "left")
               .where(~ended & ~answered).drop("replied"))
    return sla.deadlines(known, as_of, running, keep=["status"])
