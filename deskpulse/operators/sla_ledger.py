"""Where the minutes of an SLA went: the balance behind every deadline, and who held the ticket.

``deadline_ledger`` lists each unbroken stretch of opening hours that counts
towards an instance's target, with the balance after it, so that a deadline can
be traced by hand.  ``breach_minutes_by_group`` divides the allowed minutes of
breached deadlines among the support groups that held the ticket.

All bounds are whole minutes.  An instance or ticket has at most one row per
minute of its horizon here, however many changes the ticket has, which keeps the
windows per instance and ticket small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.functions.timecalc import truncate_to_minute, truncated_minutes_between
from deskpulse.operators import sla
from deskpulse.operators.reports import integer_or_null
from deskpulse.operators.timelines import field_changes
from deskpulse.sources.tables import HelpDeskTables

KEY = sla.INSTANCE_KEY


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The ledger over ``active_pieces``: touching pieces joined, with the balance after each stretch."""
    in_turn = Window.partitionBy(*KEY).orderBy("piece_start")
    breaks = F.coalesce(F.lag("piece_end").over(in_turn) < F.col("piece_start"), F.lit(True))
    placed = pieces.withColumn("breaks", breaks.cast("int")).withColumns(
        {"stretch": F.sum("breaks").over(in_turn), "counted": F.sum("minutes").over(in_turn)})
    return (placed.groupBy(*KEY, "stretch")
            .agg(F.min("piece_start").alias("piece_start"), F.max("piece_end").alias("piece_end"),
                 F.sum("minutes").alias("active_minutes"), (F.max("target") - F.max("counted")).alias("time_left"))
            .drop("stretch"))


def deadline_ledger(t: HelpDeskTables, as_of: str) -> DataFrame:
    """Running balance of business minutes left per instance, one row per unbroken stretch of active opening hours.

    It covers the instance's whole look-ahead horizon, so the balance goes on
    below 0.  The deadline lies ``-time_left`` minutes before the end of the first
    stretch that leaves no minute.
    """
    instances, pauses, _, horizon = sla.deadline_inputs(t, as_of)
    return join_pieces(sla.active_pieces(t, instances, horizon, pauses))


def group_stays(t: HelpDeskTables) -> DataFrame:
    """Which group (``held_by.id``, NULL if none) held each ticket from which minute (``since``) until which (``until``, NULL if open)."""
    latest = F.max(F.struct("updated", "value"))["value"]
    changes = (field_changes(t.history, "group_id").groupBy("ticket_id", truncate_to_minute("updated").alias("since"))
               .agg(F.struct(integer_or_null(latest).alias("id")).alias("held_by")))
    return changes.withColumn("until", F.lead("since").over(Window.partitionBy("ticket_id").orderBy("since")))


def breach_minutes_by_group(t: HelpDeskTables, as_of: str) -> DataFrame:
    """For every breached reply deadline in business hours, the allowed minutes that passed while each group held the ticket.

    Opening hours and changes of the group form one sequence per instance, in which
    every event lasts until the next.  The minutes of an instance add up to its target.
    """
    replies = sla.sla_metric_by_ticket(t).where(F.col("metric").isin(*sla.REPLY_METRICS))
    instances, pauses, _, horizon = sla.deadline_inputs(t, as_of, replies, with_pauses=False)
    targets = sla.sla_response_time_targets(t, as_of, instances=instances, with_pauses=False)
    breached = materialize(sla.sla_instance_outcomes(t, as_of, targets).where("outcome = 'breached'").select(*KEY, "breach_time")
                           .join(instances.where("business_hours"), KEY), "breached")
    counted = (join_pieces(sla.active_pieces(t, breached, horizon, pauses)).join(breached.select(*KEY, "breach_time"), KEY)
               .where("piece_start < breach_time"))
    none = F.lit(None).cast("struct<id:bigint>")
    hours = counted.select(*KEY, F.explode(F.array(
        F.struct(F.col("piece_start").alias("at"), F.lit(1).alias("opens")),
        F.struct(F.least("piece_end", "breach_time").alias("at"), F.lit(-1).alias("opens")))).alias("event")).select(*KEY, "event.*", none.alias("held_by"))
    stays = (breached.join(group_stays(t), "ticket_id")
             .where("since < breach_time and (until is null or until > date_trunc('minute', sla_applied_at))")
             .select(*KEY, F.col("since").alias("at"), F.lit(0).alias("opens"), "held_by"))
    in_turn = Window.partitionBy(*KEY).orderBy("at", "opens")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    events = hours.unionByName(stays).select(
        *KEY, F.last("held_by", ignorenulls=True).over(so_far)["id"].alias("group_id"), F.sum("opens").over(so_far).alias("open"),
        truncated_minutes_between("at", F.lead("at").over(in_turn)).alias("minutes"))
    held = events.where("open > 0 and minutes > 0").groupBy(*KEY, "group_id").agg(F.sum("minutes").alias("held_minutes"))
    return (held.join(breached.select(*KEY, "target"), KEY)
            .select(*KEY, "group_id", "held_minutes", (F.col("held_minutes") / F.col("target")).alias("share")))
