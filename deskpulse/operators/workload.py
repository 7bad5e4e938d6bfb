"""How many open tickets each assignee holds at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordered import ordered_steps
from deskpulse.operators.group_backlog import BACKLOG_STATUSES
from deskpulse.operators.reports import integer_or_null

DAY_MICROS = 86_400_000_000


def _last_at_instant(field: str):
    """The last value a field gets at one instant, in a struct that is NULL where the field doesn't change."""
    return F.max(F.when(F.col("field_name") == field, F.struct("value"))).alias(field)


def agent_open_ticket_load(history: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Peak, time of the peak and average of the open tickets each assignee held, per UTC day (bounds included).

    An assignee holds a ticket from the moment it is theirs and open until either
    ends.  All changes of one instant count together, so a ticket that changes
    hands is never held twice.  Assignee values that are no integer mean nobody.

    Tickets become +1 and -1 steps of their assignee, summed per instant.  Neither
    a busy ticket nor a busy assignee is walked in one task, and a held ticket is
    not repeated for every day: only an assignee's total is.
    """
    changes = (history.where(F.col("field_name").isin("status", "assignee_id")).groupBy("ticket_id", "updated")
               .agg(_last_at_instant("status"), _last_at_instant("assignee_id")))
    states = ordered_steps(changes, ["ticket_id"], ["updated"], filled={"status_then": "status", "assignee_then": "assignee_id"},
                           following={"until": "updated"})
    holder = F.when(F.col("status_then.value").isin(*BACKLOG_STATUSES), integer_or_null(F.col("assignee_then.value")))

    begin = F.to_timestamp(F.to_date(F.lit(first_day)))
    end = F.to_timestamp(F.date_add(F.to_date(F.lit(last_day)), 1))
    bounds = F.array(F.struct(F.col("updated").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    steps = (states.select(holder.alias("assignee_id"), F.explode(bounds).alias("step")).where("assignee_id is not null")
             .where(F.col("step.at") < end)
             # Whatever was held before the first day counts from its midnight.
             .groupBy("assignee_id", F.greatest("step.at", begin).alias("at")).agg(F.sum("step.change").alias("change"))
             .where("change <> 0"))
    held = (ordered_steps(steps, ["assignee_id"], ["at"], totals={"tickets": "change"}, following={"until": "at"})
            .where("tickets > 0").withColumn("until", F.coalesce("until", end)))

    last_moment = F.col("until") - F.expr("interval 1 microsecond")
    pieces = (held.withColumn("day", F.explode(F.sequence(F.to_date("at"), F.to_date(last_moment))))
              .withColumns({"start": F.greatest("at", F.to_timestamp("day")), "end": F.least("until", F.to_timestamp(F.date_add("day", 1)))}))
    ticket_micros = F.col("tickets") * (F.unix_micros("end") - F.unix_micros("start"))
    return (pieces.groupBy("assignee_id", "day")
            .agg(F.max("tickets").alias("peak_tickets"), F.min_by("start", F.struct(-F.col("tickets"), "start")).alias("peak_at"),
                 (F.sum(ticket_micros) / DAY_MICROS).alias("average_tickets")))
