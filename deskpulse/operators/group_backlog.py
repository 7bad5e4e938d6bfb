"""How many open tickets each support group gains and loses every day, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.reports import integer_or_null

BACKLOG_STATUSES = ("new", "open", "pending", "hold")
CAUSES = ("created", "reopened", "transferred_in", "transferred_out", "resolved")


def _last_of_day(field: str):
    """The last value of a field among a day's changes, in a struct that is NULL without a change."""
    return F.max(F.when(F.col("field_name") == field, F.struct("updated", "value"))).alias(field)


def group_backlog_flow(changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Daily ledger of each group's open tickets from a change log: opening count, gains and losses by cause, closing count.

    A ticket counts for the group it last had before midnight, if its last status
    then is an open one; tickets without a group form a group of their own (NULL).
    Same-time changes are ordered by value, NULL first.  Days are UTC, bounds
    included; a group has a row for each day on which any count isn't zero.

    Only days on which a ticket changes are looked at.  A ticket's changes are
    first cut down to one state per day, so a very busy ticket costs no more than
    one row a day afterwards.
    """
    days = (changes.where(F.col("field_name").isin("status", "group_id")).groupBy("ticket_id", F.to_date("updated").alias("day"))
            .agg(_last_of_day("status"), _last_of_day("group_id")))
    in_turn = Window.partitionBy("ticket_id").orderBy("day")
    filled = days.select("ticket_id", "day", *[F.last(c, ignorenulls=True).over(in_turn).alias(c) for c in ("status", "group_id")])
    placed = filled.select("ticket_id", "day", F.col("status").isNotNull().alias("known"),
                           F.when(F.col("status.value").isin(*BACKLOG_STATUSES), F.struct(integer_or_null(F.col("group_id.value")).alias("id"))).alias("after"))
    moves = placed.withColumns({"before": F.lag("after").over(in_turn), "known": F.coalesce(F.lag("known").over(in_turn), F.lit(False))})
    gain = (F.when(F.col("before").isNotNull(), "transferred_in").when(F.col("known"), "reopened").otherwise("created"))
    loss = F.when(F.col("after").isNotNull(), "transferred_out").otherwise("resolved")
    sides = F.array(F.struct(F.col("after").alias("held"), gain.alias("cause"), F.lit(1).alias("net")),
                    F.struct(F.col("before").alias("held"), loss.alias("cause"), F.lit(-1).alias("net")))
    flows = (moves.where("not (before <=> after)").select("day", F.explode(sides).alias("side")).where("side.held is not null")
             .groupBy(F.col("side.held").alias("held"), "day")
             .agg(*[F.count_if(F.col("side.cause") == c).alias(c) for c in CAUSES], F.sum("side.net").alias("net")))

    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    # One row a day for each group: what happened before the first day is its opening count.
    calendar = flows.select("held").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    earlier = flows.where(F.col("day") < first).select("held", F.date_sub(first, 1).alias("day"), "net")
    daily = (calendar.join(flows.where(F.col("day").between(first, last)), ["held", "day"], "left")
             .unionByName(earlier.groupBy("held", "day").agg(F.sum("net").alias("net")), allowMissingColumns=True)
             .na.fill(0, [*CAUSES, "net"]))
    daily = daily.withColumn("closing", F.sum("net").over(Window.partitionBy("held").orderBy("day")))
    return (daily.where(F.col("day") >= first).withColumn("opening", F.col("closing") - F.col("net"))
            .where(" + ".join(["opening", "closing", *CAUSES]) + " > 0")
            .select(F.col("held.id").alias("group_id"), "day", "opening", *CAUSES, "closing"))
