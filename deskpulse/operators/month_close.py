"""Monthly service figures as they could be reported at each month's close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.reports import solve_reopen_cycles, staff_replies
from deskpulse.operators.sla import sla_instance_outcomes
from deskpulse.sources.tables import EVENT_TIMES, HelpDeskTables
from deskpulse.sources.versions import ticket_versions

FIGURES = ("solves", "staff_replies", "missed_deadlines")


def _month(at: Column) -> Column:
    return F.trunc(F.to_date(at), "month")


def month_close_service_report(t: HelpDeskTables, closes: Sequence[str], first_month: str) -> DataFrame:
    """Solves, staff replies and missed reply deadlines of each ended month, as reported at each of ``closes`` (ascending).

    A report sees only rows delivered by then, so later rows never change it.  Months
    without events have zeros.  A reply deadline counts in the month in which it
    passed, if no staff reply came from the clock's start up to it.  ``restated`` marks
    a month of which a figure differs from the report before.
    """
    known, versions = ticket_versions(t, closes, tuple(EVENT_TIMES))
    missed = (sla_instance_outcomes(known, closes[-1])
              .where("breach_time is not null and (fulfilled_at is null or fulfilled_at > breach_time)"))
    events = None
    for figure, found, at in (("solves", solve_reopen_cycles(known), "solved_at"), ("staff_replies", staff_replies(known), "created"),
                              ("missed_deadlines", missed, "breach_time")):
        part = (found.groupBy(F.col("ticket_id").alias("version_id"), _month(F.col(at)).alias("month"))
                .agg(F.count(F.lit(1)).alias(figure)))
        events = part if events is None else events.unionByName(part, allowMissingColumns=True)

    # A version's events enter the figures with its report and leave them with the next version's.
    sides = F.array(F.struct(F.col("version").alias("report"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("report"), F.lit(-1).alias("sign")))
    moves = (events.join(versions, "version_id").withColumn("side", F.explode(sides)).groupBy("month", F.col("side.report").alias("report"))
             .agg(*[F.sum(F.col(f) * F.col("side.sign")).alias(f) for f in FIGURES]))
    reports = (t.spark.createDataFrame(list(enumerate(closes)), "report int, close string")
               .withColumn("report_date", F.to_date("close")))
    months = F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(closes[-1])), F.expr("interval 1 month"))
    up_to_report = Window.partitionBy("month").orderBy("report")
    totals = (reports.withColumn("month", F.explode(months)).join(moves, ["month", "report"], "left")
              .select("report_date", "month", "report", *[F.sum(F.coalesce(f, F.lit(0))).over(up_to_report).alias(f) for f in FIGURES])
              .where(F.add_months("month", 1) <= F.col("report_date")))
    figures = F.struct(*FIGURES)
    return totals.select("report_date", "month", *FIGURES, F.coalesce(F.lag(figures).over(up_to_report) != figures, F.lit(False)).alias("restated"))
