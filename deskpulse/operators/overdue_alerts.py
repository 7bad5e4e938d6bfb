"""When each SLA clock's overdue alert goes on and off, worked out ahead of time.

Alerts are checked every full hour.  What is known about a ticket changes only when
rows of it arrive; between two such checks its deadlines follow from the clock alone.
So the checks at which an alert will be on can be written down as soon as a row
arrives, and an alert fires when its time comes, without any new row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.sla import INSTANCE_KEY
from deskpulse.operators.sla_watchlist import running_clocks
from deskpulse.sources.tables import EVENT_TIMES, HelpDeskTables
from deskpulse.sources.versions import micros, number_versions

#: Checks are numbered below this; hourly ones last for more than a century.
CHECKS = 2**20
HOUR = 3_600_000_000


def _known_rows(t: HelpDeskTables, first: int) -> dict[str, DataFrame]:
    """Rows that can move an SLA clock, once each, with the number of the check from which they count."""
    with_sla = t.raw("sla_policy_event").select("ticket_id").distinct()
    staff = t.staff_ids.withColumnRenamed("id", "user_id")
    rows = {}
    for table, happened in EVENT_TIMES.items():
        df = t.raw(table).join(with_sla, "ticket_id", "left_semi")
        if table == "ticket_field_history":
            df = df.where("field_name in ('status', 'priority')")
        if table == "ticket_comment":
            # The body plays no part; of several deliveries the latest counts, so all stay.
            df = df.join(staff, "user_id", "left_semi").withColumn("body", F.lit(""))
        else:
            df = df.groupBy(*[c for c in df.columns if c != "_synced_at"]).agg(F.min("_synced_at").alias("_synced_at"))
        known = F.unix_micros(F.greatest("_synced_at", happened))
        rows[table] = df.withColumn("__from", F.greatest(F.ceil((known - first) / HOUR), F.lit(0)))
    return rows


def alert_timetable(t: HelpDeskTables, first_check: str) -> DataFrame:
    """One row per run of hourly checks from ``first_check`` on at which an instance is overdue, as far as is known.

    An instance is overdue at a check if ``sla_watchlist`` at that time says so.
    ``breach_time`` is its deadline at the first check of the run, ``raised_at``;
    ``cleared_at`` is the first check after it, NULL if nothing known ends the run.
    Runs may begin in the future.  Rows that arrive later change nothing before
    their arrival.  A comment is taken to keep its ticket and author.
    """
    first = micros(first_check)

    def time_of(check: Column) -> Column:
        return F.timestamp_micros(F.lit(first) + check * HOUR)

    known, versions = number_versions(t, _known_rows(t, first), CHECKS)
    last_looks = versions.select(F.col("version_id").alias("ticket_id"), time_of(F.col("until") - 1).alias("last_look"))
    clocks = running_clocks(known, time_of(F.pmod("ticket_id", F.lit(CHECKS))), last_looks).where("breach_time is not null")
    clocks = clocks.withColumnRenamed("ticket_id", "version_id").join(versions, "version_id")
    # While agent work is paused, a calendar deadline moves on with the clock: it stays passed or stays ahead.
    moves = ~F.coalesce("business_hours", F.lit(False)) & (F.col("metric") == "agent_work_time") & F.col("status").isin("pending", "hold")
    after_deadline = F.floor((F.unix_micros("breach_time") - first) / HOUR) + 1
    overdue = (clocks.withColumn("on", F.greatest("version", after_deadline))
               .where((F.col("on") < F.col("until")) & (~F.coalesce(moves, F.lit(False)) | (F.col("on") == F.col("version")))))
    # An instance has at most one row per check here.
    in_turn = Window.partitionBy(*INSTANCE_KEY).orderBy("on")
    begins = F.coalesce(F.lag("until").over(in_turn) < F.col("on"), F.lit(True))
    runs = (overdue.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_turn))
            .groupBy(*INSTANCE_KEY, "run").agg(F.min(F.struct("on", "breach_time")).alias("raised"), F.max("until").alias("until")))
    return runs.select(*INSTANCE_KEY, time_of(F.col("raised.on")).alias("raised_at"), F.col("raised.breach_time").alias("breach_time"),
                       F.when(F.col("until") < CHECKS, time_of(F.col("until"))).alias("cleared_at"))


def alerts_until(timetable: DataFrame, check: Column) -> DataFrame:
    """The alerts raised up to a check, with only those clearings that had come by then."""
    return (timetable.where(F.col("raised_at") <= check)
            .withColumn("cleared_at", F.when(F.col("cleared_at") <= check, F.col("cleared_at"))))
