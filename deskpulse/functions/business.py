"""Business minutes of a span on a weekly schedule, in closed form.

A schedule is a set of weekly slots ``[start, end]`` in UTC minutes since
Sunday 00:00.  The business minutes of a span that starts ``offset`` minutes
into its week and lasts ``length`` minutes are defined week by week: for each
week ``n`` in ``0 .. (offset + length) div 10080`` the span covers
``[lo, hi]`` with ``lo = max(0, offset - 10080 n)`` and
``hi = min(offset + length - 10080 n, 10080)``; every slot with
``start <= hi`` and ``end >= lo`` adds ``min(hi, end) - max(lo, start)``.
The total is NULL when no week and slot qualify, and 0 when slots are only
touched at an edge.

Expanding every span into weeks and slots multiplies rows by weeks x slots.
Instead each schedule's slots are carried as one small array (clipped to the
week, since parts outside ``[0, 10080]`` never count) and the total is
computed with ``aggregate`` over that array: the first and last week are
partial, every week in between contributes the schedule's full weekly total.
The cost is constant per span, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecalc import WEEK_MINUTES


def schedule_slot_arrays(schedule: DataFrame) -> DataFrame:
    """One row per schedule id: ``slots`` (clipped to the week) and ``week_total``.

    Slots lying wholly outside the week can never qualify and are dropped;
    the rest are clipped to ``[0, 10080]``, which changes neither the
    qualification test nor any overlap within a week.
    """
    clipped = (schedule.dropDuplicates(["id", "start_time_utc", "end_time_utc"])
               .select(F.col("id").alias("schedule_id"),
                       F.greatest(F.col("start_time_utc"), F.lit(0)).alias("s"),
                       F.least(F.col("end_time_utc"), F.lit(WEEK_MINUTES)).alias("e")))
    usable = F.when(F.col("s") <= F.col("e"), F.struct("s", "e"))
    return (clipped.groupBy("schedule_id")
            .agg(F.filter(F.collect_list(usable), lambda x: x.isNotNull()).alias("slots"),
                 F.sum(F.when(F.col("s") <= F.col("e"), F.col("e") - F.col("s")).otherwise(0))
                 .cast("long").alias("week_total")))


def _overlap_sum_sql(slots: str, lo: str, hi: str) -> str:
    return (f"aggregate({slots}, CAST(0 AS BIGINT), (acc, x) -> acc + "
            f"greatest(CAST(0 AS BIGINT), least({hi}, x.e) - greatest({lo}, x.s)))")


def _touches_sql(slots: str, lo: str, hi: str) -> str:
    return f"exists({slots}, x -> x.s <= {hi} AND x.e >= {lo})"


def business_minutes_sql(offset: str, length: str, slots: str, week_total: str) -> str:
    """SQL text of the business minutes of a span, given column names (see module docstring)."""
    w = WEEK_MINUTES
    end = f"({offset} + {length})"
    weeks = f"CAST(floor({end} / {w}) AS BIGINT)"
    rest = f"({end} - {weeks} * {w})"
    first_hi = f"least({end}, CAST({w} AS BIGINT))"
    zero = "CAST(0 AS BIGINT)"
    total = (f"({_overlap_sum_sql(slots, offset, first_hi)} + greatest({weeks} - 1, {zero}) * {week_total} + "
             f"CASE WHEN {weeks} >= 1 THEN {_overlap_sum_sql(slots, zero, rest)} ELSE {zero} END)")
    touched = (f"({_touches_sql(slots, offset, first_hi)} OR ({weeks} >= 2 AND size({slots}) > 0) OR "
               f"({weeks} >= 1 AND {_touches_sql(slots, zero, rest)}))")
    return (f"CASE WHEN {slots} IS NOT NULL AND {offset} IS NOT NULL AND {length} IS NOT NULL AND {touched} "
            f"THEN {total} END")
