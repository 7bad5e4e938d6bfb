"""Business time: weekly offsets, week splits, slot overlaps and dated slots.

``with_business_minutes`` is the workhorse every duration job uses: it adds
the business minutes of a span to each row with the closed form in
``deskpulse.functions.business``, joining each schedule's slot array (a
dimension of fixed size, broadcast behind a size check).

``week_spans``, ``split_by_week`` and ``slot_overlaps`` expose the same rule
step by step, one row per week and per slot, for inspection and audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.broadcast import bounded_broadcast
from deskpulse.functions.business import business_minutes_sql, schedule_slot_arrays
from deskpulse.functions.timecalc import (WEEK_MINUTES, minutes_between, sunday_week_start,
                                          week_offset_minutes)


def slot_arrays(schedule: DataFrame) -> DataFrame:
    """Per-schedule slot arrays, broadcast when proven small."""
    return bounded_broadcast(schedule_slot_arrays(schedule))


def with_business_minutes(df: DataFrame, start_col: str, minutes_col: str, schedule_col: str,
                          slots: DataFrame, out_col: str = "business_minutes") -> DataFrame:
    """Add the business minutes of the span ``[start, start + minutes]`` on ``schedule_col``.

    NULL when the schedule is NULL or unknown, or the span touches no slot.
    """
    s = slots.withColumnRenamed("schedule_id", "__sid")
    joined = (df.join(s, F.col(schedule_col) == F.col("__sid"), "left")
              .withColumn("__offset", week_offset_minutes(start_col)))
    expr = F.expr(business_minutes_sql("__offset", f"`{minutes_col}`", "slots", "week_total"))
    return joined.withColumn(out_col, expr).drop("__sid", "slots", "week_total", "__offset")


PIECE_KEY = ["ticket_id", "piece_start", "status", "schedule_id"]


def week_spans(pieces: DataFrame) -> DataFrame:
    """Each piece as an offset within its Sunday-based UTC week and a length, in minutes."""
    return pieces.select(*PIECE_KEY,
                         sunday_week_start("piece_start").alias("week_start"),
                         week_offset_minutes("piece_start").alias("offset_minutes"),
                         minutes_between("piece_start", "piece_end").alias("span_minutes"))


def split_by_week(spans: DataFrame) -> DataFrame:
    """One row per week a span touches, with its bounds ``lo``/``hi`` inside that week."""
    end = F.col("offset_minutes") + F.col("span_minutes")
    last = F.floor(end / F.lit(WEEK_MINUTES)).cast("long")
    exploded = spans.withColumn("week_number", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    shift = F.col("week_number") * F.lit(WEEK_MINUTES)
    return exploded.select(*PIECE_KEY, "week_number",
                           F.greatest(F.lit(0).cast("long"), F.col("offset_minutes") - shift).alias("lo"),
                           F.least(end - shift, F.lit(WEEK_MINUTES).cast("long")).alias("hi"))


def slot_overlaps(weeks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Overlap of each weekly part with each slot of its schedule (inclusive bounds)."""
    slots = bounded_broadcast(schedule.select(F.col("id").alias("__sid"),
                                              F.col("start_time_utc").alias("slot_start"),
                                              F.col("end_time_utc").alias("slot_end")).distinct())
    cond = ((F.col("schedule_id") == F.col("__sid")) & (F.col("slot_start") <= F.col("hi"))
            & (F.col("slot_end") >= F.col("lo")))
    return (weeks.join(slots, cond)
            .select(*PIECE_KEY, "week_number", "slot_start", "slot_end",
                    (F.least("hi", "slot_end") - F.greatest("lo", "slot_start")).alias("scheduled_minutes")))


def piece_business_minutes(pieces: DataFrame, schedule: DataFrame) -> DataFrame:
    """Calendar and business minutes of each status-and-schedule piece."""
    with_len = pieces.withColumn("calendar_minutes", minutes_between("piece_start", "piece_end"))
    out = with_business_minutes(with_len, "piece_start", "calendar_minutes", "schedule_id",
                                slot_arrays(schedule))
    return out.select(*PIECE_KEY, "calendar_minutes", "business_minutes")


def weekly_capacity(schedule: DataFrame) -> DataFrame:
    """Business minutes per week of each schedule, from its UTC slots as stored."""
    return (schedule.select("id", "start_time", "start_time_utc", "end_time_utc").distinct()
            .groupBy(F.col("id").alias("schedule_id"))
            .agg(F.sum(F.col("end_time_utc") - F.col("start_time_utc")).cast("long").alias("weekly_minutes")))


def week_offsets(weeks: DataFrame, time_zone: DataFrame, daylight_time: DataFrame) -> DataFrame:
    """UTC offset in hours for each (zone, week_start).

    The daylight offset applies when a daylight period of the zone contains
    the week start plus one day (bounds inclusive); otherwise the zone's
    standard offset.  Zones missing from ``time_zone`` get no row.
    """
    probe = F.col("week_start") + F.expr("INTERVAL 1 DAY")
    dst = daylight_time.select(F.col("time_zone").alias("__tz"), "daylight_start", "daylight_end",
                               "daylight_offset")
    with_std = weeks.join(time_zone, "time_zone")
    cond = ((F.col("time_zone") == F.col("__tz")) & (F.col("daylight_start") <= probe)
            & (F.col("daylight_end") >= probe))
    matched = with_std.join(dst, cond, "left")
    return (matched.groupBy("time_zone", "week_start")
            .agg(F.coalesce(F.max("daylight_offset"), F.first("standard_offset")).alias("offset_hours")))


def dated_slots_for_weeks(schedule_weeks: DataFrame, schedule: DataFrame, time_zone: DataFrame,
                          daylight_time: DataFrame) -> DataFrame:
    """Dated UTC slots for the given ``(schedule_id, week_start)`` pairs.

    Local slot minutes are shifted by the offset in force that week.
    """
    sched = schedule.select(F.col("id").alias("schedule_id"), "start_time", "end_time",
                            "time_zone").distinct()
    zones = schedule.select(F.col("id").alias("schedule_id"), "time_zone").distinct()
    weeks = schedule_weeks.select("schedule_id", "week_start").distinct().join(zones, "schedule_id")
    offsets = week_offsets(weeks.select("time_zone", "week_start").distinct(), time_zone, daylight_time)
    dated = weeks.join(offsets, ["time_zone", "week_start"]).join(sched, ["schedule_id", "time_zone"])
    base = F.unix_micros(F.col("week_start"))

    def local_to_utc(minutes):
        utc_minutes = minutes - F.lit(60.0) * F.col("offset_hours")
        return F.timestamp_micros(base + (utc_minutes * F.lit(60_000_000)).cast("long"))

    return dated.select("schedule_id", "week_start",
                        local_to_utc(F.col("start_time")).alias("slot_start"),
                        local_to_utc(F.col("end_time")).alias("slot_end"),
                        "offset_hours")


def dated_slots(schedule: DataFrame, time_zone: DataFrame, daylight_time: DataFrame,
                first_week: str, last_week: str) -> DataFrame:
    """Dated UTC opening hours of every schedule for the Sunday weeks ``first_week..last_week``."""
    weeks = (schedule.select(F.col("id").alias("schedule_id")).distinct()
             .withColumn("week_start", F.explode(F.sequence(
                 F.to_timestamp(F.lit(first_week)), F.to_timestamp(F.lit(last_week)),
                 F.expr("INTERVAL 7 DAYS")))))
    return dated_slots_for_weeks(weeks, schedule, time_zone, daylight_time)
