"""SLA instances, targets, pauses and deadlines.

An SLA *instance* is one ``(ticket_id, metric, instance_id)``.  Its start is
the earliest event of the instance; its target comes from the priority in
force at the start and the newest version of its policy.  Deadlines:

* **calendar** (``business_hours`` false or NULL): start + target minutes, plus
  the total paused minutes for ``agent_work_time``;
* **business hours**: minutes are counted from the start (truncated to the
  minute) inside the first schedule's dated opening hours, outside pause
  sessions; the deadline is the instant the count reaches the target.

The business-hours walk works on pieces: the first schedule's dated opening
hours over the look-ahead horizon, each minute counted once, cut at Sunday
week boundaries and by the pause sessions (joined per ticket, metric and
week).  Week totals and their running sum (one row per horizon week) find the
week in which the target is reached; only that week's pieces are ordered to
find the instant.  The full running balance (``sla_time_left``) uses the
chunked running sum, so a ticket with very many pauses still spreads over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.functions.ordered import ordered_steps
from deskpulse.functions.timecalc import (add_minutes, earlier_of_open, sunday_week_start,
                                          truncate_to_minute, truncated_minutes_between)
from deskpulse.operators.business_time import dated_slots_for_weeks, weekly_capacity
from deskpulse.operators.timelines import SOLVED, field_changes, first_schedule
from deskpulse.sources.tables import HelpDeskTables

PAUSABLE_METRICS = ("agent_work_time", "requester_wait_time")
REPLY_METRICS = ("first_reply_time", "next_reply_time")
INSTANCE_KEY = ["ticket_id", "metric", "instance_id"]


def sla_applications(sla_events: DataFrame) -> DataFrame:
    """When each instance started and under which policy; reply-time instances renamed.

    The policy is the smallest non-NULL policy id among the events at the
    start instant, NULL if all of them are NULL.
    """
    first = F.min(F.struct(F.col("time"), F.col("sla_policy_id").isNull().alias("no_policy"),
                           F.col("sla_policy_id")))
    starts = sla_events.groupBy("ticket_id", "metric", "instance_id").agg(first.alias("m"))
    renamed = (F.when((F.col("metric") == "reply_time") & (F.col("instance_id") == 1), F.lit("first_reply_time"))
               .when((F.col("metric") == "reply_time") & (F.col("instance_id") > 1), F.lit("next_reply_time"))
               .otherwise(F.col("metric")))
    return starts.select("ticket_id", renamed.alias("metric"), "instance_id",
                         F.col("m.sla_policy_id").alias("sla_policy_id"),
                         F.col("m.time").alias("sla_applied_at"))


def current_sla_targets(policy_history: DataFrame) -> DataFrame:
    """Latest version per (policy, metric, priority); ties at one instant: smallest target."""
    latest = F.max(F.struct(F.col("sla_policy_updated_at"), (-F.col("target")).alias("neg_target"),
                            F.col("business_hours"), F.col("target")))
    return (policy_history.groupBy("sla_policy_id", "metric", "priority").agg(latest.alias("m"))
            .select("sla_policy_id", "metric", "priority", F.col("m.business_hours").alias("business_hours"),
                    F.col("m.target").alias("target")))


def sla_policy_target_timeline(policy_history: DataFrame) -> DataFrame:
    """Validity interval of every target version (a slowly changing dimension).

    Versions of one key at one instant are ordered by target; all but the
    last get ``valid_to = valid_from``.
    """
    versions = policy_history.select("sla_policy_id", "metric", "priority", "sla_policy_updated_at",
                                     "target", "business_hours").distinct()
    w = Window.partitionBy("sla_policy_id", "metric", "priority").orderBy("sla_policy_updated_at", "target")
    return versions.select("sla_policy_id", "metric", "priority",
                           F.col("sla_policy_updated_at").alias("valid_from"),
                           F.lead("sla_policy_updated_at").over(w).alias("valid_to"),
                           "target", "business_hours")


def instances_with_priority(t: HelpDeskTables) -> DataFrame:
    """Applications with the priority in force at their start: that of the ticket's last change until then.

    Starts and priority changes form one sequence per ticket, along which the priority is
    carried forward, so no task pairs or holds all rows of a busy ticket.
    """
    starts = (sla_applications(t.sla_events).where("ticket_id is not null")
              .withColumns({"at": F.col("sla_applied_at"), "is_start": F.lit(True)}))
    changes = (field_changes(t.history, "priority").where("updated is not null")
               .select("ticket_id", F.col("updated").alias("at"), F.lit(False).alias("is_start"), "value",
                       F.struct("value").alias("change")))
    linked = ordered_steps(starts.unionByName(changes, allowMissingColumns=True), ["ticket_id"], ["at", "is_start", "value"],
                           filled={"in_force": "change"})
    return (linked.where(F.col("is_start") & F.col("in_force").isNotNull())
            .select("ticket_id", "metric", "instance_id", "sla_policy_id", "sla_applied_at", F.col("in_force.value").alias("priority")))


def sla_metric_by_ticket(t: HelpDeskTables) -> DataFrame:
    """Each instance with its priority's current target; instances lacking either are dropped."""
    targets = current_sla_targets(t.policy_history_dim)
    joined = instances_with_priority(t).join(targets, ["sla_policy_id", "metric", "priority"])
    return joined.select("ticket_id", "metric", "business_hours", "instance_id", "sla_applied_at",
                         "target", "sla_policy_id")


def sla_target_point_in_time(t: HelpDeskTables) -> DataFrame:
    """Each instance's target from the policy version in force at its start, against the newest."""
    versions = sla_policy_target_timeline(t.policy_history_dim).withColumnsRenamed(
        {"sla_policy_id": "__p", "metric": "__m", "priority": "__pr"})
    inst = instances_with_priority(t)
    cond = ((F.col("sla_policy_id") == F.col("__p")) & (F.col("metric") == F.col("__m"))
            & (F.col("priority") == F.col("__pr")) & (F.col("valid_from") <= F.col("sla_applied_at"))
            & (F.col("valid_to").isNull() | (F.col("sla_applied_at") < F.col("valid_to"))))
    dated = inst.join(versions, cond)
    current = current_sla_targets(t.policy_history_dim).select(
        "sla_policy_id", "metric", "priority", F.col("target").alias("current_target"))
    out = dated.join(current, ["sla_policy_id", "metric", "priority"], "left")
    return out.select("ticket_id", "metric", "instance_id", "sla_applied_at", "priority", "target",
                      "business_hours", "current_target",
                      (~F.col("target").eqNullSafe(F.col("current_target"))).alias("changed"))


def pause_sessions(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pause sessions of the ``wanted`` pairs of ticket and pausable metric.

    ``requester_wait_time`` pauses in 'pending'; ``agent_work_time`` in
    'pending', 'hold', and in a 'solved' that precedes the ticket's latest
    status other than solved or closed.  A session runs from its first paused
    change to the next unpaused one (NULL while still paused).
    """
    changes = (field_changes(history, "status").select("ticket_id", "value", "updated")
               .join(wanted, "ticket_id", "left_semi"))
    last_active = (changes.where(F.col("value").isNotNull() & ~F.col("value").isin(SOLVED, "closed"))
                   .groupBy("ticket_id").agg(F.max("updated").alias("__last_active")))
    v = F.col("value")
    agent_paused = (v.isin("pending", "hold")
                    | ((v == F.lit(SOLVED)) & (F.col("updated") < F.col("__last_active"))))
    per_metric = (changes.join(last_active, "ticket_id", "left")
                  .join(wanted, "ticket_id")
                  .withColumn("paused", F.coalesce(
                      F.when(F.col("metric") == "requester_wait_time", v == F.lit("pending"))
                      .otherwise(agent_paused), F.lit(False)))
                  .select("ticket_id", "metric", "value", "updated", "paused"))
    keys, order = ["ticket_id", "metric"], ["updated", "value"]
    linked = ordered_steps(per_metric, keys, order, preceding={"prev_paused": "paused"})
    prev_paused = F.coalesce(F.col("prev_paused"), F.lit(False))
    boundaries = linked.where(F.col("paused") != prev_paused).select(*keys, *order, "paused")
    paired = ordered_steps(boundaries, keys, order, following={"next_updated": "updated"})
    return paired.where(F.col("paused")).select(
        *keys, F.col("updated").alias("pause_time"), F.col("next_updated").alias("resume_time"))


def sla_pauses(t: HelpDeskTables, instances: DataFrame) -> DataFrame:
    """Pause sessions of the (ticket, metric) pairs that have a pausable SLA instance."""
    wanted = (instances.where(F.col("metric").isin(*PAUSABLE_METRICS))
              .select("ticket_id", "metric").distinct())
    return pause_sessions(t.history, wanted)


def sla_total_paused(pauses: DataFrame, as_of: str | Column) -> DataFrame:
    """Whole paused minutes (truncated) per ticket and metric; open sessions end at ``as_of``."""
    cutoff = F.to_timestamp(F.lit(as_of))
    end = F.least(F.coalesce(F.col("resume_time"), cutoff), cutoff)
    return (pauses.groupBy("ticket_id", "metric")
            .agg(F.sum(truncated_minutes_between("pause_time", end)).cast("long").alias("total_paused")))


def sla_horizon(instances: DataFrame, t: HelpDeskTables, total_paused: DataFrame) -> DataFrame:
    """Weeks of opening hours to look ahead: ``round((target + paused) / weekly) + 1``."""
    capacity = weekly_capacity(t.schedule_dim)
    firsts = first_schedule(t.ticket_schedule).select("ticket_id", "schedule_id")
    joined = (instances.join(firsts, "ticket_id").join(capacity, "schedule_id")
              .join(total_paused, ["ticket_id", "metric"], "left")
              .withColumn("total_paused", F.coalesce(F.col("total_paused"), F.lit(0).cast("long"))))
    ratio = F.try_divide((F.col("target") + F.col("total_paused")).cast("double"),
                         F.col("weekly_minutes").cast("double"))
    weeks = F.when(F.col("weekly_minutes") != 0, F.round(ratio).cast("long") + 1)
    return joined.select(*INSTANCE_KEY, "schedule_id", "weekly_minutes", "total_paused", weeks.alias("weeks"))


def active_intervals(pauses: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Unpaused intervals per (ticket, metric), to the minute; NULL bounds are open.

    Pairs without pauses get one interval open at both ends.
    """
    # Several pauses can begin in one minute, so they are put in order by the exact time.
    p = pauses.select("ticket_id", "metric", F.col("pause_time").alias("at"), truncate_to_minute("pause_time").alias("p"),
                      truncate_to_minute("resume_time").alias("r"))
    linked = ordered_steps(p, ["ticket_id", "metric"], ["at", "r"], preceding={"prev_r": "r"}, has_prev="prev_exists")
    # Before each pause: from the previous resume (or open) to the pause.
    before = linked.where(~F.col("prev_exists") | F.col("prev_r").isNotNull()).select(
        "ticket_id", "metric", F.col("prev_r").alias("active_start"), F.col("p").alias("active_end"))
    # After the last pause, if it resumed.
    last = (p.groupBy("ticket_id", "metric").agg(F.max(F.struct("at", "r")).alias("m"))
            .where(F.col("m.r").isNotNull())
            .select("ticket_id", "metric", F.col("m.r").alias("active_start"),
                    F.lit(None).cast("timestamp").alias("active_end")))
    unpaused = (keys_df.select("ticket_id", "metric").distinct()
                .join(p.select("ticket_id", "metric"), ["ticket_id", "metric"], "left_anti")
                .select("ticket_id", "metric", F.lit(None).cast("timestamp").alias("active_start"),
                        F.lit(None).cast("timestamp").alias("active_end")))
    return before.unionByName(last).unionByName(unpaused)


_WEEK_SECONDS = 7 * 86400
_FIRST_SUNDAY_SECONDS = 3 * 86400


def _week_index(ts):
    """Number of the Sunday-based UTC week holding ``ts`` (NULL stays NULL)."""
    return F.floor((F.unix_seconds(ts) - F.lit(_FIRST_SUNDAY_SECONDS)) / F.lit(_WEEK_SECONDS)).cast("long")


def _just_before(ts):
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(1))


def _by_week(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Cut each ``[start, end)`` at Sunday week boundaries: one row per week, bounds clipped."""
    exploded = df.withColumn(out, F.explode(F.sequence(_week_index(F.col(start)),
                                                       _week_index(_just_before(F.col(end))))))
    week_start = F.timestamp_seconds(F.col(out) * F.lit(_WEEK_SECONDS) + F.lit(_FIRST_SUNDAY_SECONDS))
    week_end = F.timestamp_seconds((F.col(out) + 1) * F.lit(_WEEK_SECONDS) + F.lit(_FIRST_SUNDAY_SECONDS))
    return exploded.withColumns({start: F.greatest(F.col(start), week_start), end: F.least(F.col(end), week_end)})


def active_pieces(t: HelpDeskTables, instances: DataFrame, horizon: DataFrame, pauses: DataFrame) -> DataFrame:
    """Opening-hour minutes each business-hours instance may count, cut into pieces.

    Dated slots of the instance's first schedule over its horizon, clipped to
    the start (truncated to the minute), cut at Sunday week boundaries and by
    the ticket and metric's pause sessions.  One row per piece with
    ``piece_start``, ``piece_end``, ``minutes`` and its week number ``week``.
    """
    biz = (instances.where(F.col("business_hours"))
           .join(horizon.select(*INSTANCE_KEY, "schedule_id", "weeks").where(F.col("weeks").isNotNull()),
                 INSTANCE_KEY)
           .withColumn("__start", truncate_to_minute("sla_applied_at")))
    weeks = (biz.withColumn("__n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("weeks"))))
             .withColumn("week_start", F.timestamp_seconds(
                 F.unix_seconds(sunday_week_start("__start")) + F.col("__n") * F.lit(7 * 86400))))
    slots = dated_slots_for_weeks(weeks.select("schedule_id", "week_start"), t.schedule_dim,
                                  t.time_zone_dim, t.daylight_dim)
    pieces = (weeks.join(slots, ["schedule_id", "week_start"])
              .select(*INSTANCE_KEY, "target", F.greatest("slot_start", "__start").alias("o_start"),
                      F.col("slot_end").alias("o_end"))
              .where(F.col("o_end") > F.col("o_start")))
    # Join opening-hour pieces with active intervals week by week: both are
    # cut at Sunday week boundaries and matched on (ticket, metric, week), so
    # a ticket with many pauses is never paired piece-by-interval as a whole.
    pieces_w = _by_week(pieces, "o_start", "o_end", "__wk")
    # Count each opening-hour minute once: slots of adjacent weeks can overlap
    # where a daylight-saving change moves one week's slots onto the other's.
    # Within an instance and week, each piece starts no earlier than the
    # latest end of the pieces before it (a window over one week's slots).
    earlier = (Window.partitionBy(*INSTANCE_KEY, "__wk").orderBy("o_start", "o_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces_w = (pieces_w.withColumn("o_start", F.greatest(F.col("o_start"),
                                                          F.coalesce(F.max("o_end").over(earlier), F.col("o_start"))))
                .where(F.col("o_end") > F.col("o_start")))
    span = pieces_w.groupBy("ticket_id", "metric").agg(F.min("__wk").alias("__lo"), F.max("__wk").alias("__hi"))
    active = active_intervals(pauses, biz).join(span, ["ticket_id", "metric"])
    first_wk = F.greatest(F.coalesce(_week_index(F.col("active_start")), F.col("__lo")), F.col("__lo"))
    last_wk = F.least(F.coalesce(_week_index(_just_before(F.col("active_end"))), F.col("__hi")), F.col("__hi"))
    active_w = (active.where(first_wk <= last_wk)
                .withColumn("__wk", F.explode(F.sequence(first_wk, last_wk)))
                .select(F.col("ticket_id").alias("__t"), F.col("metric").alias("__m"), F.col("__wk").alias("__awk"),
                        "active_start", "active_end"))
    cond = ((F.col("ticket_id") == F.col("__t")) & (F.col("metric") == F.col("__m"))
            & (F.col("__wk") == F.col("__awk"))
            & (F.col("active_start").isNull() | (F.col("active_start") < F.col("o_end")))
            & (F.col("active_end").isNull() | (F.col("active_end") > F.col("o_start"))))
    cut = pieces_w.join(active_w, cond).select(
        *INSTANCE_KEY, "target", F.col("__wk").alias("week"),
        F.when(F.col("active_start").isNull(), F.col("o_start"))
        .otherwise(F.greatest("o_start", "active_start")).alias("piece_start"),
        earlier_of_open(F.col("o_end"), F.col("active_end")).alias("piece_end"))
    return cut.where(F.col("piece_end") > F.col("piece_start")).withColumn(
        "minutes", truncated_minutes_between("piece_start", "piece_end"))


def sla_time_left(t: HelpDeskTables, instances: DataFrame, horizon: DataFrame,
                  pauses: DataFrame) -> DataFrame:
    """The business-hours ledger: active opening-hour pieces with the running balance.

    One row per piece of a business-hours instance: ``piece_start``,
    ``piece_end``, ``minutes`` and ``time_left`` (target minus minutes
    counted so far, including this piece).
    """
    pieces = active_pieces(t, instances, horizon, pauses)
    counted = ordered_steps(pieces, INSTANCE_KEY, ["piece_start"], totals={"__counted": "minutes"})
    return (counted.withColumn("time_left", F.col("target") - F.col("__counted"))
            .drop("__counted", "week"))


def business_breach_times(pieces: DataFrame) -> DataFrame:
    """Per instance, the instant the count of active minutes reaches the target (if it does).

    Week totals and their running sum (at most one row per horizon week)
    find the week in which the target is reached; only that week's pieces
    are then ordered, and the deadline lies ``count - target`` minutes before
    the end of the first piece where the count reaches the target.
    """
    weekly = pieces.groupBy(*INSTANCE_KEY, "week").agg(F.sum("minutes").alias("__wm"), F.max("target").alias("target"))
    by_week = Window.partitionBy(*INSTANCE_KEY).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    weekly = weekly.withColumn("__cum", F.sum("__wm").over(by_week))
    reached = (weekly.where(F.col("__cum") >= F.col("target")).groupBy(*INSTANCE_KEY)
               .agg(F.min(F.struct("week", (F.col("__cum") - F.col("__wm")).alias("before"))).alias("__hit"))
               .select(*INSTANCE_KEY, F.col("__hit.week").alias("week"), F.col("__hit.before").alias("__before")))
    inside = pieces.join(reached, [*INSTANCE_KEY, "week"])
    within = Window.partitionBy(*INSTANCE_KEY, "week").orderBy("piece_start").rowsBetween(Window.unboundedPreceding, 0)
    counted = inside.withColumn("__left", F.col("target") - F.col("__before") - F.sum("minutes").over(within))
    at = F.when(F.col("__left") <= 0, add_minutes("piece_end", F.col("__left")))
    return counted.groupBy(*INSTANCE_KEY).agg(F.min(at).alias("business_breach"))


def _no_pauses(t: HelpDeskTables) -> DataFrame:
    return t.spark.createDataFrame([], "ticket_id long, metric string, pause_time timestamp, resume_time timestamp")


def deadline_inputs(t: HelpDeskTables, as_of: str | Column, instances: DataFrame | None = None,
                    with_pauses: bool = True) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Instances, pause sessions, total paused minutes and horizons for the deadline steps.

    Instances and pause sessions feed several branches each, so they are
    written once (``materialize``) rather than recomputed per branch.
    """
    inst = materialize(instances if instances is not None else sla_metric_by_ticket(t), "sla_instances")
    pauses = materialize(sla_pauses(t, inst), "sla_pauses") if with_pauses else _no_pauses(t)
    paused = sla_total_paused(pauses, as_of)
    return inst, pauses, paused, sla_horizon(inst, t, paused)


def sla_balance(t: HelpDeskTables, as_of: str) -> DataFrame:
    """The running balance of business minutes per business-hours instance (see ``sla_time_left``)."""
    inst, pauses, _, horizon = deadline_inputs(t, as_of)
    return sla_time_left(t, inst, horizon, pauses)


def sla_response_time_targets(t: HelpDeskTables, as_of: str | Column, instances: DataFrame | None = None,
                              with_pauses: bool = True) -> DataFrame:
    """The deadline of every SLA instance, in business or calendar time.

    ``instances`` restricts the instances (default: all of
    ``sla_metric_by_ticket``); ``with_pauses=False`` skips the pause walk
    when none of them belongs to a pausable metric.
    """
    return deadlines(t, as_of, instances, with_pauses).drop("business_hours")


def deadlines(t: HelpDeskTables, as_of: str | Column, instances: DataFrame | None = None,
              with_pauses: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """``sla_response_time_targets`` with ``business_hours`` and the columns ``keep`` of ``instances``.

    ``as_of`` may be an expression of ``ticket_id``.
    """
    inst, pauses, paused, horizon = deadline_inputs(t, as_of, instances, with_pauses)
    breach = business_breach_times(active_pieces(t, inst, horizon, pauses))
    firsts = first_schedule(t.ticket_schedule).select("ticket_id", "schedule_id")
    out = (inst.join(firsts, "ticket_id", "left")
           .join(paused, ["ticket_id", "metric"], "left")
           .join(breach, INSTANCE_KEY, "left"))
    pause_extra = F.when(F.col("metric") == "agent_work_time",
                         F.coalesce(F.col("total_paused"), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))
    calendar = add_minutes("sla_applied_at", F.col("target") + pause_extra)
    breach_time = F.when(F.col("business_hours"), F.col("business_breach")).otherwise(calendar)
    return out.select("ticket_id", "metric", "instance_id", "sla_policy_id", "schedule_id",
                      F.col("sla_applied_at").alias("sla_start_time"), breach_time.alias("breach_time"),
                      "target", "business_hours", *keep)


def sla_instance_outcomes(t: HelpDeskTables, as_of: str, targets: DataFrame | None = None) -> DataFrame:
    """Reply-time instances: met, breached, running or without a deadline."""
    if targets is None:
        reply_instances = sla_metric_by_ticket(t).where(F.col("metric").isin(*REPLY_METRICS))
        targets = sla_response_time_targets(t, as_of, instances=reply_instances, with_pauses=False)
    reply = targets.where(F.col("metric").isin(*REPLY_METRICS))
    # The first staff reply at or after each start is filled backwards over one sequence per ticket,
    # so a ticket with many instances and replies is neither joined with itself nor held by one task.
    starts = reply.select(*INSTANCE_KEY, "sla_policy_id", "sla_start_time", "breach_time",
                          F.col("sla_start_time").alias("at"), F.lit(False).alias("is_reply"))
    staff_replies = (t.comment_events.where(F.col("public"))
                     .join(t.staff_ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
                     .select("ticket_id", F.col("created").alias("at"), F.lit(True).alias("is_reply"),
                             F.col("created").alias("replied")))
    out = ordered_steps(starts.unionByName(staff_replies, allowMissingColumns=True), ["ticket_id"], ["at", "is_reply"],
                        filled_back={"fulfilled_at": "replied"}).where(~F.col("is_reply"))
    cutoff = F.to_timestamp(F.lit(as_of))
    outcome = (F.when(F.col("breach_time").isNull(), F.lit("no_deadline"))
               .when(F.col("fulfilled_at") <= F.col("breach_time"), F.lit("met"))
               .when(F.col("fulfilled_at") > F.col("breach_time"), F.lit("breached"))
               .when(F.col("breach_time") < cutoff, F.lit("breached"))
               .otherwise(F.lit("running")))
    return out.select(*INSTANCE_KEY, "sla_policy_id", "sla_start_time", "breach_time", "fulfilled_at",
                      outcome.alias("outcome"))


def sla_attainment_by_policy_month(outcomes: DataFrame) -> DataFrame:
    """Share of reply-time instances met, per policy, metric and start month."""
    month = F.trunc(F.to_date("sla_start_time"), "month").alias("month")

    def count_of(name: str):
        return F.count(F.when(F.col("outcome") == name, F.lit(1))).alias(name)

    g = outcomes.groupBy("sla_policy_id", "metric", month).agg(
        F.count(F.lit(1)).alias("instances"), count_of("met"), count_of("breached"),
        count_of("running"), count_of("no_deadline"))
    denom = F.col("met") + F.col("breached")
    return g.withColumn("attainment", F.when(denom > 0, F.col("met").cast("double") / denom))
