"""Analytical reports over the change log, comments and metrics.

Each report is a grouped aggregation, often after a timeline step.  Steps that
walk a ticket's or a user's rows in order use the chunked helpers of
``deskpulse.functions.ordered`` so that a very busy ticket or user is spread
over many tasks.  Exact medians come from value histograms (one row per
distinct value and group) rather than from collecting a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordered import ordered_steps
from deskpulse.functions.timecalc import minutes_between, month_start, utc_date
from deskpulse.operators.activity import reopen_counts
from deskpulse.operators.business_time import with_business_minutes
from deskpulse.operators.timelines import (SOLVED, field_changes, first_schedule, solve_milestones,
                                           status_timeline, status_transitions)
from deskpulse.sources.tables import HelpDeskTables

#: Rank of each priority value, lowest first.
PRIORITY_RANKS = {"low": 1, "normal": 2, "high": 3, "urgent": 4}

_INTEGER_TEXT = r"^-?[0-9]+$"


def integer_or_null(text: Column) -> Column:
    """Decimal integer text as a long; NULL for anything else (spaces, signs, overflow)."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def _staff_comments(t: HelpDeskTables) -> DataFrame:
    staff = t.staff_ids.select(F.col("id").alias("__staff"))
    joined = t.comment_events.join(staff, F.col("user_id") == F.col("__staff"), "left")
    return joined.withColumn("is_staff", F.col("__staff").isNotNull()).drop("__staff")


def staff_replies(t: HelpDeskTables) -> DataFrame:
    """Public comments (once per id) by users whose role is exactly 'agent' or 'admin'."""
    return (t.comment_events.where(F.col("public"))
            .join(t.staff_ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi"))


# Transitions and cycles -----------------------------------------------------------------------

def status_transition_matrix(t: HelpDeskTables) -> DataFrame:
    """How often tickets move from each status to each other status (NULL = first change)."""
    return (status_transitions(t.history).groupBy("prev_status", "status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("ticket_id").alias("tickets")))


def group_handoff_matrix(t: HelpDeskTables) -> DataFrame:
    """Transfers between support groups: consecutive group changes with two different integer values."""
    changes = field_changes(t.history, "group_id")
    linked = ordered_steps(changes, ["ticket_id"], ["updated", "value"], preceding={"prev_value": "value"})
    pairs = linked.select("ticket_id", integer_or_null(F.col("prev_value")).alias("from_group"),
                          integer_or_null(F.col("value")).alias("to_group"))
    handoffs = pairs.where(F.col("from_group").isNotNull() & F.col("to_group").isNotNull()
                           & (F.col("from_group") != F.col("to_group")))
    return (handoffs.groupBy("from_group", "to_group")
            .agg(F.count(F.lit(1)).alias("handoffs"), F.countDistinct("ticket_id").alias("tickets")))


def solve_reopen_cycles(t: HelpDeskTables) -> DataFrame:
    """Each run of consecutive 'solved' status changes, and what followed it."""
    changes = field_changes(t.history, "status")
    keys, order = ["ticket_id"], ["updated", "value"]
    both = ordered_steps(changes, keys, order, preceding={"prev_value": "value"},
                         following={"next_value": "value", "next_updated": "updated"})
    solved = F.coalesce(F.col("value") == F.lit(SOLVED), F.lit(False))
    prev_solved = F.coalesce(F.col("prev_value") == F.lit(SOLVED), F.lit(False))
    next_solved = F.coalesce(F.col("next_value") == F.lit(SOLVED), F.lit(False))
    bounds = (both.where(solved & (~prev_solved | ~next_solved))
              .select(*keys, *order, (~prev_solved).alias("starts"), (~next_solved).alias("ends"),
                      F.col("next_value").alias("after_value"),
                      F.col("next_updated").alias("after_at")))
    paired = ordered_steps(bounds, keys, order, following={"end_after_value": "after_value", "end_after_at": "after_at"})
    runs = paired.where(F.col("starts")).select(
        "ticket_id", F.col("updated").alias("solved_at"),
        F.when(F.col("ends"), F.col("after_value")).otherwise(F.col("end_after_value")).alias("next_status"),
        F.when(F.col("ends"), F.col("after_at")).otherwise(F.col("end_after_at")).alias("next_at"))
    numbered = ordered_steps(runs, ["ticket_id"], ["solved_at"], number="cycle_number")
    return numbered.select("ticket_id", "cycle_number", "solved_at", "next_status", "next_at",
                           F.coalesce(F.col("next_status") == F.lit("open"), F.lit(False)).alias("reopened"))


def priority_escalations(t: HelpDeskTables) -> DataFrame:
    """Rises and falls between consecutive ranked priorities, and the highest ever set."""
    changes = field_changes(t.history, "priority")
    rank_map = F.create_map(*[x for k, v in PRIORITY_RANKS.items() for x in (F.lit(k), F.lit(v))])
    linked = ordered_steps(changes, ["ticket_id"], ["updated", "value"], preceding={"prev_value": "value"})
    ranked = linked.select("ticket_id", "value", rank_map[F.col("value")].alias("r"),
                           rank_map[F.col("prev_value")].alias("pr"))
    both = F.col("r").isNotNull() & F.col("pr").isNotNull()
    agg = ranked.groupBy("ticket_id").agg(
        F.count(F.when(both & (F.col("r") > F.col("pr")), F.lit(1))).alias("escalations"),
        F.count(F.when(both & (F.col("r") < F.col("pr")), F.lit(1))).alias("de_escalations"),
        F.max(F.when(F.col("r").isNotNull(), F.struct("r", "value"))).alias("top"))
    return agg.select("ticket_id", "escalations", "de_escalations", F.col("top.value").alias("max_priority"))


# Time in states ---------------------------------------------------------------------------------

def status_time_by_group(t: HelpDeskTables, as_of: str) -> DataFrame:
    """Calendar minutes tickets spent in each status while owned by each group.

    Status and group changes are merged into one ordered stream per ticket;
    the status and group in force are carried forward, and each event holds
    until the next one (the last until ``as_of``).  This is linear in the
    number of changes, instead of pairing every status interval with every
    group interval of the ticket.
    """
    changes = field_changes(t.history).where(F.col("field_name").isin("status", "group_id"))
    events = changes.select(
        "ticket_id", "updated", "field_name", "value",
        F.when(F.col("field_name") == "status", F.struct(F.col("value").alias("v"))).alias("st"),
        F.when(F.col("field_name") == "group_id", F.struct(integer_or_null(F.col("value")).alias("v"))).alias("gr"))
    linked = ordered_steps(events, ["ticket_id"], ["updated", "field_name", "value"],
                           filled={"cur_st": "st", "cur_gr": "gr"}, following={"next_updated": "updated"})
    end = F.coalesce(F.col("next_updated"), F.to_timestamp(F.lit(as_of)))
    spans = (linked.where(F.col("cur_st").isNotNull() & F.col("cur_gr").isNotNull())
             .select("ticket_id", F.col("cur_gr.v").alias("group_id"), F.col("cur_st.v").alias("status"),
                     (F.unix_micros(end) - F.unix_micros("updated")).alias("micros"))
             .where(F.col("micros") > 0))
    return (spans.groupBy("group_id", "status")
            .agg((F.sum("micros") / F.lit(60_000_000.0)).alias("minutes"),
                 F.countDistinct("ticket_id").alias("tickets")))


def daily_status_backlog(t: HelpDeskTables, first_day: str, last_day: str, as_of: str) -> DataFrame:
    """Tickets in each status at the end of each UTC day from ``first_day`` to ``last_day``.

    A status interval ``[start, end)`` covers the end of day ``d`` when
    ``start < d + 1 <= end``, i.e. for days ``to_date(start) .. to_date(end) - 1``.
    Each interval adds +1 on its first covered day and -1 after its last,
    and a running sum over the day calendar gives the counts, so the work is
    linear in intervals, not in interval-days.
    """
    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    tl = status_timeline(t.history, as_of)
    covered = tl.select("status",
                        F.greatest(utc_date("start_time"), first).alias("d0"),
                        F.least(F.date_sub(utc_date("end_time"), 1), last).alias("d1"))
    covered = covered.where(F.col("d0") <= F.col("d1"))
    deltas = (covered.select("status", F.col("d0").alias("day"), F.lit(1).alias("delta"))
              .unionByName(covered.select("status", F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta")))
              .groupBy("status", "day").agg(F.sum("delta").alias("delta")))
    grid = deltas.select("status").distinct().select("status", F.explode(F.sequence(first, last)).alias("day"))
    w = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = deltas.select(F.col("status").alias("__s"), F.col("day").alias("__d"), "delta")
    cond = F.col("status").eqNullSafe(F.col("__s")) & (F.col("day") == F.col("__d"))
    counts = (grid.join(d, cond, "left")
              .withColumn("tickets", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("long")))
    return counts.where(F.col("tickets") > 0).select("day", "status", "tickets")


def open_ticket_aging(t: HelpDeskTables, as_of: str) -> DataFrame:
    """Tickets whose latest status is not 'solved' or 'closed', with age and age bucket."""
    last = (field_changes(t.history, "status").groupBy("ticket_id")
            .agg(F.max(F.struct("updated", "value")).alias("m"))
            .select("ticket_id", F.col("m.value").alias("status")))
    open_now = last.where(~F.col("status").isin(SOLVED, "closed"))
    age = minutes_between(F.col("created_at"), F.to_timestamp(F.lit(as_of)))
    out = (t.ticket.select(F.col("id").alias("ticket_id"), "created_at").join(open_now, "ticket_id")
           .withColumn("age_minutes", age))
    bucket = (F.when(F.col("age_minutes") < 1440, "under_1d").when(F.col("age_minutes") < 10080, "under_7d")
              .when(F.col("age_minutes") < 43200, "under_30d").otherwise("older"))
    return out.select("ticket_id", "status", "age_minutes", bucket.alias("bucket"))


def ticket_state_as_of(t: HelpDeskTables, at: str) -> DataFrame:
    """Each ticket's status, priority, assignee and group as they stood at ``at``."""
    cutoff = F.to_timestamp(F.lit(at))
    fields = ["status", "priority", "assignee_id", "group_id"]
    last = (field_changes(t.history).where(F.col("field_name").isin(*fields) & (F.col("updated") <= cutoff))
            .groupBy("ticket_id")
            .agg(*[F.max(F.when(F.col("field_name") == f, F.struct("updated", "value"))).alias(f) for f in fields]))
    tickets = t.ticket.where(F.col("created_at") <= cutoff).select(F.col("id").alias("ticket_id"))
    out = tickets.join(last, "ticket_id", "left")
    return out.select("ticket_id", F.col("status.value").alias("status"), F.col("priority.value").alias("priority"),
                      integer_or_null(F.col("assignee_id.value")).alias("assignee_id"),
                      integer_or_null(F.col("group_id.value")).alias("group_id"))


# Comments and staff ------------------------------------------------------------------------------

def comment_response_intervals(t: HelpDeskTables) -> DataFrame:
    """Each requester comment with the next public staff reply strictly after it.

    Requester comments and staff replies are merged into one ordered stream
    per ticket; the next reply is filled backwards.  At one instant replies
    sort before comments, so a reply at the same instant does not count.
    """
    requester = t.ticket.select(F.col("id").alias("ticket_id"), F.col("requester_id"))
    comments = t.comment_events.join(requester, "ticket_id", "left")
    asks = comments.where(F.col("user_id") == F.col("requester_id")).select(
        "ticket_id", F.col("id").alias("comment_id"), "created", F.lit(1).alias("kind"),
        F.lit(None).cast("timestamp").alias("reply_at"))
    replies = staff_replies(t).select("ticket_id", F.col("id").alias("comment_id"), "created",
                                      F.lit(0).alias("kind"), F.col("created").alias("reply_at"))
    stream = asks.unionByName(replies)
    filled = ordered_steps(stream, ["ticket_id"], ["created", "kind", "comment_id"], filled_back={"replied_at": "reply_at"})
    out = filled.where(F.col("kind") == 1)
    return out.select("comment_id", "ticket_id", "created", "replied_at",
                      F.when(F.col("replied_at").isNotNull(), minutes_between("created", "replied_at"))
                      .alias("wait_minutes"))


def comment_wait_business_minutes(t: HelpDeskTables) -> DataFrame:
    """Business minutes of each answered requester wait, on the ticket's first schedule."""
    waits = comment_response_intervals(t).where(F.col("replied_at").isNotNull())
    sched = first_schedule(t.ticket_schedule).select("ticket_id", "schedule_id")
    joined = waits.join(sched, "ticket_id", "left")
    out = with_business_minutes(joined, "created", "wait_minutes", "schedule_id", t.slot_arrays,
                                "business_minutes")
    return out.select("comment_id", "ticket_id", "schedule_id", "wait_minutes", "business_minutes")


def agent_daily_activity(t: HelpDeskTables) -> DataFrame:
    """Per staff member and UTC day: changes, status changes, solves, public replies, private notes."""
    staff = t.staff_ids.withColumnRenamed("id", "user_id")
    changes = (t.history.join(staff, "user_id", "left_semi")
               .select("user_id", utc_date("updated").alias("day"),
                       F.lit(1).alias("c"), (F.col("field_name") == "status").cast("int").alias("s"),
                       ((F.col("field_name") == "status") & (F.col("value") == SOLVED)).cast("int").alias("v"),
                       F.lit(0).alias("pub"), F.lit(0).alias("priv")))
    notes = (t.comment_events.join(staff, "user_id", "left_semi")
             .select("user_id", utc_date("created").alias("day"), F.lit(0).alias("c"), F.lit(0).alias("s"),
                     F.lit(0).alias("v"), F.coalesce(F.col("public").cast("int"), F.lit(0)).alias("pub"),
                     F.coalesce((~F.col("public")).cast("int"), F.lit(0)).alias("priv")))
    both = changes.unionByName(notes)
    return both.groupBy("user_id", "day").agg(
        F.sum("c").cast("long").alias("changes"), F.sum(F.coalesce(F.col("s"), F.lit(0))).cast("long").alias("status_changes"),
        F.sum(F.coalesce(F.col("v"), F.lit(0))).cast("long").alias("solves"),
        F.sum("pub").cast("long").alias("public_replies"), F.sum("priv").cast("long").alias("private_notes"))


def agent_activity_sessions(t: HelpDeskTables, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per staff member: events more than ``gap_minutes`` apart start a new session."""
    staff = t.staff_ids.withColumnRenamed("id", "user_id")
    events = (t.history.join(staff, "user_id", "left_semi").select("user_id", "ticket_id", F.col("updated").alias("at"))
              .unionByName(t.comment_events.join(staff, "user_id", "left_semi")
                           .select("user_id", "ticket_id", F.col("created").alias("at"))))
    events = events.withColumn("__rid", F.monotonically_increasing_id())
    keys, order = ["user_id"], ["at", "ticket_id", "__rid"]
    linked = ordered_steps(events, keys, order, preceding={"prev_at": "at"}, has_prev="prev_exists")
    gap = F.unix_micros("at") - F.unix_micros("prev_at")
    starts = linked.withColumn("__start", F.when(~F.col("prev_exists") | (gap > gap_minutes * 60_000_000),
                                                 F.col("at")))
    sessions = ordered_steps(starts, keys, order, filled={"session_start": "__start"})
    return (sessions.groupBy("user_id", "session_start")
            .agg(F.max("at").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.countDistinct("ticket_id").alias("tickets")))


def comment_volume_by_hour_of_week(t: HelpDeskTables) -> DataFrame:
    """Comments by UTC weekday (1 = Sunday) and hour, split by staff, requester and other authors."""
    requester = t.ticket.select(F.col("id").alias("ticket_id"), "requester_id")
    c = _staff_comments(t).join(requester, "ticket_id", "left")
    kind = (F.when(F.col("is_staff"), "staff").when(F.col("user_id") == F.col("requester_id"), "requester")
            .otherwise("other"))
    return (c.select(F.dayofweek("created").alias("weekday"), F.hour("created").alias("hour"),
                     kind.alias("author_kind"), "ticket_id")
            .groupBy("weekday", "hour", "author_kind")
            .agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("ticket_id").alias("tickets")))


def top_agents_by_replies_monthly(t: HelpDeskTables, top: int = 10) -> DataFrame:
    """The ``top`` staff members by public replies in each UTC month."""
    per_user = (staff_replies(t).groupBy(month_start("created").alias("month"), "user_id")
                .agg(F.count(F.lit(1)).alias("replies"), F.countDistinct("ticket_id").alias("tickets")))
    w = Window.partitionBy("month").orderBy(F.desc("replies"), F.asc("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "user_id", "replies", "tickets")


def first_contact_resolution(t: HelpDeskTables) -> DataFrame:
    """Solved tickets resolved with at most one public staff reply and no reopen."""
    solved = solve_milestones(t.history).select("ticket_id", "first_solved_at")
    tickets = t.ticket.select(F.col("id").alias("ticket_id")).join(solved, "ticket_id")
    replies = (staff_replies(t).select("ticket_id", "created").join(solved, "ticket_id")
               .where(F.col("created") <= F.col("first_solved_at"))
               .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("public_replies")))
    out = (tickets.join(replies, "ticket_id", "left").join(reopen_counts(t.history), "ticket_id", "left")
           .select("ticket_id", "first_solved_at",
                   F.coalesce("public_replies", F.lit(0)).cast("long").alias("public_replies"),
                   F.coalesce("reopens", F.lit(0)).cast("long").alias("reopens")))
    return out.withColumn("one_touch", (F.col("public_replies") <= 1) & (F.col("reopens") == 0))


# Event log ------------------------------------------------------------------------------------------

def ticket_lifecycle_log(t: HelpDeskTables) -> DataFrame:
    """One ordered log per ticket merging changes, comments, schedule assignments and SLA events."""
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    changes = t.raw("ticket_field_history").select(
        "ticket_id", "field_name", "value", "updated", "user_id").distinct().select(
        "ticket_id", F.col("updated").alias("event_time"), F.lit("change").alias("event_type"),
        F.col("field_name").alias("name"), "value", F.col("user_id").alias("actor_id"))
    comments = t.comment_events.select(
        "ticket_id", F.col("created").alias("event_time"), F.lit("comment").alias("event_type"),
        F.when(F.col("public"), "public").when(~F.col("public"), "private").alias("name"),
        F.col("id").cast("string").alias("value"), F.col("user_id").alias("actor_id"))
    schedules = t.ticket_schedule.select(
        "ticket_id", F.col("created_at").alias("event_time"), F.lit("schedule").alias("event_type"),
        none_s.alias("name"), F.col("schedule_id").cast("string").alias("value"), none_l.alias("actor_id"))
    slas = t.sla_events.select(
        "ticket_id", F.col("time").alias("event_time"), F.lit("sla").alias("event_type"),
        F.col("metric").alias("name"), F.col("instance_id").cast("string").alias("value"), none_l.alias("actor_id"))
    events = changes.unionByName(comments).unionByName(schedules).unionByName(slas)
    numbered = ordered_steps(events, ["ticket_id"], ["event_time", "event_type", "name", "value", "actor_id"], number="seq")
    return numbered.select("ticket_id", "seq", "event_time", "event_type", "name", "value", "actor_id")


# Roll-ups of the wide metrics ------------------------------------------------------------------------

def exact_lower_median(df: DataFrame, group_cols: list[str], value: str, out: str) -> DataFrame:
    """Per group, the value at position ceil(n / 2) of its ascending non-NULL values.

    Computed from a histogram (one row per group and distinct value) and a
    running count, so no group's values are ever collected into one row.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*group_cols, value)
            .agg(F.count(F.lit(1)).alias("__n")))
    w_total = Window.partitionBy(*group_cols)
    w_run = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("__total", F.sum("__n").over(w_total))
              .withColumn("__cum", F.sum("__n").over(w_run)))
    target = F.ceil(F.col("__total") / F.lit(2.0))
    return (ranked.where(F.col("__cum") >= target).groupBy(*group_cols)
            .agg(F.min(value).alias(out)))


def monthly_ticket_kpis(metrics_single: DataFrame, ticket: DataFrame) -> DataFrame:
    """Monthly volume, solves, lower-median reply and full-resolution minutes, and reopen share."""
    created = ticket.select(F.col("id").alias("ticket_id"), "created_at")
    base = metrics_single.join(created, "ticket_id").withColumn("month", month_start("created_at"))
    counts = base.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("solved_at").alias("solved_tickets"),
        (F.count(F.when(F.col("reopens") > 0, F.lit(1))) / F.count(F.lit(1))).alias("reopened_share"))
    reply = exact_lower_median(base, ["month"], "reply_time_in_calendar_minutes", "median_reply_minutes")
    full = exact_lower_median(base, ["month"], "full_resolution_time_in_calendar_minutes",
                              "median_full_resolution_minutes")
    out = counts.join(reply, "month", "left").join(full, "month", "left")
    return out.select("month", "tickets", "solved_tickets", "median_reply_minutes",
                      "median_full_resolution_minutes", "reopened_share")


def ticket_metrics_by_group_month(metrics_multi: DataFrame, ticket: DataFrame) -> DataFrame:
    """Wide metrics rolled up by the ticket's current group and creation month."""
    base = metrics_multi.join(ticket.select(F.col("id").alias("ticket_id"), "group_id", "created_at"), "ticket_id")
    return base.groupBy("group_id", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("reopens").cast("long").alias("reopens"),
        F.sum("replies").cast("long").alias("replies"),
        F.avg("reply_time_in_business_minutes").alias("avg_reply_business_minutes"),
        F.sum("requester_wait_time_in_business_minutes").cast("long").alias("total_requester_wait_business_minutes"))


def ticket_metrics_mode_diff(single: DataFrame, multi: DataFrame, columns: list[str]) -> DataFrame:
    """Per ticket and duration column, where the two modes disagree (NULL-safely)."""
    s = single.select("ticket_id", *[F.col(c).alias(f"s__{c}") for c in columns])
    m = multi.select("ticket_id", *[F.col(c).alias(f"m__{c}") for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("metric_column"), F.col(f"s__{c}").alias("single_value"),
                                         F.col(f"m__{c}").alias("multi_value")) for c in columns]))
    long = s.join(m, "ticket_id", "full").select("ticket_id", pairs.alias("p")).select("ticket_id", "p.*")
    return long.where(~F.col("single_value").eqNullSafe(F.col("multi_value")))


# Approximate statistics ----------------------------------------------------------------------------

def approx_distinct_requesters_monthly(ticket: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Tickets and an estimate of distinct requesters per creation month (HyperLogLog++)."""
    return ticket.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.greatest(F.approx_count_distinct("requester_id", rsd=relative_error), F.lit(1)).cast("long")
        .alias("requesters"))


def approx_quantiles(values: DataFrame, group_col: str, value: str, count_name: str,
                     quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (Greenwald-Khanna sketches) per group."""
    v = values.where(F.col(value).isNotNull())
    return v.groupBy(group_col).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.percentile_approx(value, q, accuracy).cast("long").alias(name) for name, q in quantiles.items()])
