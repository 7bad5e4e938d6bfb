"""End-to-end jobs: each reads the help-desk tables at ``location`` and returns a DataFrame.

``location`` is a folder of Parquet tables or a catalog namespace.  Jobs that
depend on an evaluation time take ``as_of`` (default: the session's
``deskpulse.as_of`` setting, else the current time).
Nothing here collects data to the driver; every result is a lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import business_time as BT
from deskpulse.operators import durations as D
from deskpulse.operators import sla as S
from deskpulse.operators import reports as R
from deskpulse.operators import timelines as TL
from deskpulse.operators import group_backlog, month_close, sla_ledger, workload
from deskpulse.operators import sla_watchlist as watch
from deskpulse.operators.activity import ticket_activity_metrics as _activity
from deskpulse.operators.breach_risk import first_reply_breach_risk
from deskpulse.operators.volume_forecast import forecast_daily_volume
from deskpulse.plans.ticket_metrics import DURATION_COLUMNS, duration_views, ticket_metrics
from deskpulse.session import WATCH_SETTING, evaluation_time, warehouse_root
from deskpulse.sources import incremental as INC
from deskpulse.sources import partitions
from deskpulse.sources import quality as Q
from deskpulse.sources.schemas import TABLE_NAMES
from deskpulse.sources.store import TableStore, source_tag
from deskpulse.sources.tables import load_tables

#: Default week range of the dated opening-hours calendar (Sundays, inclusive).
DEFAULT_FIRST_WEEK = "2023-12-31 00:00:00"
DEFAULT_LAST_WEEK = "2025-02-02 00:00:00"


def _t(spark: SparkSession, location: str):
    return load_tables(spark, location)


def _view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` (replacing any earlier one) and return it."""
    df.createOrReplaceTempView(name)
    return df


# Timelines and milestones -------------------------------------------------------------

def status_timeline(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Consecutive status intervals per ticket, the last closed at the evaluation time."""
    return TL.status_timeline(_t(spark, location).history, evaluation_time(spark, as_of))


def schedule_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Schedule assignment intervals per ticket; the last stays open."""
    return TL.schedule_timeline(_t(spark, location).ticket_schedule)


def priority_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Priority intervals per ticket; the last stays open."""
    return TL.priority_timeline(_t(spark, location).history)


def field_value_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of every field of every ticket."""
    return TL.field_value_timeline(_t(spark, location).history)


def status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Each status change with the status it replaced."""
    return TL.status_transitions(_t(spark, location).history)


def first_reply_at(spark: SparkSession, location: str) -> DataFrame:
    """When each ticket first got a public staff reply."""
    t = _t(spark, location)
    return TL.first_reply_at(t.comment_events, t.staff_ids)


def solve_milestones(spark: SparkSession, location: str) -> DataFrame:
    """First and last solve per ticket."""
    return TL.solve_milestones(_t(spark, location).history)


def schedule_as_of(spark: SparkSession, location: str) -> DataFrame:
    """The schedule assigned most recently strictly before each ticket's first staff reply."""
    t = _t(spark, location)
    anchors = TL.first_reply_at(t.comment_events, t.staff_ids)
    return TL.schedule_as_of(t.ticket_schedule, anchors, "responded_at")


def first_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Each ticket's earliest schedule assignment."""
    return TL.first_schedule(_t(spark, location).ticket_schedule)


def schedule_segments(spark: SparkSession, location: str) -> DataFrame:
    """Schedule assignments cut at the first solve, in calendar minutes."""
    t = _t(spark, location)
    stops = TL.solve_milestones(t.history)
    return TL.schedule_segments(TL.schedule_timeline(t.ticket_schedule), stops, "first_solved_at")


def _pieces(spark: SparkSession, location: str, as_of: str | None) -> DataFrame:
    t = _t(spark, location)
    return TL.status_schedule_intervals(t.history, t.ticket_schedule, evaluation_time(spark, as_of))


def status_schedule_intervals(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Status intervals intersected with schedule assignment intervals."""
    return _pieces(spark, location, as_of)


# Business time ---------------------------------------------------------------------

def week_spans(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Each status-and-schedule piece as a week offset and a length in minutes."""
    return BT.week_spans(_pieces(spark, location, as_of))


def split_by_week(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Each piece split into one part per touched week."""
    return BT.split_by_week(BT.week_spans(_pieces(spark, location, as_of)))


def slot_overlaps(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Overlap of each weekly part of each piece with each slot of its schedule."""
    weeks = BT.split_by_week(BT.week_spans(_pieces(spark, location, as_of)))
    return BT.slot_overlaps(weeks, _t(spark, location).schedule)


def business_minutes(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Calendar and business minutes of each status-and-schedule piece."""
    return BT.piece_business_minutes(_pieces(spark, location, as_of), _t(spark, location).schedule)


def weekly_capacity(spark: SparkSession, location: str) -> DataFrame:
    """Business minutes per week of each schedule."""
    return BT.weekly_capacity(_t(spark, location).schedule)


def dated_slots(spark: SparkSession, location: str, first_week: str = DEFAULT_FIRST_WEEK,
                last_week: str = DEFAULT_LAST_WEEK) -> DataFrame:
    """Dated UTC opening hours of every schedule for a range of Sunday weeks."""
    t = _t(spark, location)
    return BT.dated_slots(t.schedule, t.time_zone_dim, t.daylight_dim, first_week, last_week)


# Durations -------------------------------------------------------------------------

def reply_time_single(spark: SparkSession, location: str) -> DataFrame:
    """Creation to first staff reply, on the schedule in force before the reply."""
    return D.reply_time_single(_t(spark, location))


def first_resolution_time_single(spark: SparkSession, location: str) -> DataFrame:
    """Creation to first solve, on the schedule in force before it."""
    return D.first_resolution_time_single(_t(spark, location))


def full_resolution_time_single(spark: SparkSession, location: str) -> DataFrame:
    """Creation to last solve, on the schedule in force before it."""
    return D.full_resolution_time_single(_t(spark, location))


def wait_times_single(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Agent-wait, requester-wait and on-hold time on the schedule before the last solve."""
    return D.wait_times_single(_t(spark, location), evaluation_time(spark, as_of))


def reply_time_multi(spark: SparkSession, location: str) -> DataFrame:
    """Time to first staff reply, split over every schedule the ticket had."""
    return _view(D.reply_time_multi(_t(spark, location)), "reply_time")


def first_resolution_time_multi(spark: SparkSession, location: str) -> DataFrame:
    """Time to first solve, split over every schedule; solved tickets only."""
    return _view(D.first_resolution_time_multi(_t(spark, location)), "first_resolution_time")


def full_resolution_time_multi(spark: SparkSession, location: str) -> DataFrame:
    """Time to last solve, split over every schedule; solved tickets only."""
    return _view(D.full_resolution_time_multi(_t(spark, location)), "full_resolution_time")


def wait_times_multi(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Wait times with each status piece on the schedule in force then."""
    return _view(D.wait_times_multi(_t(spark, location), evaluation_time(spark, as_of)), "wait_times")


# Activity and wide metrics -----------------------------------------------------------

def ticket_activity_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Hand-offs, reopens, staff replies and milestone times per ticket."""
    return _activity(_t(spark, location))


def _store(spark: SparkSession, location: str, root: str | None) -> TableStore:
    """The result store of a source: ``root``, or a folder per source in the warehouse."""
    if root:
        return TableStore(spark, root)
    return TableStore(spark, f"{warehouse_root(spark)}/{source_tag(location)}")


def ticket_metrics_single(spark: SparkSession, location: str, as_of: str | None = None,
                          store_root: str | None = None) -> DataFrame:
    """The wide 24-column metrics table in single-schedule mode, stored and published as ``ticket_metrics``."""
    df = ticket_metrics(_t(spark, location), "single", evaluation_time(spark, as_of))
    return _store(spark, location, store_root).publish(df, "ticket_metrics_single", view="ticket_metrics")


def ticket_metrics_multi(spark: SparkSession, location: str, as_of: str | None = None,
                         store_root: str | None = None) -> DataFrame:
    """The wide 24-column metrics table in multi-schedule mode, stored and published as ``ticket_metrics``."""
    df = ticket_metrics(_t(spark, location), "multi", evaluation_time(spark, as_of))
    return _store(spark, location, store_root).publish(df, "ticket_metrics_multi", view="ticket_metrics")


# SLA -------------------------------------------------------------------------------

def sla_applications(spark: SparkSession, location: str) -> DataFrame:
    """When each SLA instance started and under which policy."""
    return S.sla_applications(_t(spark, location).sla_events)


def current_sla_targets(spark: SparkSession, location: str) -> DataFrame:
    """The latest target version per policy, metric and priority."""
    return S.current_sla_targets(_t(spark, location).sla_policy_metric_history)


def sla_metric_by_ticket(spark: SparkSession, location: str) -> DataFrame:
    """Each SLA instance with the priority in force at its start and that priority's target (view of that name)."""
    return _view(S.sla_metric_by_ticket(_t(spark, location)), "sla_metric_by_ticket")


def sla_pauses(spark: SparkSession, location: str) -> DataFrame:
    """Pause sessions of the pausable SLA metrics."""
    t = _t(spark, location)
    return S.sla_pauses(t, S.sla_metric_by_ticket(t))


def sla_total_paused(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Total paused minutes per ticket and pausable metric."""
    t = _t(spark, location)
    return S.sla_total_paused(S.sla_pauses(t, S.sla_metric_by_ticket(t)), evaluation_time(spark, as_of))


def sla_horizon(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Weeks of opening hours each SLA instance looks ahead for its deadline."""
    t = _t(spark, location)
    inst = S.sla_metric_by_ticket(t)
    paused = S.sla_total_paused(S.sla_pauses(t, inst), evaluation_time(spark, as_of))
    return S.sla_horizon(inst, t, paused)


def sla_time_left(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """The running balance of business minutes left per business-hours SLA instance."""
    return S.sla_balance(_t(spark, location), evaluation_time(spark, as_of))


def sla_response_time_targets(spark: SparkSession, location: str, as_of: str | None = None,
                              store_root: str | None = None) -> DataFrame:
    """The deadline of every SLA instance, stored and published under its own name."""
    df = S.sla_response_time_targets(_t(spark, location), evaluation_time(spark, as_of))
    return _store(spark, location, store_root).publish(df, "sla_response_time_targets")


def sla_policy_target_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of every SLA target version."""
    return S.sla_policy_target_timeline(_t(spark, location).sla_policy_metric_history)


def sla_target_point_in_time(spark: SparkSession, location: str) -> DataFrame:
    """Each instance's target from the policy version in force when it started."""
    return S.sla_target_point_in_time(_t(spark, location))


def sla_instance_outcomes(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Whether each reply-time SLA instance was met, breached or is still running."""
    return S.sla_instance_outcomes(_t(spark, location), evaluation_time(spark, as_of))


def sla_attainment_by_policy_month(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Share of reply-time SLA instances met, per policy, metric and start month."""
    return S.sla_attainment_by_policy_month(
        S.sla_instance_outcomes(_t(spark, location), evaluation_time(spark, as_of)))


def sla_deadline_ledger(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """The balance behind every business-hours deadline, one row per unbroken stretch of active opening hours."""
    return sla_ledger.deadline_ledger(_t(spark, location), evaluation_time(spark, as_of))


def sla_breach_minutes_by_group(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """How many of the minutes allowed for each breached reply passed while each support group held the ticket."""
    return sla_ledger.breach_minutes_by_group(_t(spark, location), evaluation_time(spark, as_of))


def sla_watchlist(spark: SparkSession, location: str, at: str | None = None) -> DataFrame:
    """SLA clocks running at an instant, as known then, with the minutes left.

    Without ``at`` it is the session's ``deskpulse.watch_at``, else the current time.
    """
    return watch.sla_watchlist(_t(spark, location), evaluation_time(spark, at, WATCH_SETTING))


# Reports ---------------------------------------------------------------------------

#: Default day range of the daily backlog and default instant of the state snapshot.
DEFAULT_FIRST_DAY = "2024-01-01"
DEFAULT_LAST_DAY = "2025-01-31"
DEFAULT_STATE_AT = "2024-07-01 00:00:00"


def status_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """How often tickets move from each status to each other status."""
    return R.status_transition_matrix(_t(spark, location))


def group_handoff_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Counts of ticket transfers between support groups."""
    return R.group_handoff_matrix(_t(spark, location))


def status_time_by_group(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Calendar time spent in each status while owned by each group."""
    return R.status_time_by_group(_t(spark, location), evaluation_time(spark, as_of))


def solve_reopen_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Each run of a ticket being solved, and whether it ended in a reopen."""
    return R.solve_reopen_cycles(_t(spark, location))


def first_contact_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Solved tickets resolved with at most one public staff reply and no reopen."""
    return R.first_contact_resolution(_t(spark, location))


def comment_response_intervals(spark: SparkSession, location: str) -> DataFrame:
    """For every requester comment, how long until staff next replied publicly."""
    return R.comment_response_intervals(_t(spark, location))


def comment_wait_business_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Business minutes each requester waited for the next public staff reply."""
    return R.comment_wait_business_minutes(_t(spark, location))


def agent_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per staff member and UTC day: changes, solves, public replies and private notes."""
    return R.agent_daily_activity(_t(spark, location))


def agent_activity_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Work sessions of each staff member, split by gaps over 30 minutes."""
    return R.agent_activity_sessions(_t(spark, location))


def comment_volume_by_hour_of_week(spark: SparkSession, location: str) -> DataFrame:
    """Comment volume by UTC weekday and hour, by kind of author."""
    return R.comment_volume_by_hour_of_week(_t(spark, location))


def top_agents_by_replies_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Top ten staff members by public replies in each month."""
    return R.top_agents_by_replies_monthly(_t(spark, location))


def priority_escalations(spark: SparkSession, location: str) -> DataFrame:
    """Priority rises and falls per ticket, and its highest priority."""
    return R.priority_escalations(_t(spark, location))


def daily_status_backlog(spark: SparkSession, location: str, first_day: str = DEFAULT_FIRST_DAY,
                         last_day: str = DEFAULT_LAST_DAY, as_of: str | None = None) -> DataFrame:
    """Tickets in each status at the end of each UTC day."""
    return R.daily_status_backlog(_t(spark, location), first_day, last_day, evaluation_time(spark, as_of))


def group_backlog_flow(spark: SparkSession, location: str, first_day: str = DEFAULT_FIRST_DAY, last_day: str = DEFAULT_LAST_DAY,
                       store_root: str | None = None) -> DataFrame:
    """Each group's open tickets day by day with gains and losses by cause, from the validated change log.

    The change log is validated first, which also stores its unusable and usable changes.
    """
    quarantine_history_rows(spark, location, store_root)
    usable = _store(spark, location, store_root).read("usable_history")
    return group_backlog.group_backlog_flow(usable, first_day, last_day)


def agent_open_ticket_load(spark: SparkSession, location: str, first_day: str = DEFAULT_FIRST_DAY,
                           last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Most and average open tickets that each assignee held at once, per day."""
    return workload.agent_open_ticket_load(_t(spark, location).history, first_day, last_day)


def forecast_daily_ticket_volume(spark: SparkSession, location: str, weeks_ahead: int = 4) -> DataFrame:
    """New tickets expected per group and day in the coming weeks, with the error of past forecasts."""
    return forecast_daily_volume(_t(spark, location).ticket, weeks_ahead)


def predict_first_reply_breach(spark: SparkSession, location: str, as_of: str | None = None, days: int = 90) -> DataFrame:
    """Risk that the first-reply clocks of the last ``days`` end in a breach, learnt from the outcomes before them."""
    return first_reply_breach_risk(_t(spark, location), evaluation_time(spark, as_of), days)


#: First-of-month times at which the monthly runs read what had been delivered.
MONTH_CLOSES = tuple(f"{2024 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(1, 16))


def month_close_service_report(spark: SparkSession, location: str, closes: Sequence[str] = MONTH_CLOSES,
                               first_month: str = DEFAULT_FIRST_DAY) -> DataFrame:
    """Solves, staff replies and missed reply deadlines per month, as reported at each close, with restated months marked."""
    return month_close.month_close_service_report(_t(spark, location), closes, first_month)


def open_ticket_aging(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Unsolved tickets with their current status and age bucket."""
    return R.open_ticket_aging(_t(spark, location), evaluation_time(spark, as_of))


def ticket_state_as_of(spark: SparkSession, location: str, at: str = DEFAULT_STATE_AT) -> DataFrame:
    """Each ticket's status, priority, assignee and group as they stood at an instant."""
    return R.ticket_state_as_of(_t(spark, location), at)


def ticket_lifecycle_log(spark: SparkSession, location: str) -> DataFrame:
    """One ordered event log per ticket across changes, comments, schedules and SLA events."""
    return R.ticket_lifecycle_log(_t(spark, location))


def monthly_ticket_kpis(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Monthly volume, solves, median reply and resolution minutes, and reopen share."""
    t = _t(spark, location)
    return R.monthly_ticket_kpis(ticket_metrics(t, "single", evaluation_time(spark, as_of)), t.ticket)


def ticket_metrics_by_group_month(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """The wide metrics rolled up by current group and creation month."""
    t = _t(spark, location)
    return R.ticket_metrics_by_group_month(ticket_metrics(t, "multi", evaluation_time(spark, as_of)), t.ticket)


def ticket_metrics_mode_diff(spark: SparkSession, location: str, as_of: str | None = None) -> DataFrame:
    """Where the single- and multi-schedule duration metrics disagree."""
    t = _t(spark, location)
    when = evaluation_time(spark, as_of)
    return R.ticket_metrics_mode_diff(ticket_metrics(t, "single", when), ticket_metrics(t, "multi", when),
                                      DURATION_COLUMNS)


def approx_distinct_requesters_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Tickets and approximate distinct requesters per creation month."""
    return R.approx_distinct_requesters_monthly(_t(spark, location).ticket)


def approx_reply_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, p90 and p99 of first-reply minutes per current ticket priority."""
    t = _t(spark, location)
    values = D.reply_time_single(t).join(t.ticket.select(F.col("id").alias("ticket_id"), "priority"), "ticket_id")
    return R.approx_quantiles(values, "priority", "reply_time_in_calendar_minutes", "answered",
                              {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_resolution_time_quantiles_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and p90 of full-resolution business minutes per current group."""
    t = _t(spark, location)
    values = D.full_resolution_time_multi(t).join(t.ticket.select(F.col("id").alias("ticket_id"), "group_id"),
                                                  "ticket_id")
    return R.approx_quantiles(values, "group_id", "full_resolution_time_in_business_minutes", "solved",
                              {"p50": 0.5, "p90": 0.9})


# Loading, cleaning and data quality -------------------------------------------------

def clean_field_history(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """The de-duplicated change log with first delivery time and copies, stored as a table."""
    raw = _t(spark, location).raw("ticket_field_history")
    return INC.rebuild_clean_field_history(raw, _store(spark, location, store_root))


def clean_ticket_comments(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """The de-duplicated comments (latest delivery wins), stored as a table."""
    df = Q.clean_ticket_comments(_t(spark, location).raw("ticket_comment"))
    return _store(spark, location, store_root).publish(df, "clean_ticket_comments")


def load_help_desk_tables(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Read the ten raw tables with declared schemas, store each without copies, report counts."""
    t = _t(spark, location)
    store = _store(spark, location, store_root)
    reports = []
    for table in TABLE_NAMES:
        raw = t.raw(table)
        kept = store.write(Q.clean_table(raw, table), f"clean/{table}")
        tally = (raw.select(F.lit(1).alias("r"), F.lit(0).alias("k"))
                 .unionByName(kept.select(F.lit(0).alias("r"), F.lit(1).alias("k"))))
        reports.append(tally.agg(F.sum("r").cast("long").alias("rows_read"), F.sum("k").cast("long").alias("rows_kept"))
                       .select(F.lit(table).alias("table_name"), "rows_read", "rows_kept"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def quarantine_history_rows(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Changes that cannot be used, with the reason; stored as the quarantine table.

    The other changes are stored as ``usable_history``, which ``group_backlog_flow`` reads.
    """
    usable, failing = Q.quarantine_history(_t(spark, location))
    store = _store(spark, location, store_root)
    store.publish(usable, "usable_history")
    return store.publish(failing, "quarantine_history")


def history_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Per-field profile of the change log: copies, cleared values, conflicts, late rows."""
    return Q.history_quality_report(_t(spark, location))


def orphan_reference_report(spark: SparkSession, location: str) -> DataFrame:
    """References that point at rows missing from the referenced table."""
    return Q.orphan_reference_report(_t(spark, location))


def schedule_slot_check(spark: SparkSession, location: str) -> DataFrame:
    """Consistency of each weekly schedule slot: UTC shift, week overflow, overlap."""
    t = _t(spark, location)
    return Q.schedule_slot_check(t.schedule, t.time_zone)


# Incremental maintenance and published views -----------------------------------------

def merge_field_history_increments(spark: SparkSession, location: str, cutoff: str | None = None,
                                   store_root: str | None = None) -> DataFrame:
    """Merge change-log rows delivered since the stored watermark (up to ``cutoff``) into the clean log."""
    return INC.merge_field_history_increments(_t(spark, location), _store(spark, location, store_root),
                                              cutoff=cutoff)


INCREMENTAL_COLUMNS = ["ticket_id", "reopens", "replies", "solved_at", "reply_time_in_calendar_minutes",
                       "reply_time_in_business_minutes", "full_resolution_time_in_calendar_minutes",
                       "requester_wait_time_in_business_minutes"]


def incremental_ticket_metrics(spark: SparkSession, location: str, cutoff: str | None = None,
                               as_of: str | None = None, store_root: str | None = None) -> DataFrame:
    """Upsert the stored multi-mode metrics for tickets with rows delivered since the watermark."""
    stored = INC.incremental_ticket_metrics(_t(spark, location), _store(spark, location, store_root),
                                            evaluation_time(spark, as_of), cutoff=cutoff)
    return stored.select(*INCREMENTAL_COLUMNS)


def ticket_metrics_partition_refresh(spark: SparkSession, location: str, cutoffs: Sequence[str] = MONTH_CLOSES,
                                     as_of: str | None = None, store_root: str | None = None) -> DataFrame:
    """Bring the metrics stored by creation day up to each cutoff in turn; which partitions each run rewrote, and why."""
    store = _store(spark, location, store_root)
    return partitions.refresh_partitions(_t(spark, location), store, evaluation_time(spark, as_of), cutoffs).drop("run")


def publish_metric_views(spark: SparkSession, location: str, mode: str = "multi",
                         as_of: str | None = None) -> DataFrame:
    """Register the seven metric views for one mode and evaluation time; report each view's rows."""
    t = _t(spark, location).materialized()
    when = evaluation_time(spark, as_of)
    views = dict(duration_views(t, mode, when))
    views["ticket_metrics"] = ticket_metrics(t, mode, when, durations=views)
    views["sla_metric_by_ticket"] = S.sla_metric_by_ticket(t)
    views["sla_response_time_targets"] = S.sla_response_time_targets(t, when)
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view_name"), F.lit(mode).alias("mode"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
