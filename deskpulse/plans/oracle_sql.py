"""DuckDB SQL stating what the core jobs return, written independently of the Spark code.

The statements read the raw tables (registered under their own names) and
de-duplicate them the same way the jobs do.  Business minutes are computed
here the long way, one row per week and per slot, whereas the jobs use a
closed form; agreement between the two is the point of the check.  The
evaluation time is fixed at 2025-03-01 00:00 UTC, the default of the jobs.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def _secs(start: str, end: str) -> str:
    """Whole seconds from start to end, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def _mins(start: str, end: str) -> str:
    """Minutes: whole seconds / 60 rounded half away from zero."""
    return f"CAST(round({_secs(start, end)} / 60.0) AS BIGINT)"


def _week_start(ts: str) -> str:
    """Sunday 00:00 UTC on or before ts."""
    return f"CAST(CAST({ts} AS DATE) - CAST(dayofweek({ts}) AS INTEGER) AS TIMESTAMPTZ)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes if c) + "\n"


# Shared de-duplicated inputs -------------------------------------------------------------

CLEAN_HISTORY = """
clean_history AS (
  SELECT DISTINCT ticket_id, field_name, value, updated, user_id FROM ticket_field_history
)"""

COMMENTS_ONCE = """
comments_once AS (
  SELECT id, ticket_id, user_id, public, created FROM ticket_comment
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
)"""

STAFF = """
staff AS (SELECT DISTINCT id FROM desk_user WHERE role IN ('agent', 'admin'))"""

FIRST_REPLY = """
first_reply AS (
  SELECT c.ticket_id, min(c.created) AS responded_at
  FROM comments_once c JOIN staff s ON s.id = c.user_id
  WHERE c.public
  GROUP BY c.ticket_id
)"""

SOLVES = """
solves AS (
  SELECT ticket_id, min(updated) AS first_solved_at, max(updated) AS last_solved_at
  FROM ticket_field_history WHERE value = 'solved' GROUP BY ticket_id
)"""

ASSIGNMENTS = """
assignments AS (SELECT DISTINCT ticket_id, schedule_id, created_at FROM ticket_schedule)"""

SCHED_TL = """
sched_tl AS (
  SELECT ticket_id, schedule_id, created_at AS start_time,
         lead(created_at) OVER (PARTITION BY ticket_id ORDER BY created_at, schedule_id) AS end_time
  FROM assignments
)"""

STATUS_TL = f"""
status_changes AS (
  SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'status'
),
status_tl AS (
  SELECT ticket_id, value AS status, updated AS start_time,
         coalesce(lead(updated) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST), {AS_OF}) AS end_time
  FROM status_changes
)"""


def _business(src: str, keys: list[str]) -> str:
    """CTEs ``{src}_w`` (one row per week) and ``{src}_b`` (business minutes per key).

    ``src`` has the key columns, ``schedule_id``, ``bm_start`` and ``bm_len``.
    """
    k = ", ".join(keys)
    kx = ", ".join(f"w.{c}" for c in keys)
    return f"""
{src}_o AS (
  SELECT {k}, schedule_id, bm_len, {_mins(_week_start('bm_start'), 'bm_start')} AS o
  FROM {src} WHERE bm_len IS NOT NULL AND schedule_id IS NOT NULL
),
{src}_w AS (
  SELECT {k}, schedule_id, g.n AS week_number,
         greatest(0, o - 10080 * g.n) AS lo, least(o + bm_len - 10080 * g.n, 10080) AS hi
  FROM {src}_o, unnest(generate_series(0, (o + bm_len) // 10080)) AS g(n)
),
{src}_b AS (
  SELECT {kx}, sum(least(w.hi, sc.end_time_utc) - greatest(w.lo, sc.start_time_utc)) AS business
  FROM {src}_w w JOIN schedule sc
    ON sc.id = w.schedule_id AND sc.start_time_utc <= w.hi AND sc.end_time_utc >= w.lo
  GROUP BY {kx}
)"""


# Single-schedule durations ----------------------------------------------------------------

def _single(metric: str, stop_cte: str, stop_sql: str, stop_col: str, prefix: str = "") -> tuple[list[str], str]:
    p = prefix or metric
    ctes = [
        stop_sql,
        f"""
{p}_base AS (
  SELECT t.id AS ticket_id, t.created_at, s.{stop_col} AS stop,
         CASE WHEN s.{stop_col} IS NOT NULL THEN greatest(0, {_mins('t.created_at', f's.{stop_col}')}) END AS cal
  FROM ticket t LEFT JOIN {stop_cte} s ON s.ticket_id = t.id
),
{p}_asof AS (
  SELECT a.ticket_id, a.schedule_id
  FROM assignments a JOIN {stop_cte} s ON s.ticket_id = a.ticket_id AND a.created_at < s.{stop_col}
  QUALIFY row_number() OVER (PARTITION BY a.ticket_id ORDER BY a.created_at DESC, a.schedule_id DESC) = 1
),
{p}_spans AS (
  SELECT b.ticket_id, b.created_at AS bm_start, b.cal AS bm_len, x.schedule_id
  FROM {p}_base b LEFT JOIN {p}_asof x ON x.ticket_id = b.ticket_id
)""",
        _business(f"{p}_spans", ["ticket_id"]),
        f"""
{p}_result AS (
  SELECT b.ticket_id, b.cal AS {metric}_in_calendar_minutes, CAST(z.business AS BIGINT) AS {metric}_in_business_minutes
  FROM {p}_base b LEFT JOIN {p}_spans_b z ON z.ticket_id = b.ticket_id
)""",
    ]
    return ctes, f"SELECT * FROM {p}_result"


def _multi(metric: str, stop_cte: str, stop_sql: str, stop_col: str, all_tickets: bool,
           prefix: str = "") -> tuple[list[str], str]:
    p = prefix or metric
    stop_end = f"CASE WHEN st.end_time IS NULL THEN s.{stop_col} ELSE least(st.end_time, s.{stop_col}) END"
    ticket_join = ("FROM ticket t LEFT JOIN" if all_tickets
                   else f"FROM ticket t JOIN {stop_cte} s0 ON s0.ticket_id = t.id LEFT JOIN")
    ctes = [
        stop_sql,
        f"""
{p}_seg AS (
  SELECT st.ticket_id, st.schedule_id, st.start_time,
         greatest(0, {_mins('st.start_time', stop_end)}) AS cal
  FROM sched_tl st JOIN {stop_cte} s ON s.ticket_id = st.ticket_id
  WHERE s.{stop_col} IS NOT NULL
),
{p}_spans AS (
  SELECT ticket_id, start_time, schedule_id AS seg_schedule, schedule_id, start_time AS bm_start, cal AS bm_len
  FROM {p}_seg
)""",
        _business(f"{p}_spans", ["ticket_id", "start_time", "seg_schedule"]),
        f"""
{p}_tot AS (
  SELECT s.ticket_id, CAST(sum(s.cal) AS BIGINT) AS cal, CAST(sum(b.business) AS BIGINT) AS business
  FROM {p}_seg s LEFT JOIN {p}_spans_b b
    ON b.ticket_id = s.ticket_id AND b.start_time = s.start_time AND b.seg_schedule = s.schedule_id
  GROUP BY s.ticket_id
),
{p}_result AS (
  SELECT t.id AS ticket_id, x.cal AS {metric}_in_calendar_minutes, x.business AS {metric}_in_business_minutes
  {ticket_join} {p}_tot x ON x.ticket_id = t.id
)""",
    ]
    return ctes, f"SELECT * FROM {p}_result"


_REPLY_STOP = ("first_reply", FIRST_REPLY, "responded_at")
_FIRST_STOP = ("solves", SOLVES, "first_solved_at")
_FULL_STOP = ("solves", SOLVES, "last_solved_at")


def _wait_classes(pieces: str) -> str:
    classes = {"agent_wait_time": "('pending')", "requester_wait_time": "('new', 'open', 'hold')",
               "on_hold_time": "('hold')"}
    cols = []
    for name, statuses in classes.items():
        cols.append(f"coalesce(sum(CASE WHEN {pieces}.status IN {statuses} THEN {pieces}.cal ELSE 0 END), 0) "
                    f"AS {name}_in_calendar_minutes")
        cols.append(f"CASE WHEN bool_or(b.business IS NOT NULL) THEN coalesce(sum(CASE WHEN {pieces}.status IN "
                    f"{statuses} THEN b.business END), 0) END AS {name}_in_business_minutes")
    return ",\n         ".join(cols)


def _wait_single(prefix: str = "ws") -> tuple[list[str], str]:
    p = prefix
    ctes = [STATUS_TL, SOLVES, f"""
{p}_asof AS (
  SELECT a.ticket_id, a.schedule_id
  FROM assignments a JOIN solves s ON s.ticket_id = a.ticket_id AND a.created_at < s.last_solved_at
  QUALIFY row_number() OVER (PARTITION BY a.ticket_id ORDER BY a.created_at DESC, a.schedule_id DESC) = 1
),
{p}_pieces AS (
  SELECT row_number() OVER () AS pid, st.ticket_id, st.status, st.start_time AS bm_start,
         {_mins('st.start_time', 'st.end_time')} AS cal, x.schedule_id
  FROM status_tl st LEFT JOIN {p}_asof x ON x.ticket_id = st.ticket_id
),
{p}_spans AS (SELECT pid, schedule_id, bm_start, cal AS bm_len FROM {p}_pieces)""",
            _business(f"{p}_spans", ["pid"]), f"""
{p}_result AS (
  SELECT t.id AS ticket_id,
         {_wait_classes(p + '_pieces')}
  FROM ticket t LEFT JOIN {p}_pieces ON {p}_pieces.ticket_id = t.id
  LEFT JOIN {p}_spans_b b ON b.pid = {p}_pieces.pid
  GROUP BY t.id
)"""]
    return ctes, f"SELECT * FROM {p}_result"


PIECES = f"""
pieces AS (
  SELECT s.ticket_id, s.status, a.schedule_id,
         greatest(s.start_time, a.start_time) AS piece_start,
         CASE WHEN a.end_time IS NULL THEN s.end_time ELSE least(s.end_time, a.end_time) END AS piece_end
  FROM status_tl s JOIN sched_tl a ON a.ticket_id = s.ticket_id
  WHERE {_secs('greatest(s.start_time, a.start_time)',
               'CASE WHEN a.end_time IS NULL THEN s.end_time ELSE least(s.end_time, a.end_time) END')} >= 1
)"""


def _wait_multi(prefix: str = "wm") -> tuple[list[str], str]:
    p = prefix
    ctes = [STATUS_TL, SCHED_TL, PIECES, f"""
{p}_pieces AS (
  SELECT row_number() OVER () AS pid, ticket_id, status, schedule_id, piece_start AS bm_start,
         {_mins('piece_start', 'piece_end')} AS cal
  FROM pieces
),
{p}_spans AS (SELECT pid, schedule_id, bm_start, cal AS bm_len FROM {p}_pieces)""",
            _business(f"{p}_spans", ["pid"]), f"""
{p}_result AS (
  SELECT {p}_pieces.ticket_id,
         {_wait_classes(p + '_pieces')}
  FROM {p}_pieces LEFT JOIN {p}_spans_b b ON b.pid = {p}_pieces.pid
  GROUP BY {p}_pieces.ticket_id
)"""]
    return ctes, f"SELECT * FROM {p}_result"


def _dedupe(ctes: list[str]) -> list[str]:
    seen, out = set(), []
    for c in ctes:
        key = c.strip()
        if key and key not in seen:
            seen.add(key)
            out.append(c)
    return out


_BASE = [CLEAN_HISTORY, COMMENTS_ONCE, STAFF, ASSIGNMENTS, SCHED_TL]


def _compose(parts: tuple[list[str], str]) -> str:
    ctes, final = parts
    return _with(*_dedupe(_BASE + ctes)) + final


REPLY_TIME_SINGLE_SQL = _compose(_single("reply_time", *_REPLY_STOP))
FIRST_RESOLUTION_TIME_SINGLE_SQL = _compose(_single("first_resolution_time", *_FIRST_STOP))
FULL_RESOLUTION_TIME_SINGLE_SQL = _compose(_single("full_resolution_time", *_FULL_STOP))
REPLY_TIME_MULTI_SQL = _compose(_multi("reply_time", *_REPLY_STOP, all_tickets=True))
FIRST_RESOLUTION_TIME_MULTI_SQL = _compose(_multi("first_resolution_time", *_FIRST_STOP, all_tickets=False))
FULL_RESOLUTION_TIME_MULTI_SQL = _compose(_multi("full_resolution_time", *_FULL_STOP, all_tickets=False))
WAIT_TIMES_SINGLE_SQL = _compose(_wait_single())
WAIT_TIMES_MULTI_SQL = _compose(_wait_multi())

# Timelines and milestones -----------------------------------------------------------------

STATUS_TIMELINE_SQL = _with(STATUS_TL) + "SELECT ticket_id, status, start_time, end_time FROM status_tl"

STATUS_TRANSITIONS_SQL = _with(STATUS_TL) + """
SELECT ticket_id, updated, value AS status,
       lag(value) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS prev_status
FROM status_changes"""

FIELD_VALUE_TIMELINE_SQL = """
WITH changes AS (SELECT DISTINCT ticket_id, field_name, value, updated FROM ticket_field_history)
SELECT ticket_id, field_name, value, updated AS start_time,
       lead(updated) OVER (PARTITION BY ticket_id, field_name ORDER BY updated, value NULLS FIRST) AS end_time
FROM changes"""

PRIORITY_TIMELINE_SQL = """
WITH changes AS (
  SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'priority'
)
SELECT ticket_id, value AS priority, updated AS start_time,
       lead(updated) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS end_time
FROM changes"""

SCHEDULE_TIMELINE_SQL = _with(ASSIGNMENTS, SCHED_TL) + "SELECT ticket_id, schedule_id, start_time, end_time FROM sched_tl"

FIRST_REPLY_AT_SQL = _with(COMMENTS_ONCE, STAFF, FIRST_REPLY) + "SELECT ticket_id, responded_at FROM first_reply"

SOLVE_MILESTONES_SQL = _with(SOLVES) + "SELECT ticket_id, first_solved_at, last_solved_at FROM solves"

SCHEDULE_AS_OF_SQL = _with(COMMENTS_ONCE, STAFF, FIRST_REPLY, ASSIGNMENTS) + """
SELECT a.ticket_id, a.schedule_id, a.created_at AS assigned_at, f.responded_at AS anchor_time
FROM assignments a JOIN first_reply f ON f.ticket_id = a.ticket_id AND a.created_at < f.responded_at
QUALIFY row_number() OVER (PARTITION BY a.ticket_id ORDER BY a.created_at DESC, a.schedule_id DESC) = 1"""

FIRST_SCHEDULE_SQL = _with(ASSIGNMENTS) + """
SELECT ticket_id, schedule_id, created_at AS assigned_at FROM assignments
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_at, schedule_id) = 1"""

SCHEDULE_SEGMENTS_SQL = _with(ASSIGNMENTS, SCHED_TL, SOLVES) + f"""
SELECT st.ticket_id, st.schedule_id, st.start_time,
       CASE WHEN st.end_time IS NULL THEN s.first_solved_at ELSE least(st.end_time, s.first_solved_at) END AS stop_time,
       greatest(0, {_mins('st.start_time', 'CASE WHEN st.end_time IS NULL THEN s.first_solved_at ELSE least(st.end_time, s.first_solved_at) END')}) AS calendar_minutes
FROM sched_tl st JOIN solves s ON s.ticket_id = st.ticket_id"""

STATUS_SCHEDULE_INTERVALS_SQL = _with(STATUS_TL, ASSIGNMENTS, SCHED_TL, PIECES) + \
    "SELECT ticket_id, status, schedule_id, piece_start, piece_end FROM pieces"

WEEK_SPANS_SQL = _with(STATUS_TL, ASSIGNMENTS, SCHED_TL, PIECES) + f"""
SELECT ticket_id, piece_start, status, schedule_id, {_week_start('piece_start')} AS week_start,
       {_mins(_week_start('piece_start'), 'piece_start')} AS offset_minutes,
       {_mins('piece_start', 'piece_end')} AS span_minutes
FROM pieces"""

SPLIT_SPANS = f"""
spans AS (
  SELECT ticket_id, piece_start, status, schedule_id,
         {_mins(_week_start('piece_start'), 'piece_start')} AS o, {_mins('piece_start', 'piece_end')} AS l
  FROM pieces
),
weeks AS (
  SELECT ticket_id, piece_start, status, schedule_id, g.n AS week_number,
         greatest(0, o - 10080 * g.n) AS lo, least(o + l - 10080 * g.n, 10080) AS hi
  FROM spans, unnest(generate_series(0, (o + l) // 10080)) AS g(n)
)"""

SPLIT_BY_WEEK_SQL = _with(STATUS_TL, ASSIGNMENTS, SCHED_TL, PIECES, SPLIT_SPANS) + "SELECT * FROM weeks"

SLOT_OVERLAPS_SQL = _with(STATUS_TL, ASSIGNMENTS, SCHED_TL, PIECES, SPLIT_SPANS) + """
SELECT w.ticket_id, w.piece_start, w.status, w.schedule_id, w.week_number,
       sc.start_time_utc AS slot_start, sc.end_time_utc AS slot_end,
       least(w.hi, sc.end_time_utc) - greatest(w.lo, sc.start_time_utc) AS scheduled_minutes
FROM weeks w JOIN schedule sc ON sc.id = w.schedule_id AND sc.start_time_utc <= w.hi AND sc.end_time_utc >= w.lo"""

BUSINESS_MINUTES_SQL = _with(STATUS_TL, ASSIGNMENTS, SCHED_TL, PIECES, f"""
bmp AS (
  SELECT ticket_id, piece_start, status, schedule_id, piece_start AS bm_start,
         {_mins('piece_start', 'piece_end')} AS bm_len, row_number() OVER () AS pid
  FROM pieces
)""", _business("bmp", ["pid"])) + """
SELECT p.ticket_id, p.piece_start, p.status, p.schedule_id, p.bm_len AS calendar_minutes,
       CAST(b.business AS BIGINT) AS business_minutes
FROM bmp p LEFT JOIN bmp_b b ON b.pid = p.pid"""

WEEKLY_CAPACITY_SQL = """
SELECT id AS schedule_id, CAST(sum(end_time_utc - start_time_utc) AS BIGINT) AS weekly_minutes
FROM (SELECT DISTINCT id, start_time, start_time_utc, end_time_utc FROM schedule) s
GROUP BY id"""

# Activity and the wide table --------------------------------------------------------------

ACTIVITY = f"""
status_changes_a AS (
  SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'status'
),
trans AS (
  SELECT ticket_id, value,
         lag(value) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS prev
  FROM status_changes_a
),
reopens AS (
  SELECT ticket_id, count(*) AS n FROM trans WHERE value = 'open' AND prev = 'solved' GROUP BY ticket_id
),
hist_agg AS (
  SELECT h.ticket_id,
    CASE WHEN bool_or(h.field_name = 'group_id') THEN count(DISTINCT CASE WHEN h.field_name = 'group_id' THEN h.value END) END AS group_stations,
    CASE WHEN bool_or(h.field_name = 'assignee_id') THEN count(DISTINCT CASE WHEN h.field_name = 'assignee_id' THEN h.value END) END AS assignee_stations,
    max(CASE WHEN h.user_id = t.assignee_id THEN h.updated END) AS assignee_updated_at,
    max(CASE WHEN h.user_id = t.requester_id THEN h.updated END) AS requester_updated_at,
    max(CASE WHEN h.field_name = 'status' THEN h.updated END) AS status_updated_at,
    min(CASE WHEN h.field_name = 'assignee_id' THEN h.updated END) AS initially_assigned_at,
    max(CASE WHEN h.field_name = 'assignee_id' THEN h.updated END) AS assigned_at,
    max(CASE WHEN h.value = 'solved' THEN h.updated END) AS solved_at
  FROM clean_history h LEFT JOIN ticket t ON t.id = h.ticket_id
  GROUP BY h.ticket_id
),
comment_agg AS (
  SELECT c.ticket_id,
    count(CASE WHEN c.public AND s.id IS NOT NULL THEN 1 END) AS replies,
    max(c.created) AS latest_comment_added_at
  FROM comments_once c LEFT JOIN staff s ON s.id = c.user_id
  GROUP BY c.ticket_id
),
activity AS (
  SELECT t.id AS ticket_id, h.group_stations, h.assignee_stations, coalesce(r.n, 0) AS reopens,
         CASE WHEN c.replies > 0 THEN c.replies END AS replies,
         h.assignee_updated_at, h.requester_updated_at, h.status_updated_at,
         h.initially_assigned_at, h.assigned_at, h.solved_at, c.latest_comment_added_at
  FROM ticket t
  LEFT JOIN hist_agg h ON h.ticket_id = t.id
  LEFT JOIN reopens r ON r.ticket_id = t.id
  LEFT JOIN comment_agg c ON c.ticket_id = t.id
)"""

TICKET_ACTIVITY_METRICS_SQL = _with(CLEAN_HISTORY, COMMENTS_ONCE, STAFF, ACTIVITY) + "SELECT * FROM activity"


def _wide_ctes(mode: str, name: str) -> list[str]:
    """CTEs ending in ``name``: the 24-column wide table of ``mode``."""
    m = "s" if mode == "single" else "m"
    if mode == "single":
        parts = [_single("reply_time", *_REPLY_STOP, prefix=f"r{m}"),
                 _single("first_resolution_time", *_FIRST_STOP, prefix=f"f1{m}"),
                 _single("full_resolution_time", *_FULL_STOP, prefix=f"f2{m}"),
                 _wait_single(f"w{m}")]
    else:
        parts = [_multi("reply_time", *_REPLY_STOP, all_tickets=True, prefix=f"r{m}"),
                 _multi("first_resolution_time", *_FIRST_STOP, all_tickets=False, prefix=f"f1{m}"),
                 _multi("full_resolution_time", *_FULL_STOP, all_tickets=False, prefix=f"f2{m}"),
                 _wait_multi(f"w{m}")]
    ctes = [ACTIVITY]
    for c, _ in parts:
        ctes.extend(c)
    cols = ", ".join(f"{x}_in_{k}_minutes" for x in ("reply_time", "first_resolution_time",
                                                       "full_resolution_time", "agent_wait_time",
                                                       "requester_wait_time", "on_hold_time")
                     for k in ("calendar", "business"))
    ctes.append(f"""
{name} AS (
  SELECT a.*, {cols}
  FROM activity a
  LEFT JOIN r{m}_result USING (ticket_id)
  LEFT JOIN f1{m}_result USING (ticket_id)
  LEFT JOIN f2{m}_result USING (ticket_id)
  LEFT JOIN w{m}_result USING (ticket_id)
)""")
    return ctes


def _wide(mode: str) -> str:
    return _with(*_dedupe(_BASE + _wide_ctes(mode, "wide"))) + "SELECT * FROM wide"


TICKET_METRICS_SINGLE_SQL = _wide("single")
TICKET_METRICS_MULTI_SQL = _wide("multi")

# SLA ---------------------------------------------------------------------------------------

SLA_APPS = """
sla_events AS (
  SELECT DISTINCT ticket_id, instance_id, metric, sla_policy_id, time FROM sla_policy_event
),
sla_apps AS (
  SELECT ticket_id,
         CASE WHEN metric = 'reply_time' AND instance_id = 1 THEN 'first_reply_time'
              WHEN metric = 'reply_time' AND instance_id > 1 THEN 'next_reply_time'
              ELSE metric END AS metric,
         instance_id, sla_policy_id, time AS sla_applied_at
  FROM sla_events
  QUALIFY row_number() OVER (PARTITION BY ticket_id, metric, instance_id
                             ORDER BY time, sla_policy_id NULLS LAST) = 1
)"""

CURRENT_TARGETS = """
current_targets AS (
  SELECT sla_policy_id, metric, priority, business_hours, target
  FROM sla_policy_metric_history
  QUALIFY row_number() OVER (PARTITION BY sla_policy_id, metric, priority
                             ORDER BY sla_policy_updated_at DESC, target) = 1
)"""

PRIORITY_TL = """
prio_changes AS (
  SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'priority'
),
prio_tl AS (
  SELECT ticket_id, value AS priority, updated AS start_time,
         lead(updated) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS end_time
  FROM prio_changes
)"""

SLA_METRIC_BY_TICKET = """
smt AS (
  SELECT a.ticket_id, a.metric, c.business_hours, a.instance_id, a.sla_applied_at, c.target, a.sla_policy_id
  FROM sla_apps a
  JOIN prio_tl p ON p.ticket_id = a.ticket_id AND p.start_time <= a.sla_applied_at
                AND (p.end_time IS NULL OR a.sla_applied_at < p.end_time)
  JOIN current_targets c ON c.sla_policy_id = a.sla_policy_id AND c.metric = a.metric AND c.priority = p.priority
)"""

SLA_APPLICATIONS_SQL = _with(SLA_APPS) + "SELECT * FROM sla_apps"
CURRENT_SLA_TARGETS_SQL = _with(CURRENT_TARGETS) + "SELECT * FROM current_targets"
SLA_METRIC_BY_TICKET_SQL = _with(SLA_APPS, CURRENT_TARGETS, PRIORITY_TL, SLA_METRIC_BY_TICKET) + "SELECT * FROM smt"

SLA_POLICY_TARGET_TIMELINE_SQL = """
WITH v AS (
  SELECT DISTINCT sla_policy_id, metric, priority, sla_policy_updated_at, target, business_hours
  FROM sla_policy_metric_history
)
SELECT sla_policy_id, metric, priority, sla_policy_updated_at AS valid_from,
       lead(sla_policy_updated_at) OVER (PARTITION BY sla_policy_id, metric, priority
                                         ORDER BY sla_policy_updated_at, target) AS valid_to,
       target, business_hours
FROM v"""

SLA_PAUSES_CTE = """
pause_changes AS (
  SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'status'
),
last_active AS (
  SELECT ticket_id, max(updated) AS last_active FROM pause_changes
  WHERE value IS NOT NULL AND value NOT IN ('solved', 'closed') GROUP BY ticket_id
),
pause_keys AS (
  SELECT DISTINCT ticket_id, metric FROM smt WHERE metric IN ('agent_work_time', 'requester_wait_time')
),
flagged AS (
  SELECT k.ticket_id, k.metric, c.updated, c.value,
         coalesce(CASE WHEN k.metric = 'requester_wait_time' THEN c.value = 'pending'
                       ELSE c.value IN ('pending', 'hold') OR (c.value = 'solved' AND c.updated < l.last_active) END,
                  false) AS paused
  FROM pause_keys k JOIN pause_changes c ON c.ticket_id = k.ticket_id
  LEFT JOIN last_active l ON l.ticket_id = k.ticket_id
),
walked AS (
  SELECT *, coalesce(lag(paused) OVER (PARTITION BY ticket_id, metric ORDER BY updated, value NULLS FIRST), false) AS prev_paused,
         row_number() OVER (PARTITION BY ticket_id, metric ORDER BY updated, value NULLS FIRST) AS rn
  FROM flagged
),
pauses AS (
  SELECT s.ticket_id, s.metric, s.updated AS pause_time,
         (SELECT min(w2.updated) FROM walked w2 WHERE w2.ticket_id = s.ticket_id AND w2.metric = s.metric
            AND w2.rn > s.rn AND NOT w2.paused) AS resume_time
  FROM walked s WHERE s.paused AND NOT s.prev_paused
)"""

_SLA_BASE = [SLA_APPS, CURRENT_TARGETS, PRIORITY_TL, SLA_METRIC_BY_TICKET]

SLA_PAUSES_SQL = _with(*_SLA_BASE, SLA_PAUSES_CTE) + "SELECT ticket_id, metric, pause_time, resume_time FROM pauses"

SLA_TOTAL_PAUSED_CTE = f"""
total_paused AS (
  SELECT ticket_id, metric,
         CAST(sum(date_sub('minute', pause_time, least(coalesce(resume_time, {AS_OF}), {AS_OF}))) AS BIGINT) AS total_paused
  FROM pauses GROUP BY ticket_id, metric
)"""

SLA_TOTAL_PAUSED_SQL = _with(*_SLA_BASE, SLA_PAUSES_CTE, SLA_TOTAL_PAUSED_CTE) + "SELECT * FROM total_paused"

SLA_HORIZON_SQL = _with(*_SLA_BASE, SLA_PAUSES_CTE, SLA_TOTAL_PAUSED_CTE, ASSIGNMENTS, """
first_sched AS (
  SELECT ticket_id, schedule_id FROM assignments
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_at, schedule_id) = 1
),
capacity AS (
  SELECT id AS schedule_id, sum(end_time_utc - start_time_utc) AS weekly_minutes
  FROM (SELECT DISTINCT id, start_time, start_time_utc, end_time_utc FROM schedule) s GROUP BY id
)""") + """
SELECT m.ticket_id, m.metric, m.instance_id, f.schedule_id, CAST(c.weekly_minutes AS BIGINT) AS weekly_minutes,
       coalesce(p.total_paused, 0) AS total_paused,
       CASE WHEN c.weekly_minutes <> 0
            THEN CAST(round((m.target + coalesce(p.total_paused, 0)) / c.weekly_minutes::DOUBLE) AS BIGINT) + 1 END AS weeks
FROM smt m JOIN first_sched f ON f.ticket_id = m.ticket_id
JOIN capacity c ON c.schedule_id = f.schedule_id
LEFT JOIN total_paused p ON p.ticket_id = m.ticket_id AND p.metric = m.metric"""

SLA_TARGET_POINT_IN_TIME_SQL = _with(SLA_APPS, CURRENT_TARGETS, PRIORITY_TL, """
versions AS (
  SELECT sla_policy_id, metric, priority, sla_policy_updated_at AS valid_from,
         lead(sla_policy_updated_at) OVER (PARTITION BY sla_policy_id, metric, priority
                                           ORDER BY sla_policy_updated_at, target) AS valid_to,
         target, business_hours
  FROM (SELECT DISTINCT sla_policy_id, metric, priority, sla_policy_updated_at, target, business_hours
        FROM sla_policy_metric_history) v
)""") + """
SELECT a.ticket_id, a.metric, a.instance_id, a.sla_applied_at, p.priority, v.target, v.business_hours,
       c.target AS current_target, v.target IS DISTINCT FROM c.target AS changed
FROM sla_apps a
JOIN prio_tl p ON p.ticket_id = a.ticket_id AND p.start_time <= a.sla_applied_at
              AND (p.end_time IS NULL OR a.sla_applied_at < p.end_time)
JOIN versions v ON v.sla_policy_id = a.sla_policy_id AND v.metric = a.metric AND v.priority = p.priority
               AND v.valid_from <= a.sla_applied_at AND (v.valid_to IS NULL OR a.sla_applied_at < v.valid_to)
LEFT JOIN current_targets c ON c.sla_policy_id = a.sla_policy_id AND c.metric = a.metric AND c.priority = p.priority"""

AGENT_OPEN_TICKET_LOAD_SQL = """
WITH status AS (
  SELECT ticket_id, updated, max(value) AS value FROM ticket_field_history WHERE field_name = 'status' GROUP BY ALL
), assignee AS (
  SELECT ticket_id, updated, max(value) AS value FROM ticket_field_history WHERE field_name = 'assignee_id' GROUP BY ALL
), instants AS (
  SELECT ticket_id, updated FROM status UNION SELECT ticket_id, updated FROM assignee
), states AS (
  SELECT i.ticket_id, i.updated AS since, s.value AS status, a.value AS assignee,
         lead(i.updated) OVER (PARTITION BY i.ticket_id ORDER BY i.updated) AS until
  FROM instants i
  ASOF LEFT JOIN status s ON i.ticket_id = s.ticket_id AND i.updated >= s.updated
  ASOF LEFT JOIN assignee a ON i.ticket_id = a.ticket_id AND i.updated >= a.updated
), days AS (
  SELECT CAST(d AS DATE) AS day, CAST(CAST(d AS DATE) AS TIMESTAMPTZ) AS midnight, CAST(CAST(d AS DATE) + 1 AS TIMESTAMPTZ) AS next_midnight
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-31', INTERVAL 1 DAY) g(d)
), held AS (
  SELECT TRY_CAST(assignee AS BIGINT) AS assignee_id, day, greatest(since, midnight) AS since,
         CASE WHEN until < next_midnight THEN until ELSE next_midnight END AS until
  FROM states JOIN days ON since < next_midnight AND (until IS NULL OR until > midnight)
  WHERE status IN ('new', 'open', 'pending', 'hold') AND regexp_full_match(assignee, '-?[0-9]+')
), counted AS (
  SELECT h.assignee_id, h.day, h.since, count(*) AS tickets
  FROM (SELECT DISTINCT assignee_id, day, since FROM held) h
  JOIN held o ON o.assignee_id = h.assignee_id AND o.day = h.day AND o.since <= h.since AND o.until > h.since
  GROUP BY ALL
), peaks AS (
  SELECT assignee_id, day, max(tickets) AS peak_tickets, arg_min(since, (-tickets, since)) AS peak_at FROM counted GROUP BY ALL
), averages AS (
  SELECT assignee_id, day, sum(epoch_us(until) - epoch_us(since)) / 86400000000.0 AS average_tickets FROM held GROUP BY ALL
)
SELECT assignee_id, day, peak_tickets, peak_at, average_tickets FROM peaks JOIN averages USING (assignee_id, day)
"""

ORACLES: dict[str, str] = {
    "reply_time_single": REPLY_TIME_SINGLE_SQL,
    "first_resolution_time_single": FIRST_RESOLUTION_TIME_SINGLE_SQL,
    "full_resolution_time_single": FULL_RESOLUTION_TIME_SINGLE_SQL,
    "wait_times_single": WAIT_TIMES_SINGLE_SQL,
    "reply_time_multi": REPLY_TIME_MULTI_SQL,
    "first_resolution_time_multi": FIRST_RESOLUTION_TIME_MULTI_SQL,
    "full_resolution_time_multi": FULL_RESOLUTION_TIME_MULTI_SQL,
    "wait_times_multi": WAIT_TIMES_MULTI_SQL,
    "status_timeline": STATUS_TIMELINE_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "field_value_timeline": FIELD_VALUE_TIMELINE_SQL,
    "priority_timeline": PRIORITY_TIMELINE_SQL,
    "schedule_timeline": SCHEDULE_TIMELINE_SQL,
    "first_reply_at": FIRST_REPLY_AT_SQL,
    "solve_milestones": SOLVE_MILESTONES_SQL,
    "schedule_as_of": SCHEDULE_AS_OF_SQL,
    "first_schedule": FIRST_SCHEDULE_SQL,
    "schedule_segments": SCHEDULE_SEGMENTS_SQL,
    "status_schedule_intervals": STATUS_SCHEDULE_INTERVALS_SQL,
    "week_spans": WEEK_SPANS_SQL,
    "split_by_week": SPLIT_BY_WEEK_SQL,
    "slot_overlaps": SLOT_OVERLAPS_SQL,
    "business_minutes": BUSINESS_MINUTES_SQL,
    "weekly_capacity": WEEKLY_CAPACITY_SQL,
    "ticket_activity_metrics": TICKET_ACTIVITY_METRICS_SQL,
    "ticket_metrics_single": TICKET_METRICS_SINGLE_SQL,
    "ticket_metrics_multi": TICKET_METRICS_MULTI_SQL,
    "sla_applications": SLA_APPLICATIONS_SQL,
    "current_sla_targets": CURRENT_SLA_TARGETS_SQL,
    "sla_metric_by_ticket": SLA_METRIC_BY_TICKET_SQL,
    "sla_policy_target_timeline": SLA_POLICY_TARGET_TIMELINE_SQL,
    "sla_pauses": SLA_PAUSES_SQL,
    "sla_total_paused": SLA_TOTAL_PAUSED_SQL,
    "sla_horizon": SLA_HORIZON_SQL,
    "sla_target_point_in_time": SLA_TARGET_POINT_IN_TIME_SQL,
}

# Reports -------------------------------------------------------------------------------------

STATUS_TRANSITION_MATRIX_SQL = _with(STATUS_TL) + """
SELECT prev_status, status, count(*) AS transitions, count(DISTINCT ticket_id) AS tickets
FROM (SELECT ticket_id, value AS status,
             lag(value) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS prev_status
      FROM status_changes) tr
GROUP BY prev_status, status"""

_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

GROUP_HANDOFF_MATRIX_SQL = f"""
WITH gc AS (SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'group_id'),
pr AS (
  SELECT ticket_id, value, lag(value) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS prev
  FROM gc
),
v AS (SELECT ticket_id, {_INT.format(x='prev')} AS from_group, {_INT.format(x='value')} AS to_group FROM pr)
SELECT from_group, to_group, count(*) AS handoffs, count(DISTINCT ticket_id) AS tickets
FROM v WHERE from_group IS NOT NULL AND to_group IS NOT NULL AND from_group <> to_group
GROUP BY from_group, to_group"""

STATUS_TIME_BY_GROUP_SQL = _with(STATUS_TL, f"""
gc AS (SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'group_id'),
group_tl AS (
  SELECT ticket_id, {_INT.format(x='value')} AS group_id, updated AS start_time,
         coalesce(lead(updated) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST), {AS_OF}) AS end_time
  FROM gc
),
ov AS (
  SELECT s.ticket_id, g.group_id, s.status,
         epoch_us(least(s.end_time, g.end_time)) - epoch_us(greatest(s.start_time, g.start_time)) AS us
  FROM status_tl s JOIN group_tl g
    ON g.ticket_id = s.ticket_id AND s.start_time < g.end_time AND g.start_time < s.end_time
)""") + """
SELECT group_id, status, sum(us) / 60000000.0 AS minutes, count(DISTINCT ticket_id) AS tickets
FROM ov WHERE us > 0 GROUP BY group_id, status"""

SOLVE_REOPEN_CYCLES_SQL = _with(STATUS_TL, """
o AS (
  SELECT ticket_id, value, updated,
         row_number() OVER w AS rn, lead(value) OVER w AS nxt, lead(updated) OVER w AS nxt_at
  FROM status_changes
  WINDOW w AS (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST)
),
s AS (
  SELECT *, rn - row_number() OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS grp
  FROM o WHERE value = 'solved'
),
runs AS (SELECT ticket_id, grp, min(updated) AS solved_at, max(rn) AS last_rn FROM s GROUP BY ticket_id, grp)""") + """
SELECT r.ticket_id, row_number() OVER (PARTITION BY r.ticket_id ORDER BY r.solved_at) AS cycle_number,
       r.solved_at, o.nxt AS next_status, o.nxt_at AS next_at, coalesce(o.nxt = 'open', false) AS reopened
FROM runs r JOIN o ON o.ticket_id = r.ticket_id AND o.rn = r.last_rn"""

REPLIES = """
replies AS (
  SELECT c.id, c.ticket_id, c.user_id, c.created
  FROM comments_once c JOIN staff s ON s.id = c.user_id WHERE c.public
)"""

FIRST_CONTACT_RESOLUTION_SQL = _with(CLEAN_HISTORY, COMMENTS_ONCE, STAFF, ACTIVITY, SOLVES, REPLIES) + """
SELECT t.id AS ticket_id, s.first_solved_at, coalesce(r.n, 0) AS public_replies, coalesce(ro.n, 0) AS reopens,
       coalesce(r.n, 0) <= 1 AND coalesce(ro.n, 0) = 0 AS one_touch
FROM ticket t JOIN solves s ON s.ticket_id = t.id
LEFT JOIN (SELECT p.ticket_id, count(*) AS n FROM replies p JOIN solves s2 ON s2.ticket_id = p.ticket_id
           WHERE p.created <= s2.first_solved_at GROUP BY p.ticket_id) r ON r.ticket_id = t.id
LEFT JOIN reopens ro ON ro.ticket_id = t.id"""

RESPONSES = f"""
responses AS (
  SELECT c.id AS comment_id, c.ticket_id, c.created,
         (SELECT min(p.created) FROM replies p WHERE p.ticket_id = c.ticket_id AND p.created > c.created) AS replied_at
  FROM comments_once c JOIN ticket t ON t.id = c.ticket_id
  WHERE c.user_id = t.requester_id
)"""

COMMENT_RESPONSE_INTERVALS_SQL = _with(COMMENTS_ONCE, STAFF, REPLIES, RESPONSES) + f"""
SELECT comment_id, ticket_id, created, replied_at,
       CASE WHEN replied_at IS NOT NULL THEN {_mins('created', 'replied_at')} END AS wait_minutes
FROM responses"""

COMMENT_WAIT_BUSINESS_MINUTES_SQL = _with(COMMENTS_ONCE, STAFF, REPLIES, RESPONSES, ASSIGNMENTS, f"""
first_sched AS (
  SELECT ticket_id, schedule_id FROM assignments
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_at, schedule_id) = 1
),
waits AS (
  SELECT r.comment_id, r.ticket_id, f.schedule_id, {_mins('r.created', 'r.replied_at')} AS wait_minutes,
         r.created AS bm_start, {_mins('r.created', 'r.replied_at')} AS bm_len
  FROM responses r LEFT JOIN first_sched f ON f.ticket_id = r.ticket_id
  WHERE r.replied_at IS NOT NULL
)""", _business("waits", ["comment_id"])) + """
SELECT w.comment_id, w.ticket_id, w.schedule_id, w.wait_minutes, CAST(b.business AS BIGINT) AS business_minutes
FROM waits w LEFT JOIN waits_b b ON b.comment_id = w.comment_id"""

AGENT_DAILY_ACTIVITY_SQL = _with(CLEAN_HISTORY, COMMENTS_ONCE, STAFF) + """
SELECT user_id, day, sum(c) AS changes, sum(s) AS status_changes, sum(v) AS solves,
       sum(pub) AS public_replies, sum(priv) AS private_notes
FROM (
  SELECT h.user_id, CAST(h.updated AS DATE) AS day, 1 AS c,
         CASE WHEN h.field_name = 'status' THEN 1 ELSE 0 END AS s,
         CASE WHEN h.field_name = 'status' AND h.value = 'solved' THEN 1 ELSE 0 END AS v, 0 AS pub, 0 AS priv
  FROM clean_history h WHERE h.user_id IN (SELECT id FROM staff)
  UNION ALL
  SELECT c.user_id, CAST(c.created AS DATE), 0, 0, 0,
         CASE WHEN c.public THEN 1 ELSE 0 END, CASE WHEN NOT c.public THEN 1 ELSE 0 END
  FROM comments_once c WHERE c.user_id IN (SELECT id FROM staff)
) x
GROUP BY user_id, day"""

AGENT_ACTIVITY_SESSIONS_SQL = _with(CLEAN_HISTORY, COMMENTS_ONCE, STAFF, """
ev AS (
  SELECT h.user_id, h.ticket_id, h.updated AS ev_at FROM clean_history h JOIN staff s ON s.id = h.user_id
  UNION ALL
  SELECT c.user_id, c.ticket_id, c.created FROM comments_once c JOIN staff s ON s.id = c.user_id
),
g AS (
  SELECT *, lag(ev_at) OVER (PARTITION BY user_id ORDER BY ev_at) AS prev_at FROM ev
),
f AS (
  SELECT *, CASE WHEN prev_at IS NULL OR epoch_us(ev_at) - epoch_us(prev_at) > 1800000000 THEN 1 ELSE 0 END AS st FROM g
),
s AS (
  SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ev_at, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f
)""") + """
SELECT user_id, min(ev_at) AS session_start, max(ev_at) AS session_end, count(*) AS events,
       count(DISTINCT ticket_id) AS tickets
FROM s GROUP BY user_id, sid"""

COMMENT_VOLUME_BY_HOUR_OF_WEEK_SQL = _with(COMMENTS_ONCE, STAFF) + """
SELECT CAST(dayofweek(c.created) + 1 AS INTEGER) AS weekday, CAST(hour(c.created) AS INTEGER) AS hour,
       CASE WHEN c.user_id IN (SELECT id FROM staff) THEN 'staff'
            WHEN c.user_id = t.requester_id THEN 'requester' ELSE 'other' END AS author_kind,
       count(*) AS comments, count(DISTINCT c.ticket_id) AS tickets
FROM comments_once c LEFT JOIN ticket t ON t.id = c.ticket_id
GROUP BY ALL"""

TOP_AGENTS_BY_REPLIES_MONTHLY_SQL = _with(COMMENTS_ONCE, STAFF, REPLIES) + """
SELECT month, CAST(rnk AS INTEGER) AS rank, user_id, replies, tickets FROM (
  SELECT month, user_id, replies, tickets,
         row_number() OVER (PARTITION BY month ORDER BY replies DESC, user_id) AS rnk
  FROM (SELECT CAST(date_trunc('month', created) AS DATE) AS month, user_id, count(*) AS replies,
               count(DISTINCT ticket_id) AS tickets
        FROM replies GROUP BY ALL) m
) r WHERE rnk <= 10"""

PRIORITY_ESCALATIONS_SQL = """
WITH pc AS (SELECT DISTINCT ticket_id, value, updated FROM ticket_field_history WHERE field_name = 'priority'),
r AS (
  SELECT ticket_id, value,
         CASE value WHEN 'low' THEN 1 WHEN 'normal' THEN 2 WHEN 'high' THEN 3 WHEN 'urgent' THEN 4 END AS rk,
         lag(value) OVER (PARTITION BY ticket_id ORDER BY updated, value NULLS FIRST) AS prev
  FROM pc
),
q AS (
  SELECT *, CASE prev WHEN 'low' THEN 1 WHEN 'normal' THEN 2 WHEN 'high' THEN 3 WHEN 'urgent' THEN 4 END AS prk FROM r
)
SELECT ticket_id, count(CASE WHEN rk > prk THEN 1 END) AS escalations,
       count(CASE WHEN rk < prk THEN 1 END) AS de_escalations, arg_max(value, rk) AS max_priority
FROM q GROUP BY ticket_id"""

DAILY_STATUS_BACKLOG_SQL = _with(STATUS_TL, """
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-31', INTERVAL 1 DAY) g(d)
)""") + """
SELECT d.day, s.status, count(DISTINCT s.ticket_id) AS tickets
FROM days d JOIN status_tl s
  ON s.start_time < CAST(d.day + 1 AS TIMESTAMPTZ) AND s.end_time >= CAST(d.day + 1 AS TIMESTAMPTZ)
GROUP BY d.day, s.status"""

OPEN_TICKET_AGING_SQL = _with(STATUS_TL) + f"""
SELECT t.id AS ticket_id, l.value AS status, {_mins('t.created_at', AS_OF)} AS age_minutes,
       CASE WHEN {_mins('t.created_at', AS_OF)} < 1440 THEN 'under_1d'
            WHEN {_mins('t.created_at', AS_OF)} < 10080 THEN 'under_7d'
            WHEN {_mins('t.created_at', AS_OF)} < 43200 THEN 'under_30d' ELSE 'older' END AS bucket
FROM ticket t JOIN (
  SELECT ticket_id, value FROM status_changes
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated DESC, value DESC NULLS LAST) = 1
) l ON l.ticket_id = t.id
WHERE l.value NOT IN ('solved', 'closed')"""

_AT = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

TICKET_STATE_AS_OF_SQL = f"""
WITH last AS (
  SELECT ticket_id, field_name, value FROM (SELECT DISTINCT ticket_id, field_name, value, updated
                                            FROM ticket_field_history
                                            WHERE field_name IN ('status', 'priority', 'assignee_id', 'group_id')
                                              AND updated <= {_AT}) x
  QUALIFY row_number() OVER (PARTITION BY ticket_id, field_name ORDER BY updated DESC, value DESC NULLS LAST) = 1
)
SELECT t.id AS ticket_id,
       max(CASE WHEN l.field_name = 'status' THEN l.value END) AS status,
       max(CASE WHEN l.field_name = 'priority' THEN l.value END) AS priority,
       max(CASE WHEN l.field_name = 'assignee_id' THEN {_INT.format(x='l.value')} END) AS assignee_id,
       max(CASE WHEN l.field_name = 'group_id' THEN {_INT.format(x='l.value')} END) AS group_id
FROM ticket t LEFT JOIN last l ON l.ticket_id = t.id
WHERE t.created_at <= {_AT}
GROUP BY t.id"""

TICKET_LIFECYCLE_LOG_SQL = _with(COMMENTS_ONCE, ASSIGNMENTS, """
ev AS (
  SELECT ticket_id, updated AS event_time, 'change' AS event_type, field_name AS name, value, user_id AS actor_id
  FROM (SELECT DISTINCT ticket_id, field_name, value, updated, user_id FROM ticket_field_history) h
  UNION ALL
  SELECT ticket_id, created, 'comment', CASE WHEN public THEN 'public' WHEN NOT public THEN 'private' END,
         CAST(id AS VARCHAR), user_id
  FROM comments_once
  UNION ALL
  SELECT ticket_id, created_at, 'schedule', NULL, CAST(schedule_id AS VARCHAR), NULL FROM assignments
  UNION ALL
  SELECT ticket_id, time, 'sla', metric, CAST(instance_id AS VARCHAR), NULL
  FROM (SELECT DISTINCT ticket_id, instance_id, metric, sla_policy_id, time FROM sla_policy_event) e
)""") + """
SELECT ticket_id,
       row_number() OVER (PARTITION BY ticket_id ORDER BY event_time, event_type NULLS FIRST, name NULLS FIRST,
                                                      value NULLS FIRST, actor_id NULLS FIRST) AS seq,
       event_time, event_type, name, value, actor_id
FROM ev"""


def _median_cte(name: str, src: str, col: str) -> str:
    return f"""
{name} AS (
  SELECT month, {col} AS v FROM (
    SELECT month, {col}, row_number() OVER (PARTITION BY month ORDER BY {col}) AS rn,
           count(*) OVER (PARTITION BY month) AS n
    FROM {src} WHERE {col} IS NOT NULL
  ) x WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
)"""


MONTHLY_TICKET_KPIS_SQL = _with(*_dedupe(_BASE + _wide_ctes("single", "wide_s") + [f"""
base AS (
  SELECT w.*, CAST(date_trunc('month', t.created_at) AS DATE) AS month
  FROM wide_s w JOIN ticket t ON t.id = w.ticket_id
)""", _median_cte("med_reply", "base", "reply_time_in_calendar_minutes"),
    _median_cte("med_full", "base", "full_resolution_time_in_calendar_minutes")])) + """
SELECT b.month, count(*) AS tickets, count(b.solved_at) AS solved_tickets,
       any_value(r.v) AS median_reply_minutes, any_value(f.v) AS median_full_resolution_minutes,
       count(CASE WHEN b.reopens > 0 THEN 1 END) / count(*)::DOUBLE AS reopened_share
FROM base b LEFT JOIN med_reply r ON r.month = b.month LEFT JOIN med_full f ON f.month = b.month
GROUP BY b.month"""

TICKET_METRICS_BY_GROUP_MONTH_SQL = _with(*_dedupe(_BASE + _wide_ctes("multi", "wide_m"))) + """
SELECT t.group_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month, count(*) AS tickets,
       CAST(sum(w.reopens) AS BIGINT) AS reopens, CAST(sum(w.replies) AS BIGINT) AS replies,
       avg(w.reply_time_in_business_minutes) AS avg_reply_business_minutes,
       CAST(sum(w.requester_wait_time_in_business_minutes) AS BIGINT) AS total_requester_wait_business_minutes
FROM wide_m w JOIN ticket t ON t.id = w.ticket_id
GROUP BY ALL"""

_DURATION_COLUMNS = [f"{x}_in_{k}_minutes" for x in ("reply_time", "first_resolution_time", "full_resolution_time",
                                                     "agent_wait_time", "requester_wait_time", "on_hold_time")
                     for k in ("calendar", "business")]

TICKET_METRICS_MODE_DIFF_SQL = _with(*_dedupe(_BASE + _wide_ctes("single", "wide_s") + _wide_ctes("multi", "wide_m"))) + \
    "\nUNION ALL\n".join(f"""
SELECT coalesce(s.ticket_id, m.ticket_id) AS ticket_id, '{c}' AS metric_column,
       s.{c} AS single_value, m.{c} AS multi_value
FROM wide_s s FULL JOIN wide_m m ON m.ticket_id = s.ticket_id
WHERE s.{c} IS DISTINCT FROM m.{c}""" for c in _DURATION_COLUMNS)

ORACLES.update({
    "status_transition_matrix": STATUS_TRANSITION_MATRIX_SQL,
    "group_handoff_matrix": GROUP_HANDOFF_MATRIX_SQL,
    "status_time_by_group": STATUS_TIME_BY_GROUP_SQL,
    "solve_reopen_cycles": SOLVE_REOPEN_CYCLES_SQL,
    "first_contact_resolution": FIRST_CONTACT_RESOLUTION_SQL,
    "comment_response_intervals": COMMENT_RESPONSE_INTERVALS_SQL,
    "comment_wait_business_minutes": COMMENT_WAIT_BUSINESS_MINUTES_SQL,
    "agent_daily_activity": AGENT_DAILY_ACTIVITY_SQL,
    "agent_activity_sessions": AGENT_ACTIVITY_SESSIONS_SQL,
    "comment_volume_by_hour_of_week": COMMENT_VOLUME_BY_HOUR_OF_WEEK_SQL,
    "top_agents_by_replies_monthly": TOP_AGENTS_BY_REPLIES_MONTHLY_SQL,
    "priority_escalations": PRIORITY_ESCALATIONS_SQL,
    "daily_status_backlog": DAILY_STATUS_BACKLOG_SQL,
    "agent_open_ticket_load": AGENT_OPEN_TICKET_LOAD_SQL,
    "open_ticket_aging": OPEN_TICKET_AGING_SQL,
    "ticket_state_as_of": TICKET_STATE_AS_OF_SQL,
    "ticket_lifecycle_log": TICKET_LIFECYCLE_LOG_SQL,
    "monthly_ticket_kpis": MONTHLY_TICKET_KPIS_SQL,
    "ticket_metrics_by_group_month": TICKET_METRICS_BY_GROUP_MONTH_SQL,
    "ticket_metrics_mode_diff": TICKET_METRICS_MODE_DIFF_SQL,
})

# Cleaning and data quality ---------------------------------------------------------------------

CLEAN_FIELD_HISTORY_SQL = """
SELECT ticket_id, field_name, value, updated, user_id, min(_synced_at) AS first_synced_at, count(*) AS copies
FROM ticket_field_history GROUP BY ALL"""

CLEAN_TICKET_COMMENTS_SQL = """
SELECT c.id, c.ticket_id, c.user_id, c.public, c.created, c.body, c.via_channel, a.first_synced_at, a.copies
FROM (SELECT * FROM ticket_comment QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1) c
JOIN (SELECT id, min(_synced_at) AS first_synced_at, count(*) AS copies FROM ticket_comment GROUP BY id) a
  ON a.id = c.id"""

LOAD_HELP_DESK_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name}) x) AS rows_kept"
    for name, cols in [
        ("ticket", "*"), ("ticket_field_history", "ticket_id, field_name, value, updated, user_id"),
        ("ticket_comment", "id"), ("desk_user", "*"),
        ("ticket_schedule", "ticket_id, schedule_id, created_at"), ("schedule", "*"), ("time_zone", "*"),
        ("daylight_time", "*"), ("sla_policy_event", "ticket_id, instance_id, metric, sla_policy_id, time"),
        ("sla_policy_metric_history", "*")])

QUARANTINE_HISTORY_ROWS_SQL = _with(CLEAN_HISTORY) + """
SELECT * FROM (
  SELECT h.ticket_id, h.field_name, h.value, h.updated, h.user_id,
         CASE WHEN t.id IS NULL THEN 'unknown_ticket'
              WHEN h.field_name = 'status' AND (h.value IS NULL OR h.value NOT IN
                   ('new', 'open', 'pending', 'hold', 'solved', 'closed')) THEN 'bad_status'
              WHEN h.field_name = 'priority' AND h.value IS NOT NULL AND h.value NOT IN
                   ('low', 'normal', 'high', 'urgent') THEN 'bad_priority'
              WHEN h.updated < t.created_at THEN 'before_creation' END AS reason
  FROM clean_history h LEFT JOIN ticket t ON t.id = h.ticket_id
) q WHERE reason IS NOT NULL"""

HISTORY_QUALITY_REPORT_SQL = """
WITH changes AS (SELECT DISTINCT ticket_id, field_name, value, updated, user_id FROM ticket_field_history),
tied AS (
  SELECT field_name, count(*) AS n FROM (
    SELECT field_name, ticket_id, updated FROM (SELECT DISTINCT field_name, ticket_id, updated, value FROM changes) d
    GROUP BY ALL HAVING count(*) >= 2) x
  GROUP BY field_name
)
SELECT r.field_name, r.rows, c.changes, c.null_values, coalesce(tied.n, 0) AS tied_instants, r.late_rows, r.tickets
FROM (SELECT field_name, count(*) AS rows,
             count(CASE WHEN epoch_us(_synced_at) - epoch_us(updated) > 86400000000 THEN 1 END) AS late_rows,
             count(DISTINCT ticket_id) AS tickets
      FROM ticket_field_history GROUP BY field_name) r
JOIN (SELECT field_name, count(*) AS changes, count(CASE WHEN value IS NULL THEN 1 END) AS null_values
      FROM changes GROUP BY field_name) c ON c.field_name = r.field_name
LEFT JOIN tied ON tied.field_name = r.field_name"""

_REFS = [
    ("ticket_field_history.ticket_id", "ticket_field_history", "ticket_id", "ticket", "id"),
    ("ticket_comment.ticket_id", "ticket_comment", "ticket_id", "ticket", "id"),
    ("ticket_schedule.ticket_id", "ticket_schedule", "ticket_id", "ticket", "id"),
    ("sla_policy_event.ticket_id", "sla_policy_event", "ticket_id", "ticket", "id"),
    ("ticket.assignee_id", "ticket", "assignee_id", "desk_user", "id"),
    ("ticket.requester_id", "ticket", "requester_id", "desk_user", "id"),
    ("ticket_field_history.user_id", "ticket_field_history", "user_id", "desk_user", "id"),
    ("ticket_comment.user_id", "ticket_comment", "user_id", "desk_user", "id"),
    ("ticket_schedule.schedule_id", "ticket_schedule", "schedule_id", "schedule", "id"),
    ("sla_policy_event.sla_policy_id", "sla_policy_event", "sla_policy_id", "sla_policy_metric_history",
     "sla_policy_id"),
    ("schedule.time_zone", "schedule", "time_zone", "time_zone", "time_zone"),
]

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ref}' AS reference, count(*) AS checked,
       count(CASE WHEN s.{col} NOT IN (SELECT {key} FROM {dst} WHERE {key} IS NOT NULL) THEN 1 END) AS missing,
       count(DISTINCT CASE WHEN s.{col} NOT IN (SELECT {key} FROM {dst} WHERE {key} IS NOT NULL) THEN s.{col} END)
         AS distinct_missing
FROM {src} s WHERE s.{col} IS NOT NULL""" for ref, src, col, dst, key in _REFS)

SCHEDULE_SLOT_CHECK_SQL = """
WITH s AS (SELECT DISTINCT id, start_time, end_time, start_time_utc, end_time_utc, time_zone FROM schedule)
SELECT s.id AS schedule_id, s.start_time,
       CAST(round(s.start_time - 60 * z.standard_offset) AS BIGINT) AS expected_utc_start,
       CASE WHEN z.standard_offset IS NOT NULL THEN
            s.start_time_utc = CAST(round(s.start_time - 60 * z.standard_offset) AS BIGINT)
            AND s.end_time_utc = CAST(round(s.end_time - 60 * z.standard_offset) AS BIGINT) END AS utc_consistent,
       s.start_time_utc < 0 OR s.end_time_utc > 10080 AS outside_week,
       EXISTS (SELECT 1 FROM s o WHERE o.id = s.id AND o.start_time <> s.start_time
               AND s.start_time < o.end_time AND o.start_time < s.end_time) AS overlaps,
       s.end_time - s.start_time AS slot_minutes
FROM s LEFT JOIN time_zone z ON z.time_zone = s.time_zone"""

INCREMENTAL_TICKET_METRICS_SQL = _with(*_dedupe(_BASE + _wide_ctes("multi", "wide_m"))) + """
SELECT ticket_id, reopens, replies, solved_at, reply_time_in_calendar_minutes, reply_time_in_business_minutes,
       full_resolution_time_in_calendar_minutes, requester_wait_time_in_business_minutes
FROM wide_m"""

ORACLES.update({
    "clean_field_history": CLEAN_FIELD_HISTORY_SQL,
    "merge_field_history_increments": CLEAN_FIELD_HISTORY_SQL,
    "clean_ticket_comments": CLEAN_TICKET_COMMENTS_SQL,
    "load_help_desk_tables": LOAD_HELP_DESK_TABLES_SQL,
    "quarantine_history_rows": QUARANTINE_HISTORY_ROWS_SQL,
    "history_quality_report": HISTORY_QUALITY_REPORT_SQL,
    "orphan_reference_report": ORPHAN_REFERENCE_REPORT_SQL,
    "schedule_slot_check": SCHEDULE_SLOT_CHECK_SQL,
    "incremental_ticket_metrics": INCREMENTAL_TICKET_METRICS_SQL,
})

# Dated opening hours -----------------------------------------------------------------------------

DATED_SLOTS_SQL = """
WITH weeks AS (
  SELECT w AS week_start
  FROM generate_series(TIMESTAMPTZ '2023-12-31 00:00:00+00', TIMESTAMPTZ '2025-02-02 00:00:00+00',
                       INTERVAL 7 DAY) g(w)
),
slots AS (SELECT DISTINCT id, start_time, end_time, time_zone FROM schedule),
offsets AS (
  SELECT s.id, s.start_time, s.end_time, w.week_start,
         coalesce((SELECT max(d.daylight_offset) FROM daylight_time d
                   WHERE d.time_zone = s.time_zone
                     AND w.week_start + INTERVAL 1 DAY BETWEEN d.daylight_start AND d.daylight_end),
                  z.standard_offset) AS offset_hours
  FROM slots s JOIN time_zone z ON z.time_zone = s.time_zone, weeks w
)
SELECT id AS schedule_id, week_start,
       to_timestamp(epoch(week_start) + (start_time - 60 * offset_hours) * 60) AS slot_start,
       to_timestamp(epoch(week_start) + (end_time - 60 * offset_hours) * 60) AS slot_end,
       offset_hours
FROM offsets"""

ORACLES["dated_slots"] = DATED_SLOTS_SQL
