"""The wide per-ticket metrics table, in single- or multi-schedule mode.

One row per ticket: the eleven activity columns and the twelve duration
columns (reply, first and full resolution, and the three wait times, each in
calendar and business minutes).  Every input is one row per ticket, so the
left joins below are all on ``ticket_id``; adaptive execution picks the join
strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators import durations as D
from deskpulse.operators.activity import ACTIVITY_COLUMNS, ticket_activity_metrics
from deskpulse.sources.tables import HelpDeskTables

DURATION_METRICS = ["reply_time", "first_resolution_time", "full_resolution_time",
                    "agent_wait_time", "requester_wait_time", "on_hold_time"]
DURATION_COLUMNS = [f"{m}_in_{kind}_minutes" for m in DURATION_METRICS for kind in ("calendar", "business")]
TICKET_METRICS_COLUMNS = ["ticket_id", *ACTIVITY_COLUMNS, *DURATION_COLUMNS]

MODES = ("single", "multi")


def duration_views(t: HelpDeskTables, mode: str, as_of: str) -> dict[str, DataFrame]:
    """The four duration results of one mode, keyed by their view names."""
    if mode == "single":
        return {
            "reply_time": D.reply_time_single(t),
            "first_resolution_time": D.first_resolution_time_single(t),
            "full_resolution_time": D.full_resolution_time_single(t),
            "wait_times": D.wait_times_single(t, as_of),
        }
    if mode == "multi":
        return {
            "reply_time": D.reply_time_multi(t),
            "first_resolution_time": D.first_resolution_time_multi(t),
            "full_resolution_time": D.full_resolution_time_multi(t),
            "wait_times": D.wait_times_multi(t, as_of),
        }
    raise ValueError(f"mode must be one of {MODES}")


def ticket_metrics(t: HelpDeskTables, mode: str, as_of: str,
                   durations: dict[str, DataFrame] | None = None) -> DataFrame:
    """The 24-column wide metrics table for ``mode``; tickets missing from a duration get NULLs.

    The clean change log feeds a dozen branches here; it is
    de-duplicated once and read back from files.
    """
    if durations is None:
        t = t.materialized()
        durations = {"single": lambda: {"stops": D.single_schedule_durations(t), "waits": D.wait_times_single(t, as_of)},
                     "multi": lambda: {"stops": D.multi_schedule_durations(t), "waits": D.wait_times_multi(t, as_of)}}[mode]()
    wide = ticket_activity_metrics(t)
    for df in durations.values():
        wide = wide.join(df, "ticket_id", "left")
    return wide.select(*[F.col(c) for c in TICKET_METRICS_COLUMNS])
