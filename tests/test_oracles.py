"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest
from compare import assert_same_rows, data_dir

from deskpulse.plans import jobs
from deskpulse.plans.oracle_sql import ORACLES

SLOW_ON_LARGER = {"ticket_metrics_single", "ticket_metrics_multi", "ticket_metrics_mode_diff",
                  "monthly_ticket_kpis", "ticket_metrics_by_group_month", "incremental_ticket_metrics"}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_on_smallest_tables(spark, tmp_path, name):
    folder = data_dir("sf0.001")
    job = getattr(jobs, name)
    kwargs = {"store_root": str(tmp_path)} if "store_root" in job.__code__.co_varnames else {}
    assert_same_rows(job(spark, folder, **kwargs), folder, ORACLES[name])


@pytest.mark.parametrize("name", ["wait_times_multi", "reply_time_single", "sla_pauses", "sla_horizon",
                                  "status_time_by_group", "agent_activity_sessions", "ticket_lifecycle_log",
                                  "solve_reopen_cycles", "daily_status_backlog", "agent_open_ticket_load"])
def test_matches_sql_on_larger_tables(spark, name):
    folder = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, ORACLES[name])


@pytest.mark.parametrize("name", ["reply_time_multi", "wait_times_single", "ticket_activity_metrics",
                                  "comment_response_intervals", "history_quality_report", "agent_open_ticket_load"])
def test_matches_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, ORACLES[name])
