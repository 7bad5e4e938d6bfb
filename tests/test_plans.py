"""Physical plans: no Python UDFs, no Cartesian products, pruned scans."""

import pytest
from compare import data_dir

from deskpulse.plans import jobs

JOBS = ["ticket_metrics_single", "ticket_metrics_multi", "wait_times_multi", "sla_response_time_targets",
        "status_time_by_group", "comment_response_intervals", "daily_status_backlog", "orphan_reference_report",
        "ticket_lifecycle_log", "agent_activity_sessions", "load_help_desk_tables", "monthly_ticket_kpis"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


#: Most shuffles of an ordered job where nothing is broadcast for its size.
MOST_SHUFFLES = {"status_transitions": 5, "status_schedule_intervals": 8, "status_time_by_group": 8, "wait_times_multi": 11}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, tmp_path, name):
    job = getattr(jobs, name)
    kwargs = {"store_root": str(tmp_path)} if "store_root" in job.__code__.co_varnames else {}
    plan = _plan(job(spark, data_dir("sf0.001"), **kwargs))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_status_timeline_reads_only_needed_columns(spark):
    plan = _plan(jobs.status_timeline(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "ticket_field_history" in line and "ReadSchema" in line]
    assert scan, plan
    assert "_synced_at" not in scan[0] and "user_id" not in scan[0]
    assert "PushedFilters" in scan[0] and "field_name" in scan[0]


@pytest.mark.parametrize("name", MOST_SHUFFLES)
def test_ordered_steps_shuffle_the_rows_once(spark, name):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    shuffles = [line for line in lines if line.lstrip(" :+-|").startswith("Exchange ")]
    assert len(shuffles) <= MOST_SHUFFLES[name]


def test_sla_starts_are_not_paired_with_priority_intervals(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        lines = _plan(jobs.sla_metric_by_ticket(spark, data_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not [line for line in lines if "Join" in line and "sla_applied_at" in line]
