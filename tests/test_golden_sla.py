"""Hand-derived SLA cases: instance starts, targets, pauses and deadlines."""

from builders import assign, build_tables, change, policy, rows_by, sla_event, status, ticket, utc

from deskpulse.operators import sla as S

AS_OF = "2025-03-01 00:00:00"
PRIORITIES = ("low", "normal", "high", "urgent")


def _policies(target=120, business_hours=True, metrics=("agent_work_time", "requester_wait_time",
                                                         "first_reply_time", "next_reply_time")):
    return [policy(m, p, target, business_hours) for m in metrics for p in PRIORITIES]


def _deadline(spark, start, history=(), target=120, business_hours=True, schedule=1,
              metric="agent_work_time", as_of=AS_OF):
    created = "2024-01-01 00:00"
    hist = [change(1, "priority", created, "normal"), status(1, created, "open")] + list(history)
    t = build_tables(spark, tickets=[ticket(1, created)], history=hist,
                     assignments=[] if schedule is None else [assign(1, schedule, created)],
                     sla_events=[sla_event(1, metric, start)],
                     policies=_policies(target, business_hours))
    rows = S.sla_response_time_targets(t, as_of).collect()
    assert len(rows) == 1
    return rows[0]["breach_time"]


def test_business_deadline_next_morning(spark):
    assert _deadline(spark, "2024-01-08 16:00") == utc("2024-01-09 10:00")


def test_business_deadline_over_weekend(spark):
    assert _deadline(spark, "2024-01-12 16:00") == utc("2024-01-15 10:00")


def test_target_running_out_at_closing_time(spark):
    assert _deadline(spark, "2024-01-08 09:00", target=480) == utc("2024-01-08 17:00")


def test_pause_is_subtracted_before_counting(spark):
    history = [status(1, "2024-01-08 10:00", "pending"), status(1, "2024-01-08 11:00", "open")]
    assert _deadline(spark, "2024-01-08 09:00", history) == utc("2024-01-08 12:00")


def test_two_pauses_in_one_minute_the_second_without_end(spark):
    history = [status(1, "2024-01-08 10:00:10", "pending"), status(1, "2024-01-08 10:00:20", "open"),
               status(1, "2024-01-08 10:00:40", "pending")]
    assert _deadline(spark, "2024-01-08 09:00", history) is None


def test_pause_over_night(spark):
    history = [status(1, "2024-01-08 18:00", "pending"), status(1, "2024-01-09 10:00", "open")]
    assert _deadline(spark, "2024-01-08 16:00", history) == utc("2024-01-09 11:00")


def test_calendar_deadline_adds_pauses_for_agent_work_only(spark):
    history = [status(1, "2024-01-08 10:00", "pending"), status(1, "2024-01-08 11:00", "open")]
    assert _deadline(spark, "2024-01-08 09:00", history, business_hours=False) == utc("2024-01-08 12:00")
    assert _deadline(spark, "2024-01-08 09:00", history, business_hours=False,
                     metric="requester_wait_time") == utc("2024-01-08 11:00")


def test_daylight_saving_shifts_the_slots(spark):
    assert _deadline(spark, "2024-03-08 21:00", schedule=3) == utc("2024-03-11 14:00")


def test_open_pause_leaves_no_deadline(spark):
    history = [status(1, "2024-01-08 16:30", "pending")]
    assert _deadline(spark, "2024-01-08 16:00", history) is None


def test_calendar_deadline_without_schedule(spark):
    assert _deadline(spark, "2024-01-08 09:00", business_hours=False, schedule=None) == utc("2024-01-08 11:00")


def test_business_deadline_without_schedule_is_null(spark):
    assert _deadline(spark, "2024-01-08 09:00", schedule=None) is None


def test_both_pausing_metrics_keep_their_own_pauses(spark):
    history = [status(1, "2024-01-08 09:00", "new"), status(1, "2024-01-08 10:00", "open"),
               status(1, "2024-01-08 11:00", "pending"), status(1, "2024-01-08 13:00", "hold"),
               status(1, "2024-01-08 14:00", "solved"), status(1, "2024-01-09 10:00", "open"),
               status(1, "2024-01-09 12:00", "solved")]
    hist = [change(1, "priority", "2024-01-08 09:00", "normal")] + history
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")], history=hist,
                     assignments=[assign(1, 1, "2024-01-08 09:00")],
                     sla_events=[sla_event(1, "agent_work_time", "2024-01-08 09:00"),
                                 sla_event(1, "requester_wait_time", "2024-01-08 09:00")],
                     policies=_policies(120, False))
    got = {r.metric: r.breach_time for r in S.sla_response_time_targets(t, AS_OF).collect()}
    assert got == {"agent_work_time": utc("2024-01-09 10:00"), "requester_wait_time": utc("2024-01-08 11:00")}
    pauses = sorted((r.metric, r.pause_time, r.resume_time) for r in S.sla_pauses(t, S.sla_metric_by_ticket(t)).collect())
    assert pauses == [("agent_work_time", utc("2024-01-08 11:00"), utc("2024-01-09 10:00")),
                      ("requester_wait_time", utc("2024-01-08 11:00"), utc("2024-01-08 13:00"))]


def test_reply_instances_are_named_first_and_next(spark):
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 08:00")],
                     sla_events=[sla_event(1, "reply_time", "2024-01-08 09:30"),
                                 sla_event(1, "reply_time", "2024-01-08 09:00"),
                                 sla_event(1, "reply_time", "2024-01-08 11:00", instance=2)])
    got = {r.metric: r.sla_applied_at for r in S.sla_applications(t.sla_events).collect()}
    assert got == {"first_reply_time": utc("2024-01-08 09:00"), "next_reply_time": utc("2024-01-08 11:00")}


def test_priority_changed_at_the_start_instant_applies(spark):
    history = [change(1, "priority", "2024-01-08 08:00", "normal"), change(1, "priority", "2024-01-08 09:00", "high"),
               change(2, "priority", "2024-01-08 10:00", "high")]
    pols = [policy("agent_work_time", "normal", 240), policy("agent_work_time", "high", 60)]
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 08:00"), ticket(2, "2024-01-08 08:00")],
                     history=history, policies=pols,
                     sla_events=[sla_event(1, "agent_work_time", "2024-01-08 09:00"),
                                 sla_event(2, "agent_work_time", "2024-01-08 09:00")])
    got = rows_by(S.sla_metric_by_ticket(t))
    assert set(got) == {1} and got[1]["target"] == 60


def test_newest_policy_version_applies_to_older_instances(spark):
    pols = [policy("agent_work_time", "normal", 240, at="2024-01-01 00:00"),
            policy("agent_work_time", "normal", 120, at="2024-01-10 00:00")]
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 08:00")],
                     history=[change(1, "priority", "2024-01-08 08:00", "normal")], policies=pols,
                     sla_events=[sla_event(1, "agent_work_time", "2024-01-08 09:00")])
    assert rows_by(S.sla_metric_by_ticket(t))[1]["target"] == 120
    point = rows_by(S.sla_target_point_in_time(t))[1]
    assert (point["target"], point["current_target"], point["changed"]) == (240, 120, True)
