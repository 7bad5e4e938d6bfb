"""Hand-derived duration cases: calendar / business minutes in both modes."""

from builders import assign, build_tables, change, comment, rows_by, status, ticket

from deskpulse.operators import durations as D
from deskpulse.operators import timelines as TL
from deskpulse.operators.activity import ticket_activity_metrics

AS_OF = "2025-03-01 00:00:00"


def _reply(spark, created, comments, assignments):
    t = build_tables(spark, tickets=[ticket(1, created)], comments=comments, assignments=assignments,
                     history=[status(1, created, "new", 100)])
    single = rows_by(D.reply_time_single(t))[1]
    multi = rows_by(D.reply_time_multi(t))[1]
    return ((single["reply_time_in_calendar_minutes"], single["reply_time_in_business_minutes"]),
            (multi["reply_time_in_calendar_minutes"], multi["reply_time_in_business_minutes"]))


def test_first_reply_ignores_requester_and_private_notes(spark):
    comments = [comment(1, 1, "2024-01-08 10:05", user=100), comment(2, 1, "2024-01-08 10:10", public=False),
                comment(3, 1, "2024-01-08 11:30")]
    assert _reply(spark, "2024-01-08 10:00", comments, [assign(1, 1, "2024-01-08 10:00")]) == ((90, 90), (90, 90))


def test_weeks_start_on_sunday(spark):
    got = _reply(spark, "2024-01-12 16:00", [comment(1, 1, "2024-01-15 10:00")], [assign(1, 1, "2024-01-12 16:00")])
    assert got == ((3960, 120), (3960, 120))


def test_no_slot_touched_gives_null_business(spark):
    got = _reply(spark, "2024-01-13 10:00", [comment(1, 1, "2024-01-13 12:00")], [assign(1, 1, "2024-01-13 10:00")])
    assert got == ((120, None), (120, None))


def test_touching_a_slot_edge_gives_zero(spark):
    got = _reply(spark, "2024-01-08 08:00", [comment(1, 1, "2024-01-08 09:00")], [assign(1, 1, "2024-01-08 08:00")])
    assert got == ((60, 0), (60, 0))


def test_multi_clock_starts_at_first_assignment(spark):
    got = _reply(spark, "2024-01-08 09:00", [comment(1, 1, "2024-01-08 11:00")], [assign(1, 1, "2024-01-08 10:00")])
    assert got == ((120, 120), (60, 60))


def test_segments_are_rounded_separately(spark):
    got = _reply(spark, "2024-01-08 10:00:20", [comment(1, 1, "2024-01-08 10:03:20")],
                 [assign(1, 1, "2024-01-08 10:00:20"), assign(1, 1, "2024-01-08 10:01:50")])
    assert got == ((3, 3), (4, 4))


def test_unanswered_ticket_is_null(spark):
    got = _reply(spark, "2024-01-08 09:00", [comment(1, 1, "2024-01-08 09:05", user=100)],
                 [assign(1, 1, "2024-01-08 09:00")])
    assert got == ((None, None), (None, None))


def _resolution(spark, history, assignments, created="2024-01-08 09:00"):
    t = build_tables(spark, tickets=[ticket(1, created)], history=history, assignments=assignments)
    out = {}
    for name, fn in [("first_single", D.first_resolution_time_single), ("first_multi", D.first_resolution_time_multi),
                     ("full_single", D.full_resolution_time_single), ("full_multi", D.full_resolution_time_multi)]:
        row = rows_by(fn(t)).get(1)
        metric = "first_resolution_time" if name.startswith("first") else "full_resolution_time"
        out[name] = None if row is None else (row[f"{metric}_in_calendar_minutes"], row[f"{metric}_in_business_minutes"])
    return out


def test_schedule_change_before_solve(spark):
    got = _resolution(spark, [status(1, "2024-01-08 09:00", "new"), status(1, "2024-01-08 15:00", "solved")],
                      [assign(1, 1, "2024-01-08 09:00"), assign(1, 2, "2024-01-08 12:00")])
    assert got["first_single"] == (360, 120)
    assert got["first_multi"] == (360, 300)


def test_assignment_at_the_solve_instant_does_not_count_in_single_mode(spark):
    got = _resolution(spark, [status(1, "2024-01-08 09:00", "new"), status(1, "2024-01-08 15:00", "solved")],
                      [assign(1, 1, "2024-01-08 09:00"), assign(1, 2, "2024-01-08 15:00")])
    assert got["first_single"] == (360, 360)
    assert got["first_multi"] == (360, 360)


REOPENED = [status(1, "2024-01-08 09:00", "new"), status(1, "2024-01-08 10:00", "open"),
            status(1, "2024-01-08 11:00", "pending"), status(1, "2024-01-08 13:00", "hold"),
            status(1, "2024-01-08 14:00", "solved"), status(1, "2024-01-09 10:00", "open"),
            status(1, "2024-01-09 12:00", "solved")]


def test_reopened_ticket_resolution_and_waits(spark):
    got = _resolution(spark, REOPENED, [assign(1, 1, "2024-01-08 09:00")])
    assert got["first_single"] == (300, 300) and got["first_multi"] == (300, 300)
    assert got["full_single"] == (1620, 660) and got["full_multi"] == (1620, 660)
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")], history=REOPENED,
                     assignments=[assign(1, 1, "2024-01-08 09:00")])
    for fn in (D.wait_times_single, D.wait_times_multi):
        row = rows_by(fn(t, AS_OF))[1]
        assert (row["agent_wait_time_in_calendar_minutes"], row["agent_wait_time_in_business_minutes"]) == (120, 120)
        assert (row["requester_wait_time_in_calendar_minutes"], row["requester_wait_time_in_business_minutes"]) == (300, 300)
        assert (row["on_hold_time_in_calendar_minutes"], row["on_hold_time_in_business_minutes"]) == (60, 60)
    activity = rows_by(ticket_activity_metrics(t))[1]
    assert activity["reopens"] == 1


def test_open_ticket_waits_and_missing_resolution(spark):
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")], history=[status(1, "2024-01-08 09:00", "open")],
                     assignments=[assign(1, 1, "2024-01-08 09:00")])
    as_of = "2024-01-09 12:00:00"
    single = rows_by(D.wait_times_single(t, as_of))[1]
    multi = rows_by(D.wait_times_multi(t, as_of))[1]
    assert (single["requester_wait_time_in_calendar_minutes"], single["requester_wait_time_in_business_minutes"]) == (1620, None)
    assert (multi["requester_wait_time_in_calendar_minutes"], multi["requester_wait_time_in_business_minutes"]) == (1620, 660)
    got = _resolution(spark, [status(1, "2024-01-08 09:00", "open")], [assign(1, 1, "2024-01-08 09:00")])
    assert got["first_single"] == (None, None)
    assert got["first_multi"] is None


def test_a_solve_on_any_field_counts(spark):
    got = _resolution(spark, [status(1, "2024-01-08 09:00", "new"), change(1, "subject", "2024-01-08 10:00", "solved")],
                      [assign(1, 1, "2024-01-08 09:00")])
    assert got["first_single"] == (60, 60) and got["first_multi"] == (60, 60)


def test_case_and_spaces_do_not_make_a_solve(spark):
    got = _resolution(spark, [status(1, "2024-01-08 09:00", "new"), change(1, "tags", "2024-01-08 10:00", "Solved"),
                              change(1, "custom_field_1", "2024-01-08 10:30", " solved")],
                      [assign(1, 1, "2024-01-08 09:00")])
    assert got["first_single"] == (None, None) and got["first_multi"] is None


def test_tied_assignments(spark):
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")],
                     comments=[comment(1, 1, "2024-01-08 11:00")],
                     assignments=[assign(1, 1, "2024-01-08 09:00"), assign(1, 2, "2024-01-08 09:00")])
    anchors = TL.first_reply_at(t.comment_events, t.staff_ids)
    assert [r.schedule_id for r in TL.schedule_as_of(t.ticket_schedule, anchors, "responded_at").collect()] == [2]
    assert [r.schedule_id for r in TL.first_schedule(t.ticket_schedule).collect()] == [1]
    timeline = sorted((r.schedule_id, r.end_time is None) for r in TL.schedule_timeline(t.ticket_schedule).collect())
    assert timeline == [(1, False), (2, True)]


def test_cleared_assignee(spark):
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")],
                     history=[change(1, "assignee_id", "2024-01-08 09:30", None)])
    row = rows_by(ticket_activity_metrics(t))[1]
    assert row["assignee_stations"] == 0
    assert row["assigned_at"] is not None
    assert row["group_stations"] is None
    assert row["reopens"] == 0 and row["replies"] is None


def test_repeated_rows_count_once(spark):
    history = [status(1, "2024-01-08 09:00", "new"), status(1, "2024-01-08 09:00", "new"),
               status(1, "2024-01-08 10:00", "solved"), status(1, "2024-01-08 11:00", "open"),
               status(1, "2024-01-08 11:00", "open")]
    t = build_tables(spark, tickets=[ticket(1, "2024-01-08 09:00")], history=history,
                     comments=[comment(5, 1, "2024-01-08 09:10"), comment(5, 1, "2024-01-08 09:10")])
    row = rows_by(ticket_activity_metrics(t))[1]
    assert row["reopens"] == 1 and row["replies"] == 1
    assert TL.status_timeline(t.history, AS_OF).count() == 3
