"""Outcomes of reply-time SLA instances: deadlines, first replies and attainment."""

from collections import Counter

from compare import data_dir

from deskpulse.operators import sla as S
from deskpulse.plans import jobs
from deskpulse.sources.tables import load_tables

AS_OF = "2025-03-01 00:00:00"


def test_reply_outcomes_do_not_depend_on_pauses(spark):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        t = load_tables(spark, folder)
        fast = S.sla_instance_outcomes(t, AS_OF)
        full = S.sla_instance_outcomes(t, AS_OF, targets=S.sla_response_time_targets(t, AS_OF))
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))


def test_outcome_rules(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    rows = S.sla_instance_outcomes(t, AS_OF).collect()
    assert rows
    for r in rows:
        if r.breach_time is None:
            assert r.outcome == "no_deadline"
        elif r.fulfilled_at is not None:
            assert r.outcome == ("met" if r.fulfilled_at <= r.breach_time else "breached")
        else:
            assert r.outcome in ("breached", "running")


def test_fulfilled_by_the_first_public_staff_reply(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    staff = {u.id for u in t.raw("desk_user").collect() if u.role in ("agent", "admin")}
    replies = {}
    for c in t.raw("ticket_comment").select("ticket_id", "user_id", "public", "created").collect():
        if c.public and c.user_id in staff:
            replies.setdefault(c.ticket_id, []).append(c.created)
    rows = S.sla_instance_outcomes(t, AS_OF).collect()
    assert any(r.fulfilled_at for r in rows)
    for r in rows:
        assert r.fulfilled_at == min((c for c in replies.get(r.ticket_id, ()) if c >= r.sla_start_time), default=None)


def test_attainment_counts_the_outcomes(spark):
    folder = data_dir("sf0.001")
    outcomes = Counter((r.sla_policy_id, r.metric, r.sla_start_time.date().replace(day=1), r.outcome)
                       for r in S.sla_instance_outcomes(load_tables(spark, folder), AS_OF).collect())
    counted = 0
    for row in jobs.sla_attainment_by_policy_month(spark, folder, as_of=AS_OF).collect():
        n = {o: outcomes[row.sla_policy_id, row.metric, row.month, o] for o in ("met", "breached", "running", "no_deadline")}
        assert {o: row[o] for o in n} == n and row.instances == sum(n.values())
        decided = n["met"] + n["breached"]
        assert row.attainment == (n["met"] / decided if decided else None)
        counted += row.instances
    assert counted == sum(outcomes.values())
