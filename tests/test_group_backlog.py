"""The daily backlog ledger against a plain count of every ticket at every midnight."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from compare import data_dir

from deskpulse.operators.group_backlog import BACKLOG_STATUSES
from deskpulse.plans import jobs

NAMES = ("opening", "created", "reopened", "transferred_in", "transferred_out", "resolved", "closing")


def expected_flow(history, tickets, first, last):
    created = {t.id: t.created_at for t in tickets}
    logs = {}
    for r in history:
        usable = (r.ticket_id in created and r.updated >= created[r.ticket_id]
                  and (r.field_name != "status" or r.value in ("new", "open", "pending", "hold", "solved", "closed")))
        if usable and r.field_name in ("status", "group_id"):
            logs.setdefault(r.ticket_id, set()).add((r.updated, r.value is not None, r.value or "", r.field_name))
    counts = {}
    for log in logs.values():
        log = sorted(log)

        def state(midnight):
            status = [v for at, _, v, field in log if field == "status" and at < midnight]
            group = [v for at, _, v, field in log if field == "group_id" and at < midnight]
            held = ("in", int(group[-1]) if group and group[-1].lstrip("-").isdigit() else None)
            return bool(status), held if status and status[-1] in BACKLOG_STATUSES else None
        day, (known, before) = first, state(datetime.combine(first, datetime.min.time()))
        while day <= last:
            following = day + timedelta(days=1)
            known_after, after = state(datetime.combine(following, datetime.min.time()))
            for held, other, name, cause in ((before, after, "opening", "transferred_out" if after else "resolved"),
                                             (after, before, "closing", "transferred_in" if before else "reopened" if known else "created")):
                if held:
                    count = counts.setdefault((held[1], day), Counter())
                    count[name] += 1
                    count[cause] += held != other
            day, known, before = following, known_after, after
    return {key: tuple(count[name] for name in NAMES) for key, count in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flow_equals_a_count_at_every_midnight(spark, tmp_path, folder):
    location = data_dir(folder)
    rows = jobs.group_backlog_flow(spark, location, "2024-02-10", "2024-05-20", store_root=str(tmp_path)).collect()
    got = {(r.group_id, r.day): tuple(r[name] for name in NAMES) for r in rows}
    history, tickets = (spark.read.parquet(f"{location}/{name}.parquet").collect() for name in ("ticket_field_history", "ticket"))
    assert got == expected_flow(history, tickets, date(2024, 2, 10), date(2024, 5, 20)) and len(got) == len(rows)
    for opening, created, reopened, gained, lost, resolved, closing in got.values():
        assert closing == opening + created + reopened + gained - lost - resolved
