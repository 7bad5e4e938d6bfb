"""The running balance of business minutes agrees with the deadlines it explains."""

from compare import data_dir
from pyspark.sql import functions as F

from deskpulse.functions.timecalc import add_minutes
from deskpulse.operators import sla as S
from deskpulse.sources.tables import load_tables

AS_OF = "2025-03-01 00:00:00"
KEY = ["ticket_id", "metric", "instance_id"]


def test_balance_reaches_zero_at_the_deadline(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    ledger = S.sla_balance(t, AS_OF)
    rows = ledger.orderBy(*KEY, "piece_start").collect()
    assert rows
    last = {}
    for r in rows:
        k = (r.ticket_id, r.metric, r.instance_id)
        assert r.piece_end > r.piece_start and r.minutes >= 0
        if k in last:
            assert r.time_left <= last[k][0] and r.piece_start >= last[k][1]
        last[k] = (r.time_left, r.piece_end)
    reached = (ledger.groupBy(*KEY)
               .agg(F.min(F.when(F.col("time_left") <= 0, add_minutes("piece_end", F.col("time_left")))).alias("b")))
    deadlines = S.sla_response_time_targets(t, AS_OF).join(reached, KEY)
    mismatched = deadlines.where(~F.col("breach_time").eqNullSafe(F.col("b"))).count()
    assert mismatched == 0
