"""The closed-form business minutes against a week-by-week, slot-by-slot brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.business import business_minutes_sql, schedule_slot_arrays

WEEK = 10080


def brute_force(offset, length, slots):
    """The defining rule: every week part against every slot, inclusive bounds."""
    total, touched = 0, False
    for n in range((offset + length) // WEEK + 1):
        lo = max(0, offset - WEEK * n)
        hi = min(offset + length - WEEK * n, WEEK)
        for s, e in slots:
            if s <= hi and e >= lo:
                touched = True
                total += min(hi, e) - max(lo, s)
    return total if touched else None


slot = st.tuples(st.integers(-1500, 11500), st.integers(0, 2000)).map(lambda p: (p[0], p[0] + p[1]))
case = st.tuples(st.integers(0, WEEK), st.integers(0, 4 * WEEK), st.lists(slot, min_size=1, max_size=6))


@settings(max_examples=25, deadline=None)
@given(st.lists(case, min_size=1, max_size=40))
def test_closed_form_equals_brute_force(spark, cases):
    schedule_rows, span_rows = [], []
    for i, (offset, length, slots) in enumerate(cases):
        for s, e in set(slots):
            schedule_rows.append((i, s, e))
        span_rows.append((i, offset, length))
    schedule = spark.createDataFrame(schedule_rows, "id long, start_time_utc long, end_time_utc long")
    spans = spark.createDataFrame(span_rows, "schedule_id long, o long, l long")
    arrays = schedule_slot_arrays(schedule)
    got = (spans.join(arrays, "schedule_id", "left")
           .select("schedule_id", F.expr(business_minutes_sql("o", "l", "slots", "week_total")).alias("b"))
           .collect())
    result = {r.schedule_id: r.b for r in got}
    for i, (offset, length, slots) in enumerate(cases):
        assert result[i] == brute_force(offset, length, sorted(set(slots))), (offset, length, slots)


def test_unknown_schedule_is_null(spark):
    schedule = spark.createDataFrame([(1, 0, 10080)], "id long, start_time_utc long, end_time_utc long")
    spans = spark.createDataFrame([(2, 100, 50)], T.StructType([
        T.StructField("schedule_id", T.LongType()), T.StructField("o", T.LongType()), T.StructField("l", T.LongType())]))
    row = (spans.join(schedule_slot_arrays(schedule), "schedule_id", "left")
           .select(F.expr(business_minutes_sql("o", "l", "slots", "week_total")).alias("b"))
           .first())
    assert row.b is None


def test_slots_that_differ_only_outside_the_week_count_each(spark):
    schedule = spark.createDataFrame([(1, -120, 60), (1, -60, 60), (1, -60, 60)], "id long, start_time_utc long, end_time_utc long")
    spans = spark.createDataFrame([(1, 0, 60)], "schedule_id long, o long, l long").join(schedule_slot_arrays(schedule), "schedule_id")
    assert spans.select(F.expr(business_minutes_sql("o", "l", "slots", "week_total"))).first()[0] == 120
