"""The chunked steps equal plain per-key windows.

The input has one very busy key spread over many chunks, quiet keys, ties
in time and NULL values.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.functions.ordered import ordered_steps


def _rows(seed=7):
    rng = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for key in [None, *range(30)]:
        count = 400 if key == 0 else rng.randint(1, 6)
        for i in range(count):
            at = base + timedelta(minutes=rng.randint(0, 60 * 24 * 20))
            value = rng.choice([None, "a", "b", "c", str(i)])
            rows.append((key, at, value, i))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k long, at timestamp, v string, i long").dropDuplicates(["k", "at", "v"])


def test_neighbours_match_lead_and_lag(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("at", "v")
    expected = df.select("k", "at", "v", F.lead("v").over(w).alias("n"), F.lag("at").over(w).alias("p"),
                         F.lead(F.lit(1)).over(w).isNotNull().alias("ne"))
    both = ordered_steps(df, ["k"], ["at", "v"], following={"next_v": "v"}, has_next="next_exists", preceding={"prev_at": "at"})
    got = both.select("k", "at", "v", F.col("next_v").alias("n"), F.col("prev_at").alias("p"),
                      F.col("next_exists").alias("ne"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_fill_matches_running_last_and_first(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("at", "v")
    expected = df.select("k", "at", "v",
                         F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"),
                         F.first("v", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("b"))
    both = ordered_steps(df, ["k"], ["at", "v"], filled={"f": "v"}, filled_back={"b": "v"})
    got = both.select("k", "at", "v", "f", "b")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_sequence_matches_row_number(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("at", "v")
    expected = df.select("k", "at", "v", F.row_number().over(w).cast("long").alias("seq"))
    got = ordered_steps(df, ["k"], ["at", "v"], number="seq").select("k", "at", "v", "seq")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_running_sum_matches_cumulative_window(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("at", "v").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("k", "at", "v", F.sum("i").over(w).alias("r"))
    got = ordered_steps(df, ["k"], ["at", "v"], totals={"r": "i"}).select("k", "at", "v", "r")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
