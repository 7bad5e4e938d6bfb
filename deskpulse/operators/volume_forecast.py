"""Expected numbers of new tickets per support group and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_daily_volume(tickets: DataFrame, weeks_ahead: int = 4, averages: Sequence[int] = (1, 2, 4, 8, 16)) -> DataFrame:
    """New tickets expected per group and day in the weeks after the last full day of ``tickets``.

    A day is expected to bring the average of the same weekday in the last weeks.  How many
    weeks to average (one of ``averages``) is chosen per group by a rolling test: every
    past week with enough history forecasts the weeks after it.  ``mean_error`` is the
    tests' mean absolute error per day, ``last_week_error`` that of repeating the last
    week; both are NULL for groups too young to test, which use the longest average.
    Tickets without a group form a group (NULL); the latest day counts as unfinished.
    """
    daily = tickets.groupBy("group_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    newest = daily.agg(F.max("day")).first()[0]
    last = F.lit(newest and newest - timedelta(days=1)).cast("date")
    days_ago = F.datediff(last, "day")
    counts = daily.where(days_ago >= 0).select("group_id", (days_ago % 7).alias("weekday"), F.floor(days_ago / 7).alias("week"), "n")
    # Days without tickets, back to the group's first week.
    empty = (counts.groupBy("group_id").agg(F.max("week").alias("oldest"))
             .select("group_id", F.explode(F.sequence(F.lit(0).cast("long"), "oldest")).alias("week"))
             .select("group_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"), "week", F.lit(0).cast("long").alias("n")))
    filled = counts.unionByName(empty).groupBy("group_id", "weekday", "week").agg(F.sum("n").alias("n"))

    # One row per week of history here.
    in_turn = Window.partitionBy("group_id", "weekday").orderBy(F.desc("week"))
    means = {k: F.avg("n").over(in_turn.rowsBetween(1 - k, 0)) for k in averages}
    following = [F.lead("n", h).over(in_turn) for h in range(1, weeks_ahead + 1)]
    tested = (F.col("week") >= weeks_ahead) & (F.row_number().over(in_turn) >= max(averages))
    week_before = means.get(1, F.col("n"))
    steps = filled.select("group_id", "weekday", "week", F.array(*means.values()).alias("means"), *[
        F.when(tested, sum(F.abs(n - mean) for n in following) / weeks_ahead).alias(name)
        for name, mean in [*((f"error_{k}", m) for k, m in means.items()), ("last_week_error", week_before)]])
    choices = F.array(*[F.struct(F.coalesce(F.avg(f"error_{k}"), F.lit(0.0)).alias("error"), F.lit(-k).alias("longest_first"), F.lit(i).alias("i"))
                        for i, k in enumerate(averages)])
    groups = steps.groupBy("group_id").agg(
        F.array_min(choices).alias("best"), F.avg("last_week_error").alias("last_week_error"),
        F.collect_list(F.when(F.col("week") == 0, F.struct("weekday", "means"))).alias("latest"))  # seven entries
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead)))
    return (groups.withColumn("latest", F.explode("latest")).withColumn("ahead", ahead)
            .select("group_id", F.date_add(last, (F.col("ahead") * 7 - F.col("latest.weekday")).cast("int")).alias("day"),
                    F.get("latest.means", F.col("best.i")).alias("expected_tickets"), (-F.col("best.longest_first")).alias("weeks_averaged"),
                    F.when(F.col("last_week_error").isNotNull(), F.col("best.error")).alias("mean_error"), "last_week_error"))
