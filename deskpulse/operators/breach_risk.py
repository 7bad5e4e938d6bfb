"""The risk that a new ticket misses its first-reply deadline, learnt from earlier tickets."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.operators import sla
from deskpulse.operators.timelines import first_schedule
from deskpulse.sources.tables import HelpDeskTables

CATEGORIES = ["channel", "policy", "allowed", "schedule", "weekday", "hour"]
NUMBERS = ["allowed_log", "open_minutes_log", "text_length_log"]


def _first_replies(t: HelpDeskTables, as_of: str) -> DataFrame:
    """First-reply clocks with their outcome and the features of their risk."""
    instances = materialize(sla.sla_metric_by_ticket(t).where("metric = 'first_reply_time'"), "first_replies")
    targets = sla.sla_response_time_targets(t, as_of, instances=instances, with_pauses=False)
    outcomes = sla.sla_instance_outcomes(t, as_of, targets).where("breach_time is not null")
    created = t.ticket.select(F.col("id").alias("ticket_id"), "via_channel", F.length("description").alias("length"))
    start, text = F.col("sla_start_time"), lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none"))
    return (outcomes.join(instances.select(*sla.INSTANCE_KEY, "target", "business_hours"), sla.INSTANCE_KEY)
            .join(first_schedule(t.ticket_schedule).select("ticket_id", "schedule_id"), "ticket_id", "left")
            .join(created, "ticket_id", "left")
            .select("ticket_id", "instance_id", "sla_start_time", "breach_time", "fulfilled_at", "outcome",
                    text("via_channel").alias("channel"), text("sla_policy_id").alias("policy"), text("schedule_id").alias("schedule"),
                    F.concat_ws(" ", text("target"), text("business_hours")).alias("allowed"),
                    F.dayofweek(start).cast("string").alias("weekday"), F.hour(start).cast("string").alias("hour"),
                    F.log1p(F.col("target").cast("double")).alias("allowed_log"),
                    F.log1p(F.greatest(F.unix_seconds("breach_time") - F.unix_seconds(start), F.lit(0)) / 60).alias("open_minutes_log"),
                    F.log1p(F.coalesce("length", F.lit(0)).cast("double")).alias("text_length_log")))


def first_reply_breach_risk(t: HelpDeskTables, as_of: str, days: int = 90) -> DataFrame:
    """Risk (0 to 1) that each first-reply clock started in the last ``days`` before ``as_of`` ends in a breach.

    The model, a logistic regression, sees only clocks whose outcome was known before
    those days, and of each ticket no later event: channel, policy, target, first
    schedule, time of the week, length of the text and the deadline.
    ``outcome`` tells how the clock has ended so far.  ``risk`` is NULL if no earlier outcome is known.
    """
    clocks = materialize(_first_replies(t, as_of), "first-reply-clocks")
    since = F.to_timestamp(F.lit(as_of)) - F.expr(f"interval {int(days)} days")
    # A clock is decided by its reply or its deadline, whichever comes first.
    decided = F.least("fulfilled_at", "breach_time")
    known = (clocks.where((F.col("sla_start_time") < since) & (decided < since))
             .withColumn("label", F.coalesce(F.col("fulfilled_at") > F.col("breach_time"), F.lit(True)).cast("double")))
    new = clocks.where(F.col("sla_start_time") >= since)
    columns = ["ticket_id", "instance_id", "sla_start_time", "breach_time", "outcome"]
    if known.isEmpty():
        return new.select(*columns, F.lit(None).cast("double").alias("risk"))
    numbered, marked = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("number", "mark"))
    model = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=numbered, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbered, outputCols=marked), VectorAssembler(inputCols=marked + NUMBERS, outputCol="features"),
        LogisticRegression(regParam=0.01)]).fit(known)
    return model.transform(new).select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("risk"))
