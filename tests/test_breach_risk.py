"""Risk of missing the first-reply deadline, measured on months the model has not seen."""

from compare import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from deskpulse.operators.breach_risk import first_reply_breach_risk
from deskpulse.sources.tables import load_tables


def test_later_breaches_get_higher_risks(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    scored = first_reply_breach_risk(t, "2025-03-01 00:00:00").cache()
    assert scored.where("risk is null or risk not between 0 and 1").isEmpty()
    ended = scored.where("outcome in ('met', 'breached')").withColumn("label", (F.col("outcome") == "breached").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(ended)
    rates = ended.agg(F.avg("label"), F.avg("risk"), F.count("*")).first()
    assert area > 0.6 and abs(rates[0] - rates[1]) < 0.1, (area, rates)


def test_without_earlier_outcomes_the_risk_is_unknown(spark):
    rows = first_reply_breach_risk(load_tables(spark, data_dir("sf0.001")), "2025-03-01 00:00:00", days=1000).collect()
    assert rows and all(r.risk is None for r in rows)
