"""Learned views, judged on held-out rows (scheduled or observed after the cutoff)."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skyroll.operators.learning import arrival_examples
from skyroll.plans import learning


def test_surge_forecast_ranks_held_out_hours(spark, sf01):
    scored = learning.surge_forecast(spark, sf01).withColumn("y", F.col("alert_followed").cast("double"))
    assert scored.where(F.col("hour_start") < F.lit(learning.TRAIN_BEFORE)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="alert_probability", labelCol="y").evaluate(scored)
    assert auc >= 0.7


def test_delay_model_scores_every_later_arrival(spark, sf01):
    scored = learning.arrival_delay_model(spark, sf01)
    events = spark.read.parquet(f"{sf01}/flight_events.parquet")
    later = arrival_examples(events).where(
        F.col("scheduledDepartureTime") >= F.lit(learning.TRAIN_BEFORE)
    )
    assert scored.count() == later.count()
    train = arrival_examples(events).where(F.col("scheduledDepartureTime") < F.lit(learning.TRAIN_BEFORE))
    median = train.approxQuantile("label", [0.5], 0.0)[0]
    row = scored.agg(
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("model"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("constant"),
        F.count_if(F.isnan("prediction") | F.col("prediction").isNull()).alias("missing"),
    ).first()
    assert row.missing == 0
    assert row.model <= 0.6 * row.constant


def test_delay_model_scores_odd_rows(spark, odd):
    scored = learning.arrival_delay_model(spark, odd)
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
