"""Learned views of the flight data: arrival-delay prediction and surge forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroll.operators.alerts import latest_alert_per_window
from skyroll.operators.decode import decode_alert_messages
from skyroll.operators.learning import (
    arrival_examples,
    delay_model_pipeline,
    hourly_alerts,
    hourly_arrivals,
    surge_examples,
    surge_model_pipeline,
    takeoff_features,
)
from skyroll.session import shared_dir, use_utc
from skyroll.sources.tables import load_table

# Examples scheduled before this instant train the models; later ones are scored.
TRAIN_BEFORE = dt.datetime(2025, 6, 22)
BAND_MINUTES = 60


def _cutoff():
    return F.lit(TRAIN_BEFORE.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def arrival_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on arrivals scheduled before the cutoff, score the later ones.

    Inputs: how late the flight left the gate, its taxi time and its scheduled flight time.
    label is the signed arrival delay in minutes. Without training rows, flights are
    predicted to be on time.
    """
    use_utc(spark)
    examples = takeoff_features(arrival_examples(load_table(spark, tables_dir, "flight_events")))
    train = examples.where(F.col("scheduledDepartureTime") < _cutoff())
    scored = examples.where(F.col("scheduledDepartureTime") >= _cutoff())
    columns = ["airline", "flightNumber", "startAirport", "destAirport", "scheduledDepartureTime", "label"]
    if train.isEmpty():
        return scored.select(*columns, F.lit(0.0).alias("prediction"))
    return delay_model_pipeline().fit(train).transform(scored).select(*columns, "prediction")


def surge_forecast(spark: SparkSession, tables_dir: str, horizon_hours: int = 3) -> DataFrame:
    """Forecast, per destination and hour, whether an alert follows within `horizon_hours`.

    Features come from the destination's arrivals and its alert history in the alert
    feed; a gradient-boosted classifier is trained on hours whose outcome is known before the cutoff and scores
    the later ones. label says whether an alert did follow.
    """
    use_utc(spark)
    shared_dir(spark)
    events = load_table(spark, tables_dir, "flight_events").select(
        "destAirport", "orderColumn", "infoType", "scheduledArrivalTime"
    )
    alerts = latest_alert_per_window(decode_alert_messages(load_table(spark, tables_dir, "alert_messages")))
    examples = surge_examples(hourly_arrivals(events, BAND_MINUTES), hourly_alerts(alerts), horizon_hours)
    # Labels look ahead: the last hours before the cutoff would learn from what comes after it.
    train = examples.where(F.col("hour_start") < _cutoff() - F.make_dt_interval(hours=F.lit(horizon_hours)))
    scored = examples.where(F.col("hour_start") >= _cutoff())
    followed = (F.col("label") > 0.5).alias("alert_followed")
    if train.select("label").distinct().count() < 2:
        # Nothing to learn from (no history, or only one outcome): no probability is given.
        return scored.select("destAirport", "hour_start", F.lit(None).cast("double").alias("alert_probability"),
                             F.lit(None).cast("boolean").alias("alert_expected"), followed)
    model = surge_model_pipeline().fit(train)
    return model.transform(scored).select(
        "destAirport",
        "hour_start",
        vector_to_array("probability")[1].alias("alert_probability"),
        (F.col("prediction") > 0.5).alias("alert_expected"),
        followed,
    )
