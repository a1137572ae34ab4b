"""Learning on flight events with Spark ML: arrival-delay regression and surge forecasting.

Features are built with DataFrame expressions, models are Spark ML pipelines trained
on executors, and scoring is a distributed transform; nothing is collected. The surge
model's trees checkpoint their intermediate state every CHECKPOINT_INTERVAL iterations into
the session's checkpoint folder, so lineage stays short however many trees are grown.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7
CHECKPOINT_INTERVAL = 10


def arrival_examples(events: DataFrame) -> DataFrame:
    """Arrivals with a signed arrival delay label in minutes (fraction kept)."""
    ev = events.where(
        (F.col("infoType") == "A") & F.col("arrivalTime").isNotNull() & F.col("scheduledArrivalTime").isNotNull()
    )
    label = (F.unix_micros("arrivalTime") - F.unix_micros("scheduledArrivalTime")) / F.lit(60_000_000.0)
    return ev.withColumn("label", label)


# What is known at take-off; a missing value enters as 0 with its flag set.
_TAKEOFF_INPUTS = ["left_late", "taxi_minutes", "flight_minutes"]


def takeoff_features(rows: DataFrame) -> DataFrame:
    """Add the inputs known at take-off: minutes late off the gate, taxi time and scheduled flight time."""
    left_late = (F.unix_micros("departureTime") - F.unix_micros("scheduledDepartureTime")) / F.lit(60_000_000.0)
    inputs = dict(zip(_TAKEOFF_INPUTS, [left_late, F.col("taxiOut"), F.col("scheduledFlightTime")], strict=True))
    return rows.withColumns(
        {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in inputs.items()}
        | {f"no_{name}": value.isNull().cast("double") for name, value in inputs.items()}
    )


def delay_model_pipeline() -> Pipeline:
    """A linear regression with Huber loss, which a few flights with extreme delays do not sway."""
    assembler = VectorAssembler(inputCols=_TAKEOFF_INPUTS + [f"no_{name}" for name in _TAKEOFF_INPUTS], outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", loss="huber", epsilon=1.35)])


HOUR = 3600


def hourly_arrivals(events: DataFrame, band_minutes: int) -> DataFrame:
    """Per destination and UTC hour: arrivals and arrivals in the off-schedule band."""
    from skyroll.functions.delays import in_band, time_to_arrive

    arr = events.where((F.col("infoType") == "A") & F.col("orderColumn").isNotNull())
    return arr.groupBy(
        "destAirport", (F.floor(F.unix_seconds("orderColumn") / HOUR) * HOUR).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.coalesce(in_band(time_to_arrive(), band_minutes), F.lit(False))).alias("in_band"),
    )


def hourly_alerts(alerts: DataFrame) -> DataFrame:
    """Per destination and UTC hour: alert windows that start in it (`alerts`) and that have closed by its end (`closed`)."""
    started = F.floor(F.unix_seconds("window_start") / HOUR) * HOUR
    closed = F.floor((F.unix_seconds("window_end") - 1) / HOUR) * HOUR
    places = F.array(F.struct(started.alias("hour"), F.lit(1).alias("alerts"), F.lit(0).alias("closed")),
                     F.struct(closed.alias("hour"), F.lit(0).alias("alerts"), F.lit(1).alias("closed")))
    return alerts.select("destAirport", F.inline(places)).where(F.col("hour").isNotNull()).groupBy("destAirport", "hour").agg(
        F.sum("alerts").alias("alerts"), F.sum("closed").alias("closed")
    )


def surge_examples(activity: DataFrame, alerts: DataFrame, horizon_hours: int = 3) -> DataFrame:
    """One row per (destination, hour) seen in events or alerts, with recent-history
    features and the label: any alert window that starts in the next `horizon_hours` hours.
    Features see only windows closed by the end of the row's own hour.

    Windows run per destination over at most a few thousand hourly rows each.
    """
    from pyspark.sql import Window

    rows = activity.join(alerts, ["destAirport", "hour"], "full").fillna(0, ["arrivals", "in_band", "alerts", "closed"])
    w = Window.partitionBy("destAirport").orderBy("hour")
    past = w.rangeBetween(-horizon_hours * HOUR, -1)
    ahead = w.rangeBetween(HOUR, horizon_hours * HOUR)
    ts = F.timestamp_seconds("hour")
    return rows.select(
        "destAirport",
        ts.alias("hour_start"),
        "hour",
        F.col("arrivals").cast("double").alias("arrivals"),
        F.col("in_band").cast("double").alias("in_band"),
        F.col("closed").cast("double").alias("alerts_now"),
        F.coalesce(F.sum("closed").over(past), F.lit(0)).cast("double").alias("alerts_past"),
        F.coalesce(F.sum("arrivals").over(past), F.lit(0)).cast("double").alias("arrivals_past"),
        F.coalesce(F.sum("in_band").over(past), F.lit(0)).cast("double").alias("in_band_past"),
        F.hour(ts).cast("double").alias("hour_of_day"),
        F.dayofweek(ts).cast("double").alias("dow"),
        (F.coalesce(F.sum("alerts").over(ahead), F.lit(0)) > 0).cast("double").alias("label"),
    )


_SURGE_FEATURES = ["arrivals", "in_band", "alerts_now", "alerts_past", "arrivals_past", "in_band_past", "hour_of_day", "dow"]


def surge_model_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=_SURGE_FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=SEED,
                        checkpointInterval=CHECKPOINT_INTERVAL)
    return Pipeline(stages=[assembler, gbt])
