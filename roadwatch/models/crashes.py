"""Classify accident alerts as crashes versus breakdowns, queues or units with a frozen position."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.stops import EPISODE_KEY
from roadwatch.functions.numbers import wide
from roadwatch.functions.road import in_travel_lane
from roadwatch.models.approach import join_approach_reports
from roadwatch.models.training import fit
from roadwatch.operators.joins import range_join
from roadwatch.schema import CARRIAGEWAY_KEYS

FEATURES = ("blocking", "abruptness", "company")

APPROACH_S = 300

# Training runs to convergence; reaching this limit raises an error.
MAX_ITERATIONS = 500

# Stops from this speed or higher get the maximum abruptness.
ABRUPT_STOP_MPH = 50

# Tolerance before and after the start of a stop for matching the vehicle's incident log entries.
LOGGED_EARLY_S, LOGGED_LATE_S = 600, 1200


def examples(reports: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute features in [0, 1] for each episode, using only data available at its first alert.

    A crash is an abrupt stop that blocks a travel lane, often with another vehicle at the same
    position. By contrast, a broken-down vehicle coasts or pulls over, queuing traffic slows down
    first, and a unit with a frozen position keeps reporting a nonzero speed.
    """
    stops = episodes.select(*EPISODE_KEY, "alert_s")
    is_at_stop = F.col("seen_at") == F.col("pos")
    blocking = F.avg(F.when(is_at_stop, wide(in_travel_lane() & (F.col("spd") == 0))))
    approach_mph = F.max(F.when(~is_at_stop, F.struct("time_s", "spd")))["spd"]
    severity = F.least(F.coalesce(approach_mph / ABRUPT_STOP_MPH, F.lit(0.5)), F.lit(1))
    vehicle_features = (
        join_approach_reports(reports, stops, APPROACH_S, until="alert_s")
        .groupBy(*EPISODE_KEY)
        .agg(blocking.alias("blocking"), (blocking * severity).alias("abruptness"))
    )
    location_keys = [*CARRIAGEWAY_KEYS, "pos"]
    interval_keys = [*location_keys, "time1", "alert_s"]
    stop_intervals = stops.select(*interval_keys).distinct()
    location_features = (
        range_join(
            reports,
            stop_intervals,
            location_keys,
            "time_s",
            ("time1", "alert_s"),
            APPROACH_S,
        )
        .groupBy(*interval_keys)
        .agg(wide(F.min("vid") < F.max("vid")).alias("company"))
    )
    return (
        stops.join(vehicle_features, list(EPISODE_KEY), "left")
        .join(location_features, interval_keys, "left")
        .fillna(0, FEATURES)
    )


def with_labels(stops: DataFrame, incident_log: DataFrame) -> DataFrame:
    """Add `is_crash`: whether the control room logged a crash for the vehicle around `time1`."""
    join_keys = ["vid", "time1"]
    crashes = incident_log.filter("kind = 'crash'").select("vid", "logged_s").distinct()
    time_bounds = (wide("time1") - LOGGED_EARLY_S, wide("time1") + LOGGED_LATE_S)
    confirmed = (
        range_join(
            crashes,
            stops.select(*join_keys),
            ["vid"],
            "logged_s",
            time_bounds,
            LOGGED_LATE_S,
        )
        .select(*join_keys, F.lit(True).alias("is_crash"))
        .distinct()
    )
    return stops.join(confirmed, join_keys, "left").fillna({"is_crash": False})


def train(labelled: DataFrame) -> PipelineModel:
    """Train a logistic regression model, which needs only a few dozen examples.

    The fit has no solution if all labels are the same, so the model falls back to predicting that
    label, or 0.5 if there are no labels.
    """
    rows = labelled.withColumn("label", F.col("is_crash").cast("double"))
    base_rate = rows.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
    training_data = rows if 0 < base_rate < 1 else rows.limit(0)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=MAX_ITERATIONS
    )
    model = fit(
        training_data,
        FEATURES,
        "label",
        [estimator],
        untrained=f"{base_rate}D AS prediction",
    )
    summary = getattr(model.stages[-1], "summary", None)
    if summary and summary.numIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the crash model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `p_crash`, the predicted crash probability."""
    return model.transform(rows).select(
        *rows.columns, F.col("prediction").alias("p_crash")
    )
