"""ML queries that fit models on a training split, persist them and score the remaining data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import CELL_KEY, aggregate_segment_traffic
from roadwatch.detection.corridor import JOURNEY_KEY
from roadwatch.detection.stops import EPISODE_KEY
from roadwatch.functions.timeline import HOUR_S
from roadwatch.jobs.learners import MODEL_SPECS
from roadwatch.models import anomalies
from roadwatch.models.profiles import build_driving_profiles
from roadwatch.models.styles import cluster_driving_styles
from roadwatch.plans.common import scratch_path
from roadwatch.sources.scratch import checkpoint
from roadwatch.sources.tables import read_reports, write_table

# Models with a time-based split train on the first four hours of the feed.
TRAINING_CUTOFF_S = 4 * HOUR_S

# The vehicle classifier holds out one in N vehicles from training but still scores all of them.
HOLDOUT_MODULUS = 5


def crash_alert_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each accident in the test period is a real crash."""
    scored_df = _backtest(
        spark,
        tables,
        "crashes",
        _in_training_period("time1"),
        ~_in_training_period("time1"),
    )
    return scored_df.select(*EPISODE_KEY, "is_crash", "p_crash")


def corridor_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict travel time at corridor entry for each crossing in the test period."""
    scored_df = _backtest(
        spark,
        tables,
        "travel_time",
        _in_training_period("time2"),
        ~_in_training_period("time1"),
    )
    return scored_df.select(*JOURNEY_KEY, "time1", "xway", "travel_s", "predicted_s")


def segment_speed_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each segment's mean speed per test-period time slot, as of the slot's start."""
    is_test_row = ~_in_training_period("slot_s") & F.col("mean_spd").isNotNull()
    scored_df = _backtest(
        spark, tables, "speed_forecast", _in_training_period("slot_s"), is_test_row
    )
    return scored_df.select(*CELL_KEY, "mean_spd", "forecast_spd")


def vehicle_class_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each vehicle's class from its driving behaviour."""
    is_holdout = F.col("vid") % HOLDOUT_MODULUS == 0
    scored_df = _backtest(spark, tables, "vehicle_class", ~is_holdout, F.lit(True))
    return scored_df.select(
        "vid", "known_class", is_holdout.alias("held_out"), "predicted_class"
    )


def driving_style_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster vehicles into five driving styles."""
    return cluster_driving_styles(build_driving_profiles(read_reports(spark, tables)))


def traffic_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score how far speed and volume fall below the baseline per segment and five-minute slot."""
    traffic_df = checkpoint(aggregate_segment_traffic(read_reports(spark, tables)))
    baseline_df = write_table(
        anomalies.fit_traffic_baseline(traffic_df), scratch_path(spark, "usual_traffic")
    )
    return anomalies.score_traffic(traffic_df, baseline_df)


def _in_training_period(time_col: str) -> Column:
    return F.col(time_col) < TRAINING_CUTOFF_S


def _backtest(
    spark: SparkSession, tables: str, model: str, train_on: Column, score_on: Column
) -> DataFrame:
    return MODEL_SPECS[model].backtest(
        spark, tables, scratch_path(spark, model), train_on, score_on
    )
