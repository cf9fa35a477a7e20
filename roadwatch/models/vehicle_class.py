"""Predict a vehicle's class from its driving behaviour alone."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import CONGESTION_THRESHOLD_MPH
from roadwatch.functions.numbers import wide
from roadwatch.models.profiles import build_driving_profiles, exact_stddev
from roadwatch.models.training import fit

FEATURES = (
    "mean_spd",
    "sd_spd",
    "mean_lane",
    "top_spd",
    "free_spd",
    "free_sd_spd",
    "slow_lane_share",
    "fast_lane_share",
)


def examples(reports: DataFrame) -> DataFrame:
    """Build each vehicle's driving profile, including free-flow speed and lane usage features."""
    free_flow_spd = F.when(F.col("spd") >= CONGESTION_THRESHOLD_MPH, F.col("spd"))
    profiles = build_driving_profiles(
        reports,
        F.max("spd").alias("top_spd"),
        F.avg(free_flow_spd).alias("free_spd"),
        exact_stddev(free_flow_spd).alias("free_sd_spd"),
        F.avg(wide(F.col("lane") == 1)).alias("slow_lane_share"),
        F.avg(wide(F.col("lane") == 3)).alias("fast_lane_share"),
    )
    return profiles.fillna(-1, FEATURES)


def with_labels(vehicles: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add `known_class` from the vehicle's latest registration with a non-null class."""
    latest_class = F.max_by(
        "vehicle_class", F.struct("valid_from_s", "registration_id")
    )
    classified = registrations.filter("vehicle_class IS NOT NULL")
    return vehicles.join(
        classified.groupBy("vid").agg(latest_class.alias("known_class")), "vid", "left"
    )


def train(labelled: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit a random forest on the observed classes. Predicts null if no rows are labelled."""
    training_data = labelled.filter("known_class IS NOT NULL")
    indexer = StringIndexer(inputCol="known_class", outputCol="label").fit(
        training_data
    )
    stages = [
        RandomForestClassifier(
            numTrees=30, maxDepth=6, minInstancesPerNode=5, seed=seed
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
        ),
    ]
    fallback_expr = "CAST(NULL AS STRING) AS predicted_class"
    return fit(
        indexer.transform(training_data), FEATURES, "label", stages, fallback_expr
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `predicted_class`."""
    return model.transform(rows).select(*rows.columns, "predicted_class")
