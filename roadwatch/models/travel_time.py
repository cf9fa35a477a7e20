"""Predict a vehicle's travel time through the corridor at the moment it enters."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import CONGESTION_THRESHOLD_MPH
from roadwatch.detection.corridor import JOURNEY_KEY
from roadwatch.functions.numbers import explode_literals, floor_div
from roadwatch.functions.road import in_corridor, is_plausible_speed
from roadwatch.functions.timeline import elapsed_seconds
from roadwatch.models.approach import join_approach_reports
from roadwatch.models.training import fit
from roadwatch.rules import MPH_PER_METRE_PER_SECOND, SEGMENT_M, Corridor
from roadwatch.schema import CARRIAGEWAY_KEYS

FEATURES = (
    "entry_spd",
    "own_spd",
    "own_top_spd",
    "road_spd",
    "slow_share",
    "stopped_share",
)

APPROACH_S = 600
RECENT_MINUTES = 3


def examples(
    reports: DataFrame, crossings: DataFrame, corridor: Corridor = Corridor()
) -> DataFrame:
    """Build features for each crossing as of its entry time, filling missing values with -1.

    Features cover the vehicle's approach speeds and corridor traffic over the last few complete
    minutes. `travel_s` is null for a crossing whose `time2` is not known yet.
    """
    crossing_keys = [*JOURNEY_KEY, "time1"]
    entries = crossings.select(*crossing_keys, "xway", F.col("pos1").alias("pos"))
    vehicle_features = (
        join_approach_reports(reports, entries, APPROACH_S, until="time1")
        .groupBy(*crossing_keys)
        .agg(
            F.max(F.when(F.col("time_s") == F.col("time1"), F.col("spd"))).alias(
                "entry_spd"
            ),
            F.avg("spd").alias("own_spd"),
            F.max("spd").alias("own_top_spd"),
        )
    )
    traffic_aggs = {
        "road_spd": F.sum("spd"),
        "slow_share": F.count_if(F.col("spd") < CONGESTION_THRESHOLD_MPH),
        "stopped_share": F.count_if(F.col("spd") == 0),
    }
    traffic_features = (
        reports.filter(in_corridor(corridor) & is_plausible_speed())
        .groupBy(*CARRIAGEWAY_KEYS, floor_div("time_s", 60).alias("minute"))
        .agg(
            F.count("*").alias("n"),
            *[expr.alias(name) for name, expr in traffic_aggs.items()],
        )
        .withColumn("later", explode_literals(*range(1, RECENT_MINUTES + 1)))
        .groupBy(*CARRIAGEWAY_KEYS, (F.col("minute") + F.col("later")).alias("minute"))
        .agg(*[(F.sum(name) / F.sum("n")).alias(name) for name in traffic_aggs])
    )
    return (
        crossings.withColumn("minute", floor_div("time1", 60))
        .join(vehicle_features, crossing_keys, "left")
        .join(traffic_features, [*CARRIAGEWAY_KEYS, "minute"], "left")
        .select(
            *crossing_keys,
            "xway",
            "time2",
            elapsed_seconds("time1", "time2").alias("travel_s"),
            *FEATURES,
        )
        .fillna(-1, FEATURES)
    )


def train(
    rows: DataFrame, corridor: Corridor = Corridor(), seed: int = 42
) -> PipelineModel:
    """Fit a random forest on log travel time, so that hours-long outliers don't dominate.

    Trees differ only through feature subsampling. Bootstrapping is disabled because a tree with an
    empty sample would predict 0. Without training data, the model falls back to the travel time at
    the speed limit.
    """
    forest = RandomForestRegressor(
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=4,
        featureSubsetStrategy="0.6",
        bootstrap=False,
        seed=seed,
    )
    fallback_s = (
        corridor.n_segments * SEGMENT_M * MPH_PER_METRE_PER_SECOND / corridor.limit_mph
    )
    labelled = rows.withColumn("label", F.log("travel_s"))
    return fit(
        labelled,
        FEATURES,
        "label",
        [forest],
        untrained=f"ln({fallback_s}) AS prediction",
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `predicted_s`, the predicted travel time in seconds."""
    return model.transform(rows).select(
        *rows.columns, F.exp("prediction").alias("predicted_s")
    )
