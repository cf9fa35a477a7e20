"""Anomaly detection for disruptions seen only in traffic patterns, e.g. debris, fog or closures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import CELL_KEY
from roadwatch.functions.road import is_valid_segment
from roadwatch.rules import N_SEGMENTS
from roadwatch.schema import CARRIAGEWAY_KEYS, SEGMENT_KEYS

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Minimum assumed standard deviation of speed across individual vehicles and high-volume cells.
VEHICLE_STDDEV_MPH = 12
CELL_STDDEV_MPH = 3


def fit_traffic_baseline(cells: DataFrame) -> DataFrame:
    """Compute each segment's baseline speed, speed spread and share of traffic.

    `cells` is the output of `aggregate_segment_traffic`. Speed statistics use quartiles and exclude
    cells with a stopped vehicle, so that historical disruptions do not bias the baseline.
    """
    flowing_spd = F.when(F.col("n_stopped") == 0, F.col("mean_spd"))
    quartiles = F.percentile_approx(flowing_spd, [0.25, 0.5, 0.75])
    carriageway_total = F.sum("n_vehicles").over(Window.partitionBy(*CARRIAGEWAY_KEYS))
    return (
        cells.filter(is_valid_segment())
        .groupBy(*SEGMENT_KEYS)
        .agg(quartiles.alias("quartiles"), F.sum("n_vehicles").alias("n_vehicles"))
        .select(
            *SEGMENT_KEYS,
            F.get("quartiles", 1).alias("usual_spd"),
            ((F.get("quartiles", 2) - F.get("quartiles", 0)) / IQR_PER_STDDEV).alias(
                "spread_spd"
            ),
            (F.col("n_vehicles") / carriageway_total).alias("usual_share"),
        )
    )


def score_traffic(
    cells: DataFrame, baseline: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Score every baseline segment in every time slot in which its carriageway has traffic.

    `speed_score` and `volume_score` measure how many standard deviations speed and volume are below
    the baseline, and `score` is their maximum. Expected volume is the segment's baseline share of
    the carriageway total for that slot, so nights and rush hours are not anomalies in themselves,
    but a segment with no reports is. `quiet_disruption` flags cells that score at least `threshold`
    with no stopped vehicles, which therefore cannot have triggered an accident alert.
    """
    cells = cells.filter(is_valid_segment())
    all_segments = F.explode(F.sequence(F.lit(0), F.lit(N_SEGMENTS - 1)))
    grid = (
        cells.groupBy(*CARRIAGEWAY_KEYS, "slot_s")
        .agg(F.sum("n_vehicles").alias("carried"))
        .withColumn("seg", all_segments)
        .join(baseline, list(SEGMENT_KEYS))
        .join(cells, list(CELL_KEY), "left")
        .fillna(0, ["n_vehicles", "n_stopped"])
        .withColumn("usual_vehicles", F.col("usual_share") * F.col("carried"))
    )
    std_error_mph = F.try_divide(F.lit(VEHICLE_STDDEV_MPH), F.sqrt("n_vehicles"))
    stddev_mph = F.greatest("spread_spd", F.hypot(std_error_mph, CELL_STDDEV_MPH))
    speed_score = (F.col("usual_spd") - F.col("mean_spd")) / stddev_mph
    # Variance-stabilizing transform: 2 * sqrt(count) has a standard deviation near 1 for any mean.
    volume_score = 2 * (
        F.sqrt(F.col("usual_vehicles") + 1) - F.sqrt(F.col("n_vehicles") + 1)
    )
    score = F.greatest(speed_score, volume_score)
    return grid.select(
        *CELL_KEY,
        "mean_spd",
        "usual_spd",
        "n_vehicles",
        "usual_vehicles",
        speed_score.alias("speed_score"),
        volume_score.alias("volume_score"),
        score.alias("score"),
        ((score >= threshold) & (F.col("n_stopped") == 0)).alias("quiet_disruption"),
    )
