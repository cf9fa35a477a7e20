"""Forecast each segment's mean speed for the next five minutes."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.speed_map import FREE_FLOW_MPH
from roadwatch.analytics.traffic import (
    CELL_KEY,
    CONGESTION_THRESHOLD_MPH,
    SLOT_S,
    group_by_cell,
)
from roadwatch.functions.numbers import wide
from roadwatch.functions.road import directional_position
from roadwatch.models.training import fit
from roadwatch.rules import TOP_SPEED_MPH
from roadwatch.schema import CARRIAGEWAY_KEYS

# Source cells for the lag features, as (segments upstream, slots earlier). Traffic moves one or
# two segments per slot, while congestion propagates backwards from downstream.
FEATURE_OFFSETS = {
    "here": (0, 1),
    "here_before": (0, 2),
    "here_long_before": (0, 3),
    "upstream": (1, 1),
    "far_upstream": (2, 1),
    "downstream": (-1, 1),
}
SIGNALS = ("pace", "closing_pace", "jam")
FEATURES = tuple(
    f"{source}_{signal}" for source in FEATURE_OFFSETS for signal in SIGNALS
)

CLOSING_S = 90

# Divided by the training set size to get the ridge penalty, so it mainly affects small datasets.
RIDGE_STRENGTH = 1000


def examples(reports: DataFrame) -> DataFrame:
    """Build lag features for every cell that has reports or has a source cell with reports.

    `mean_spd` is null for cells without reports, including those in the next slot. Each cell's
    signals are exploded to its target cells, which takes one shuffle instead of a join per source.
    """
    in_slot_tail = F.pmod("time_s", SLOT_S) >= SLOT_S - CLOSING_S
    cell_stats = group_by_cell(reports).agg(
        F.avg("spd").alias("mean_spd"),
        _smoothed_mean(F.col("spd") - FREE_FLOW_MPH).alias("pace"),
        _smoothed_mean(F.when(in_slot_tail, F.col("spd") - FREE_FLOW_MPH)).alias(
            "closing_pace"
        ),
        _smoothed_mean(
            F.when(
                in_slot_tail, F.least(F.col("spd") - CONGESTION_THRESHOLD_MPH, F.lit(0))
            )
        ).alias("jam"),
    )
    target_cells = [
        F.struct(
            F.lit(source).alias("source"),
            (wide("seg") + directional_position(segments))
            .try_cast("int")
            .alias("to_seg"),
            (F.col("slot_s") + slots * SLOT_S).alias("to_slot_s"),
        )
        for source, (segments, slots) in {"itself": (0, 0), **FEATURE_OFFSETS}.items()
    ]

    def get_source_value(source: str, column: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col(column)))

    features = [
        F.zeroifnull(get_source_value(source, signal)).alias(f"{source}_{signal}")
        for source in FEATURE_OFFSETS
        for signal in SIGNALS
    ]
    return (
        cell_stats.select(
            *CARRIAGEWAY_KEYS, "mean_spd", *SIGNALS, F.inline(F.array(*target_cells))
        )
        .withColumnsRenamed({"to_seg": "seg", "to_slot_s": "slot_s"})
        .filter("seg IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(get_source_value("itself", "mean_spd").alias("mean_spd"), *features)
    )


def train(rows: DataFrame) -> PipelineModel:
    """Fit a ridge regression in one pass. Falls back to free-flow speed without training data."""
    labelled = rows.filter("mean_spd IS NOT NULL")
    reg_param = RIDGE_STRENGTH / max(labelled.count(), 1)
    ridge = LinearRegression(labelCol="mean_spd", solver="normal", regParam=reg_param)
    return fit(
        labelled,
        FEATURES,
        "mean_spd",
        [ridge],
        untrained=f"{FREE_FLOW_MPH}D AS prediction",
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `forecast_spd`, the prediction clamped to the valid speed range."""
    forecast = F.least(F.greatest("prediction", F.lit(0)), F.lit(TOP_SPEED_MPH))
    return model.transform(rows).select(*rows.columns, forecast.alias("forecast_spd"))


def _smoothed_mean(value: Column) -> Column:
    """Return the mean shrunk towards 0 for small samples, or 0 if there are no values."""
    return F.zeroifnull(F.sum(value)) / (F.count(value) + 2)
