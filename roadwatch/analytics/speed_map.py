"""Iterative speed map computations in which each cell depends transitively on its neighbours.

Using joins would cost one shuffle per iteration. Instead, Spark aggregates the reports into cells
and partitions them into tiles by carriageway and day, with overlapping margins. A tile has at most
about 36,000 cells regardless of traffic volume, and is processed as a grid in NumPy.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.traffic import SLOT_S, group_by_cell
from roadwatch.functions.numbers import explode_buckets, floor_div
from roadwatch.functions.road import is_valid_segment
from roadwatch.rules import EASTBOUND, N_SEGMENTS
from roadwatch.schema import CARRIAGEWAY_KEYS
from roadwatch.sources.scratch import checkpoint

TILE_S = 24 * 3600

# Each iteration scales the error by at most 4/5, and a cell's influence decays by a factor of 0.39
# per slot. Both settings keep the error far below 1e-6 mph.
SMOOTHING_ITERATIONS = 120
SMOOTHING_MARGIN_S = 32 * SLOT_S

# Segment travel time at 1 mph, the minimum assumed speed, and the speed on an empty road.
SEGMENT_SECONDS_AT_1_MPH = 11811
MIN_SPEED_MPH = 5
FREE_FLOW_MPH = 60


def interpolate_speed_map(reports: DataFrame) -> DataFrame:
    """Estimate a speed for every segment in each slot where its carriageway has any reports.

    Observed cells use their mean reported speed. Missing cells are interpolated by averaging their
    neighbours in space and time together with the carriageway's overall mean, which pulls large
    gaps towards the typical speed.
    """
    cells = checkpoint(_cells(reports))
    carriageway_means = cells.groupBy(*CARRIAGEWAY_KEYS).agg(
        (F.sum("total") / F.sum("n")).alias("overall_mph")
    )
    return _apply_per_tile(
        cells.join(carriageway_means, list(CARRIAGEWAY_KEYS)),
        _smooth_speeds,
        "observed boolean, mph double",
        before_s=SMOOTHING_MARGIN_S,
        after_s=SMOOTHING_MARGIN_S,
    )


def estimate_departure_travel_times(
    reports: DataFrame, n_segments: int = 10
) -> DataFrame:
    """Estimate the time to drive `n_segments` from each cell, using segment speeds on arrival."""
    max_travel_s = n_segments * math.ceil(SEGMENT_SECONDS_AT_1_MPH / MIN_SPEED_MPH)
    return _apply_per_tile(
        _cells(reports),
        lambda tile: _simulate_travel_times(tile, n_segments),
        "n_segments int, n_observed int, travel_s int",
        before_s=0,
        after_s=max_travel_s,
    )


def _cells(reports: DataFrame) -> DataFrame:
    return group_by_cell(reports.where(is_valid_segment())).agg(
        F.sum("spd").alias("total"), F.count("*").alias("n")
    )


def _apply_per_tile(
    cells: DataFrame,
    tile_func: Callable[[pd.DataFrame], pd.DataFrame],
    value_schema: str,
    before_s: int,
    after_s: int,
) -> DataFrame:
    """Apply `tile_func` to each tile including its margins, then drop the margin rows."""
    keys = [*CARRIAGEWAY_KEYS, "tile"]

    def apply_with_keys(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return tile_func(tile).assign(**dict(zip(keys, key)))

    tiles = explode_buckets(
        F.col("slot_s") - after_s, F.col("slot_s") + before_s, TILE_S
    )
    return (
        cells.withColumn("tile", tiles)
        .groupBy(*keys)
        .applyInPandas(
            apply_with_keys,
            f"tile bigint, xway int, dir int, seg int, slot_s bigint, {value_schema}",
        )
        .where(F.col("tile") == floor_div("slot_s", TILE_S))
        .drop("tile")
    )


def _smooth_speeds(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve a tile's averaging equations by Jacobi iteration on a slot-by-segment grid."""
    slots, row_idx = np.unique(cells["slot_s"], return_inverse=True)
    overall_mph = cells["overall_mph"].iloc[0]
    mph = np.full((len(slots), N_SEGMENTS), overall_mph)
    observed = np.zeros(mph.shape, dtype=bool)
    mph[row_idx, cells["seg"]] = cells["total"] / cells["n"]
    observed[row_idx, cells["seg"]] = True
    is_consecutive = (np.diff(slots) == SLOT_S)[:, np.newaxis]

    def sum_neighbours(grid: np.ndarray) -> np.ndarray:
        total = np.zeros(grid.shape)
        total[:, 1:] += grid[:, :-1]
        total[:, :-1] += grid[:, 1:]
        total[1:] += grid[:-1] * is_consecutive
        total[:-1] += grid[1:] * is_consecutive
        return total

    n_terms = sum_neighbours(np.ones(mph.shape)) + 1
    for _ in range(SMOOTHING_ITERATIONS):
        mph = np.where(observed, mph, (sum_neighbours(mph) + overall_mph) / n_terms)
    return pd.DataFrame(
        {
            "slot_s": np.repeat(slots, N_SEGMENTS),
            "seg": np.tile(np.arange(N_SEGMENTS), len(slots)),
            "observed": observed.ravel(),
            "mph": mph.ravel(),
        }
    )


def _simulate_travel_times(cells: pd.DataFrame, n_segments: int) -> pd.DataFrame:
    """Simulate a departure from every cell in a tile, advancing one segment per vectorized step."""
    slot_s = cells["slot_s"].to_numpy()
    start_seg = cells["seg"].to_numpy()
    cell_index = pd.Index(slot_s // SLOT_S * N_SEGMENTS + start_seg)
    cell_mph = np.maximum((cells["total"] // cells["n"]).to_numpy(), MIN_SPEED_MPH)
    heading = 1 if cells["dir"].iloc[0] == EASTBOUND else -1
    n_driven, n_observed, travel_s = np.zeros((3, len(cells)), dtype="int64")
    for seg_offset in range(n_segments):
        seg = start_seg + seg_offset * heading
        on_road = (seg >= 0) & (seg < N_SEGMENTS)
        row_idx = cell_index.get_indexer(
            (slot_s + travel_s) // SLOT_S * N_SEGMENTS + seg
        )
        mph = np.where(row_idx >= 0, cell_mph[row_idx], FREE_FLOW_MPH)
        n_driven += on_road
        n_observed += on_road & (row_idx >= 0)
        travel_s += on_road * np.ceil(SEGMENT_SECONDS_AT_1_MPH / mph).astype("int64")
    return cells[["seg", "slot_s"]].assign(
        n_segments=n_driven, n_observed=n_observed, travel_s=travel_s
    )
