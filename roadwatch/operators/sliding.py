"""Sliding window aggregation in a single shuffle, without replicating rows for every window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_buckets, explode_literals, floor_div
from roadwatch.functions.timeline import event_ts, slot_start, window_starts

WINDOWS_PER_BLOCK = 15


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    window_s: int,
    slide_s: int,
    pane_aggs: Sequence[Column],
    window_aggs: Sequence[Column],
) -> DataFrame:
    """Return one row per key and `window_start_s` for each non-empty sliding window.

    `pane_aggs` aggregate the rows of a pane (one slide interval), with partial aggregation before
    the shuffle. `window_aggs` aggregate a window's panes and can order them by `pane_s`.

    Panes are partitioned by key and time block, and those at the start of a block are replicated
    to the previous block. All of a window's panes are therefore in the same partition.
    """
    block_s = WINDOWS_PER_BLOCK * window_s
    pane_start = slot_start("time_s", slide_s)
    # A 1 ms session window contains exactly one pane. Unlike a regular grouping column, it is not
    # part of the shuffle key, so the second aggregation can reuse the partitioning.
    pane_window = F.session_window(event_ts(pane_start), "1 millisecond")
    return (
        df.withColumn(
            "block",
            explode_buckets(pane_start - (window_s - slide_s), pane_start, block_s),
        )
        .groupBy(*keys, "block", pane_window)
        .agg(F.min(pane_start).alias("pane_s"), *pane_aggs)
        .withColumn(
            "window_start_s",
            explode_literals(*window_starts("pane_s", window_s, slide_s)),
        )
        .filter(floor_div("window_start_s", block_s) == F.col("block"))
        .groupBy(*keys, "block", "window_start_s")
        .agg(*window_aggs)
        .drop("block")
    )
