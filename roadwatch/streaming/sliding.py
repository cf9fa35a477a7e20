"""Streaming sliding-window aggregation with a single shuffle that transfers each pane once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_literals
from roadwatch.functions.timeline import window_starts
from roadwatch.streaming.event_time import (
    STREAM_TS,
    to_feed_seconds,
    to_stream_ts,
    stream_window,
)


def stream_sliding_windows(
    watermarked_df: DataFrame,
    keys: Sequence[str],
    window_s: int,
    slide_s: int,
    pane_aggs: Sequence[Column],
    window_aggs: Sequence[Column],
) -> DataFrame:
    """Emit one row per key and `window_start_s` when the watermark reaches the window's end.

    A pane is the longest fixed interval that no window boundary splits. `pane_aggs` aggregates the
    rows of each pane, with partial aggregation before the shuffle. `window_aggs` aggregates a
    window's panes as they close. A row is dropped as late once its pane has closed.
    """
    ts_metadata = watermarked_df.schema[STREAM_TS].metadata

    def aggregate_by_end_time(
        df: DataFrame, last_s: Column, aggs: Sequence[Column]
    ) -> DataFrame:
        # Spark identifies the watermark column by its metadata.
        timestamped_df = df.withColumn(STREAM_TS, to_stream_ts(last_s)).withMetadata(
            STREAM_TS, ts_metadata
        )
        # A 1 ms session window holds exactly one timestamp. Unlike a time window, it is not part of
        # the shuffle key, so both aggregations keep a key's state in the same partition.
        return (
            timestamped_df.groupBy(*keys, F.session_window(STREAM_TS, "1 millisecond"))
            .agg(*aggs)
            .withColumn("last_s", to_feed_seconds("session_window.start"))
            .drop("session_window")
        )

    pane_s = math.gcd(window_s, slide_s)
    pane_rows_df = watermarked_df.select("*", stream_window(pane_s, pane_s))
    window_panes_df = (
        aggregate_by_end_time(
            pane_rows_df, to_feed_seconds("window.end") - 1, pane_aggs
        )
        .withColumn(
            "window_start_s",
            explode_literals(*window_starts("last_s", window_s, slide_s)),
        )
        .filter(F.col("last_s") < F.col("window_start_s") + window_s)
    )
    return (
        aggregate_by_end_time(
            window_panes_df, F.col("window_start_s") + (window_s - 1), window_aggs
        )
        .withColumn("window_start_s", F.col("last_s") - (window_s - 1))
        .drop("last_s")
    )
