"""Sessionization: group consecutive rows separated by no more than a maximum time gap.

Each session has `first_s`, `last_s` and the caller's aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import floor_div
from roadwatch.functions.timeline import elapsed_seconds, event_ts

BLOCK_S = 900

# Timestamps are whole seconds, so padding the gap by half a second merges no extra rows. It allows
# a gap of 0, for which Spark would otherwise drop the row.
SLACK_S = 0.5

# An aggregate function that can merge its own partial results, such as `F.sum`, and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_s: int, **measures: Measure
) -> DataFrame:
    """Sessionize each key by `time_s` and return one row per session with the named measures."""
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
    ]
    final_aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]
    return merge_spans(
        partial_sessions(df, keys, gap_s, *partial_aggs), keys, gap_s, *final_aggs
    )


def partial_sessions(
    df: DataFrame, keys: Sequence[str], gap_s: int, *aggregates: Column
) -> DataFrame:
    """Build sessions within 15-minute blocks, to be merged by `merge_spans`.

    Splitting by block spreads a hot key across many tasks, and each map task shuffles at most one
    row per key and second.
    """
    session = F.session_window(event_ts(), f"{gap_s + SLACK_S} seconds")
    return (
        df.withColumn("block", floor_div("time_s", BLOCK_S))
        .groupBy(*keys, "block", session)
        .agg(
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
            *aggregates,
        )
        .drop("block", "session_window")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's [`first_s`, `last_s`] intervals that overlap or are at most `gap_s` apart."""
    gap_duration = F.make_interval(
        secs=elapsed_seconds("first_s", "last_s") + (gap_s + SLACK_S)
    )
    return (
        spans.groupBy(*keys, F.session_window(event_ts("first_s"), gap_duration))
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            *aggregates,
        )
        .drop("session_window")
    )
