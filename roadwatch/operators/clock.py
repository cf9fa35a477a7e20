"""The feed's event-time clock: the maximum event time among previously received reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadwatch.functions.numbers import floor_div
from roadwatch.functions.timeline import elapsed_seconds, window_starts
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.rules import Corridor, StopRule

# 32-bit timestamps span at most 65,536 blocks of 65,536 seconds, which bounds the partition size
# of both running-max windows.
BLOCK_S = 2**16


def with_clock(reports: DataFrame, initial_clock_s: int | None = None) -> DataFrame:
    """Add `clock_s`: the maximum `time_s` among reports with an earlier `received_s`.

    `initial_clock_s` is the clock value before these reports. If omitted, the earliest arrivals
    have a null clock.
    """
    max_per_second = (
        reports.groupBy("received_s")
        .agg(F.max("time_s").alias("latest_s"))
        .withColumn("block", floor_div("received_s", BLOCK_S))
    )
    block_start_clocks = (
        max_per_second.groupBy("block")
        .agg(F.max("latest_s").alias("latest_s"))
        .select(
            "block", _max_preceding_time(Window.orderBy("block")).alias("opening_s")
        )
    )
    block_running_max = _max_preceding_time(
        Window.partitionBy("block").orderBy("received_s")
    )
    clock_s = F.greatest(
        block_running_max, "opening_s", F.lit(initial_clock_s).try_cast("int")
    )
    clock_lookup = max_per_second.join(block_start_clocks, "block").select(
        "received_s", clock_s.alias("clock_s")
    )
    return reports.join(broadcast_if_small(clock_lookup), "received_s")


def lateness_seconds() -> Column:
    """Return the seconds a report lags `clock_s`: negative if ahead, 0 if the clock is null."""
    return F.zeroifnull(elapsed_seconds("time_s", "clock_s"))


def is_too_late(corridor: Corridor) -> Column:
    """Return whether live average-speed control drops the report as late data."""
    return lateness_seconds() >= corridor.lateness_s


def is_window_closed(start_s: Column, rule: StopRule) -> Column:
    """Return whether the accident window starting at `start_s` had closed on the report's arrival."""
    close_time_s = start_s + (rule.window_s + rule.lateness_s)
    return F.coalesce(close_time_s <= F.col("clock_s"), F.lit(False))


def count_missed_windows(rule: StopRule) -> Column:
    """Count the report's accident windows that had already closed when it arrived."""
    starts = window_starts("time_s", rule.window_s, rule.slide_s)
    return sum(is_window_closed(start_s, rule).cast("int") for start_s in starts)


def _max_preceding_time(window: WindowSpec) -> Column:
    return F.max("latest_s").over(window.rowsBetween(Window.unboundedPreceding, -1))
