"""Measure the impact of dropping late reports, based on the feed's actual arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    build_corridor_visits,
    compute_session_fines,
    session_aggregates,
)
from roadwatch.detection.stops import detect_window_alerts, explode_sliding_windows
from roadwatch.functions.numbers import explode_literals, wide
from roadwatch.functions.road import in_corridor
from roadwatch.operators.clock import (
    lateness_seconds,
    is_too_late,
    is_window_closed,
    count_missed_windows,
    with_clock,
)
from roadwatch.operators.joins import reports_near
from roadwatch.operators.multisets import union_by_name
from roadwatch.operators.sessions import merge_spans
from roadwatch.rules import Corridor, Rules, StopRule
from roadwatch.sources.scratch import checkpoint

LATENESS_THRESHOLDS_S = (1, 30, 60, 120, 300, 600, 1800, 3600)

DETECTION_KEY = ("vid", "dir", "time1", "time2")


def late_reports(reports_with_clock: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return reports older than their `clock_s`, with missed windows and a corridor drop flag."""
    return reports_with_clock.filter("time_s < clock_s").select(
        "time_s",
        "vid",
        "xway",
        "seg",
        "received_s",
        "clock_s",
        lateness_seconds().alias("behind_s"),
        count_missed_windows(rules.stop).alias("windows_missed"),
        (in_corridor(rules.corridor) & is_too_late(rules.corridor)).alias(
            "corridor_dropped"
        ),
    )


def late_drop_effects(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the alerts and average-speed fines whose counts differ between live and full runs."""
    reports_with_clock = with_clock(reports)
    results = {
        "accidents": _compute_full_and_live_alerts(reports_with_clock, rules.stop),
        "avgspeedfines": _compute_full_and_live_fines(
            reports_with_clock, rules.corridor
        ),
    }
    detections = [
        df.withColumn("result_name", F.lit(name)) for name, df in results.items()
    ]
    return (
        union_by_name(*detections)
        .groupBy("result_name", *DETECTION_KEY)
        .agg(
            F.count_if(~F.col("live")).alias("n_full"),
            F.count_if("live").alias("n_live"),
        )
        .filter("n_full != n_live")
    )


def lateness_allowance_curve(
    reports: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Compute the share of reports dropped per highway at each allowed-lateness threshold."""
    threshold_counts = [
        F.struct(
            F.lit(threshold_s).alias("allowance_s"),
            F.sum("count").alias("n_reports"),
            F.sum(F.col("count") * wide(lateness_seconds() >= threshold_s)).alias(
                "n_dropped"
            ),
        )
        for threshold_s in thresholds_s
    ]
    return (
        with_clock(checkpoint(reports.groupBy("xway", "received_s", "time_s").count()))
        .groupBy("xway")
        .agg(F.array(*threshold_counts).alias("curve"))
        .select("xway", F.inline("curve"))
        .withColumn("dropped_share", F.col("n_dropped") / F.col("n_reports"))
    )


def _compute_full_and_live_alerts(
    reports_with_clock: DataFrame, rule: StopRule
) -> DataFrame:
    """Compute full-run and live-run alerts near reports that missed a window.

    The runs are identical elsewhere. The search range extends two windows on each side: the first
    covers the alerts that can change, and the second covers their duplicates.
    """
    time_range = (
        wide("time_s") - 2 * rule.window_s,
        wide("time_s") + 2 * rule.window_s,
    )
    nearby = reports_near(
        reports_with_clock,
        reports_with_clock.filter(count_missed_windows(rule) > 0),
        time_range,
        rule.window_s,
    )
    missed_window = is_window_closed(F.col("window_start_s"), rule)
    windowed = _expand_to_full_and_live_runs(
        explode_sliding_windows(nearby, rule), missed_window
    )
    return detect_window_alerts(windowed, rule, "window_start_s", "live")


def _compute_full_and_live_fines(
    reports_with_clock: DataFrame, corridor: Corridor
) -> DataFrame:
    flagged = reports_with_clock.withColumn("dropped", is_too_late(corridor))
    visits = _expand_to_full_and_live_runs(
        build_corridor_visits(flagged, corridor, ["dropped"]), F.col("dropped")
    )
    aggregates = session_aggregates(corridor.seg_lo, corridor.seg_hi)
    sessions = merge_spans(visits, [*JOURNEY_KEY, "live"], corridor.gap_s, *aggregates)
    return compute_session_fines(sessions, corridor, ["live"])


def _expand_to_full_and_live_runs(df: DataFrame, is_dropped: Column) -> DataFrame:
    """Emit each row once for the full run and, unless `is_dropped`, once for the `live` run."""
    return df.withColumn("live", explode_literals(False, True)).filter(
        ~(F.col("live") & is_dropped)
    )
