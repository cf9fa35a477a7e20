"""Accident detection: alerts for vehicles that repeatedly report the same position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_buckets, explode_literals
from roadwatch.functions.packing import packed_min
from roadwatch.functions.timeline import elapsed_seconds, window_starts
from roadwatch.operators.joins import reports_near
from roadwatch.operators.sessions import merge_spans
from roadwatch.operators.sliding import sliding_windows
from roadwatch.rules import StopRule
from roadwatch.schema import ACCIDENT_SCHEMA

# Maximum gap between alerts of the same episode; tolerates one missing or duplicate report.
EPISODE_GAP_S = 60
STOP_KEY = ("vid", "xway", "dir", "pos")
EPISODE_KEY = (*STOP_KEY, "time1")


def vehicle_windows(reports: DataFrame, rule: StopRule = StopRule()) -> DataFrame:
    """Aggregate reports per vehicle and sliding window, including windows without an alert.

    Each row has the report count, the first and last report times, the location of the first
    report, and whether all reports share the same position.
    """
    location_cols = ("xway", "seg", "dir", "pos")
    pane_aggs = [
        F.count("*").alias("n_reports"),
        F.min(F.struct("time_s", *location_cols)).alias("earliest"),
        F.max("time_s").alias("time2"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    ]
    window_aggs = [
        F.sum("n_reports").alias("n_reports"),
        F.min("earliest.time_s").alias("time1"),
        F.max("time2").alias("time2"),
        *[F.min_by(f"earliest.{name}", "pane_s").alias(name) for name in location_cols],
        (F.min("min_pos") == F.max("max_pos")).alias("stationary"),
    ]
    return sliding_windows(
        reports, ["vid"], rule.window_s, rule.slide_s, pane_aggs, window_aggs
    )


def accidents(reports: DataFrame, rule: StopRule = StopRule()) -> DataFrame:
    """Return one alert per vehicle and window that meets the rule; a long stop yields several.

    Windows are built after the shuffle, so each report is shuffled about once, whatever the row order.
    """
    is_accident = (F.col("n_reports") == rule.n_reports) & F.col("stationary")
    return (
        vehicle_windows(reports, rule)
        .filter(is_accident)
        .select(*ACCIDENT_SCHEMA.names)
    )


def filter_accident_candidates(
    reports: DataFrame, rule: StopRule = StopRule()
) -> DataFrame:
    """Prefilter reports to a small subset for which `accidents` returns the same alerts per `vid`.

    An alert requires `rule.n_reports` reports from one position, and counting those is far cheaper
    than windowing all reports. If a vehicle reaches that count across the windows starting in one
    time block, all reports in those windows are retained. Its other windows are left with too few
    to trigger an alert. The input is scanned twice, and reports with a null `vid` are dropped.
    """
    bucket_s = 2 * rule.window_s
    block_s = 2 * bucket_s
    starts = window_starts("time_s", rule.window_s, rule.slide_s)
    candidate_blocks = (
        reports.withColumn("block", explode_buckets(starts[-1], starts[0], block_s))
        .groupBy("block", "vid", "pos")
        .count()
        # A report with a null position counts towards a stop at any position.
        .filter((F.col("count") >= rule.n_reports) | F.isnull("pos"))
    )
    first_s = F.col("block") * block_s
    return reports_near(
        reports,
        candidate_blocks,
        (first_s, first_s + block_s + rule.window_s),
        bucket_s,
    )


def explode_sliding_windows(reports: DataFrame, rule: StopRule) -> DataFrame:
    """Explode each report into one row per containing window, adding `window_start_s` and `offset_s`."""
    starts = window_starts("time_s", rule.window_s, rule.slide_s)
    windowed = reports.withColumn("window_start_s", explode_literals(*starts))
    return windowed.withColumn("offset_s", elapsed_seconds("window_start_s", "time_s"))


def detect_window_alerts(
    windowed: DataFrame, rule: StopRule, *window_cols: str
) -> DataFrame:
    """Return the rows that `evaluate_windows` flags as accidents."""
    return (
        evaluate_windows(windowed, rule, *window_cols)
        .filter("is_accident")
        .drop("is_accident")
    )


def evaluate_windows(
    windowed: DataFrame, rule: StopRule, *window_cols: str
) -> DataFrame:
    """Group by vehicle and `window_cols`, and compute `is_accident` and the alert columns.

    The count must match exactly and only `pos` is compared; speed is ignored. `windowed` is a batch
    or streaming DataFrame with each report's `offset_s` in its window. It is hash-aggregated before
    the shuffle, so a skewed id emits one row per window and task, and its windows go to different tasks.
    """
    offset_bits = rule.window_s.bit_length() + 1
    earliest = packed_min(
        usual_bits={"offset_s": offset_bits, "xway": 18, "seg": 10, "dir": 3},
        most_bits={"offset_s": offset_bits, "xway": 32, "seg": 32, "dir": 32},
    )
    is_accident = (F.count("*") == rule.n_reports) & (F.min("pos") == F.max("pos"))
    return (
        windowed.groupBy("vid", *window_cols)
        .agg(
            is_accident.alias("is_accident"),
            F.min("time_s").alias("time1"),
            F.max("time_s").alias("time2"),
            F.min("pos").alias("pos"),
            earliest.alias("earliest"),
        )
        .select(
            "time1", "time2", "vid", "earliest.*", "pos", "is_accident", *window_cols
        )
        .drop("offset_s")
    )


def build_accident_episodes(alerts: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Merge each stop's alerts into one episode; `alert_s` is when the stop was first detected."""
    merged = merge_spans(
        alerts.withColumnsRenamed({"time1": "first_s", "time2": "last_s"}),
        STOP_KEY,
        gap_s,
        F.min("last_s").alias("alert_s"),
        F.min("seg").alias("seg"),
        F.count("*").alias("n_alerts"),
    )
    return merged.withColumnsRenamed({"first_s": "time1", "last_s": "time2"})
