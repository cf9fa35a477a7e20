"""Data quality queries for the feed and the vehicle units that produce it."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.analytics import lateness, quality, tracks
from roadwatch.jobs.exports import audit_ranges
from roadwatch.plans.common import (
    ACCEPTED_REPORTS_SQL,
    CLOCKED_REPORTS_SQL,
    STEPS_SQL,
    with_reports_cte,
)
from roadwatch.plans.detection import (
    ACCIDENTS_SQL,
    AVG_SPEED_FINES_SQL,
    AVG_SPEED_RULE_SQL,
    IN_WINDOWS_SQL,
    WINDOW_SUMMARIES_SQL,
)
from roadwatch.sources.scratch import make_scratch_dir
from roadwatch.sources.tables import read_reports, read_table


def report_range_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows with null or out-of-range values by highway and failed check."""
    return audit_ranges(
        read_table(spark, tables, "position_reports"), make_scratch_dir(spark)
    )


def unit_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize reporting intervals per vehicle."""
    return quality.unit_cadence(read_reports(spark, tables))


def coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize reporting gaps per segment."""
    return quality.coverage_gaps(read_reports(spark, tables))


def feed_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which no reports were received from a highway."""
    return quality.feed_outages(read_table(spark, tables, "position_reports"))


def cloned_vehicle_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Detect cloned vehicle IDs from physically impossible position jumps."""
    return quality.cloned_vehicle_ids(read_reports(spark, tables))


def shared_id_track_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split reports with shared or cloned IDs into per-vehicle tracks."""
    return tracks.split_tracks(
        read_reports(spark, tables), cloned_vehicle_ids(spark, tables)
    )


def shared_id_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute fines and alerts for each vehicle track split from a shared ID."""
    return tracks.compute_track_detections(shared_id_track_split(spark, tables))


def speedometer_bias(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each vehicle's reported speed with the speed derived from its positions."""
    return quality.speedometer_bias(read_reports(spark, tables))


def late_drop_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Find missed or spurious alerts and fines caused by dropping late reports."""
    return lateness.late_drop_effects(read_reports(spark, tables))


def lateness_allowance_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the report drop rate per highway for each allowed-lateness threshold."""
    return lateness.lateness_allowance_curve(read_reports(spark, tables))


REPORT_RANGE_AUDIT_SQL = """
WITH checked AS (
    SELECT xway, count(*) OVER (PARTITION BY xway) AS n_highway_rows, [
        if(list_count([time_s, vid, spd, xway, lane, dir, seg, pos, received_s]) < 9,
            'null_field', NULL),
        if(time_s < 0, 'time_s', NULL),
        if(xway < 0, 'xway', NULL),
        if(spd NOT BETWEEN 0 AND 100, 'spd', NULL),
        if(lane NOT BETWEEN 0 AND 4, 'lane', NULL),
        if(dir NOT IN (0, 1), 'dir', NULL),
        if(seg NOT BETWEEN 0 AND 99, 'seg', NULL),
        if(pos NOT BETWEEN 0 AND 527999, 'pos', NULL),
        if(seg != floor(pos / 5280), 'seg_pos', NULL)] AS faults
    FROM position_reports
)
SELECT xway, fault, count(*) AS n_rows, count(*) / n_highway_rows AS row_share
FROM (SELECT *, unnest(faults) AS fault FROM checked)
WHERE fault IS NOT NULL GROUP BY xway, fault, n_highway_rows
"""

UNIT_CADENCE_SQL = f"""
SELECT vid, count(*) AS n_intervals, count(*) FILTER (step_s < 30) AS n_short,
    count(*) FILTER (step_s > 30) AS n_long, first(step_s ORDER BY n_alike DESC, step_s) AS usual_s
FROM (SELECT *, count(*) OVER (PARTITION BY vid, step_s) AS n_alike FROM ({STEPS_SQL}))
WHERE step_s <= 300 GROUP BY vid
"""

COVERAGE_GAPS_SQL = f"""
SELECT xway, dir, seg, count(*) AS n_steps, count(*) FILTER (step_s > 30) AS n_gaps,
    n_gaps / n_steps AS gap_share, max(step_s) AS longest_s
FROM ({STEPS_SQL}) WHERE same_way AND step_s <= 300 AND lane != 4 GROUP BY xway, dir, seg
"""

FEED_OUTAGES_SQL = """
WITH outages AS (
    SELECT xway, received_s AS last_heard_s,
        lead(received_s) OVER (PARTITION BY xway ORDER BY received_s) AS resumed_s
    FROM position_reports WHERE xway >= 0 QUALIFY resumed_s::BIGINT - last_heard_s > 300
)
SELECT o.*, count(time_s) AS n_recovered
FROM outages o LEFT JOIN position_reports r
    ON r.xway = o.xway AND time_s > last_heard_s AND time_s < resumed_s AND received_s >= resumed_s
GROUP BY ALL
"""

CLONED_VEHICLE_IDS_SQL = with_reports_cte("""
WITH moves AS (
    SELECT *, time_s - lag(time_s) OVER onward AS step_s,
        step_s <= 60 AND abs(pos - lag(pos) OVER onward) > 100 + 60 * step_s AS jumped
    FROM (SELECT DISTINCT vid, time_s, pos FROM reports)
    WINDOW onward AS (PARTITION BY vid ORDER BY time_s, pos)
)
SELECT vid, count(*) AS n_points, count(*) FILTER (jumped) AS n_jumps,
    min(time_s) FILTER (jumped) AS first_jump_s, max(time_s) FILTER (jumped) AS last_jump_s
FROM moves GROUP BY vid HAVING n_jumps >= 3
""")

SPEEDOMETER_BIAS_SQL = f"""
WITH ratios AS (
    SELECT vid, count(*) AS n_steps,
        list_sort(list((spd + next_spd) / 2 / (abs(next_pos - pos) / 30 * 2.236936::DOUBLE))) AS r
    FROM ({STEPS_SQL})
    WHERE step_s = 30 AND same_way AND pos != next_pos
        AND spd BETWEEN 20 AND 99 AND next_spd BETWEEN 20 AND 99
    GROUP BY vid HAVING n_steps >= 10
)
SELECT vid, n_steps, (r[(n_steps + 1) // 2] + r[n_steps // 2 + 1]) / 2 AS median_ratio,
    median_ratio NOT BETWEEN 0.9::DOUBLE AND 1.1::DOUBLE AS suspect
FROM ratios
"""

LIVE_WINDOWS_SQL = with_reports_cte(
    f"""
WITH in_windows AS (
    SELECT * FROM ({IN_WINDOWS_SQL}) WHERE clock_s IS NULL OR window_start_s + 120 > clock_s
) {WINDOW_SUMMARIES_SQL}
""",
    CLOCKED_REPORTS_SQL,
)

LIVE_AVG_SPEED_FINES_SQL = with_reports_cte(AVG_SPEED_RULE_SQL, ACCEPTED_REPORTS_SQL)

LATE_DROP_EFFECTS_SQL = f"""
SELECT result_name, vid, dir, time1, time2,
    count(*) FILTER (NOT live) AS n_full, count(*) FILTER (live) AS n_live
FROM (
    SELECT 'accidents' AS result_name, vid, dir, time1, time2, false AS live FROM ({ACCIDENTS_SQL})
    UNION ALL SELECT 'accidents', vid, dir, time1, time2, true FROM ({LIVE_WINDOWS_SQL})
        WHERE n_reports = 4 AND stationary
    UNION ALL SELECT 'avgspeedfines', vid, dir, time1, time2, false FROM ({AVG_SPEED_FINES_SQL})
    UNION ALL SELECT 'avgspeedfines', vid, dir, time1, time2, true FROM ({LIVE_AVG_SPEED_FINES_SQL})
) GROUP BY ALL HAVING n_full != n_live
"""

LATENESS_ALLOWANCE_CURVE_SQL = f"""
SELECT xway, allowance_s, count(*) AS n_reports,
    count(*) FILTER (clock_s - time_s >= allowance_s) AS n_dropped,
    n_dropped / n_reports AS dropped_share
FROM (
    SELECT *, unnest([1, 30, 60, 120, 300, 600, 1800, 3600]) AS allowance_s
    FROM ({CLOCKED_REPORTS_SQL}))
GROUP BY xway, allowance_s
"""
