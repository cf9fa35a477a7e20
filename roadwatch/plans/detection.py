"""Queries for the three detection rules over typed reports and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.detection import corridor, speeding, stops
from roadwatch.plans.common import with_reports_cte
from roadwatch.sources.csv_files import read_result, result_path, write_csv
from roadwatch.sources.scratch import make_scratch_dir
from roadwatch.sources.tables import read_reports


def speed_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a fine for each report above 90 mph and write speedfines.csv."""
    return _round_trip_result(
        "speedfines", speeding.speed_fines(read_reports(spark, tables))
    )


def accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts for four reports from one position in two minutes, written as accidents.csv."""
    return _round_trip_result("accidents", stops.accidents(read_reports(spark, tables)))


def avg_speed_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Fine vehicles averaging over 60 mph across segments 52-56 and write avgspeedfines.csv."""
    return _round_trip_result(
        "avgspeedfines", corridor.avg_speed_fines(read_reports(spark, tables))
    )


def vehicle_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each vehicle's reports over two-minute sliding windows."""
    return stops.vehicle_windows(read_reports(spark, tables))


def corridor_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Filter reports to the corridor and add their progress along it."""
    return corridor.corridor_reports(read_reports(spark, tables))


def corridor_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize corridor reports and return one summary row per session."""
    return corridor.summarize_corridor_sessions(read_reports(spark, tables))


def corridor_crossings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each complete corridor crossing with its average speed."""
    return corridor.find_corridor_crossings(read_reports(spark, tables))


def _round_trip_result(result_name: str, df: DataFrame) -> DataFrame:
    output_dir = make_scratch_dir(df.sparkSession)
    write_csv(df, result_path(output_dir, result_name))
    return read_result(df.sparkSession, output_dir, result_name)


def sessions_sql(source_sql: str, keys: str, gap_s: int) -> str:
    """Build SQL that adds a `session` number per key, splitting on gaps over `gap_s` seconds."""
    return f"""
SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY time_s) AS session
FROM (
    SELECT *, if(time_s - lag(time_s) OVER (PARTITION BY {keys} ORDER BY time_s) > {gap_s}, 1, 0)
        AS opens
    FROM ({source_sql}))
"""


def crossings_sql(zones_sql: str, gap_s: int = 30) -> str:
    """Build SQL for zone crossings in `reports`. Zones need `zone_id`, `seg_lo` and `seg_hi`."""
    in_zone_sql = (
        f"SELECT * FROM reports JOIN ({zones_sql}) ON seg BETWEEN seg_lo AND seg_hi"
    )
    return f"""
WITH ends AS (
    SELECT zone_id, vid, dir,
        min([time_s, pos]) FILTER (seg = if(dir = 0, seg_lo, seg_hi)) AS way_in,
        max([time_s, pos, xway]) FILTER (seg = if(dir = 0, seg_hi, seg_lo)) AS way_out
    FROM ({sessions_sql(in_zone_sql, "zone_id, vid, dir", gap_s)})
    GROUP BY zone_id, seg_lo, seg_hi, vid, dir, session
    HAVING count(DISTINCT seg) = seg_hi::BIGINT - seg_lo + 1
), measured AS (
    SELECT zone_id, vid, dir, way_in[1] AS time1, way_in[2] AS pos1,
        way_out[1] AS time2, way_out[2] AS pos2, way_out[3] AS xway,
        if(dir = 0, pos2 - pos1, pos1 - pos2) / nullif(time2 - time1, 0) AS metres_per_s,
        trunc(trunc(metres_per_s) * 2.236936::DOUBLE) AS mph
    FROM ends
)
SELECT *, CASE WHEN mph > 2147483647 THEN 2147483647 WHEN mph < -2147483648 THEN -2147483648
    ELSE mph END::INTEGER AS avg_spd
FROM measured
"""


CORRIDOR_ZONE_SQL = "SELECT 0 AS zone_id, 52 AS seg_lo, 56 AS seg_hi"
IN_CORRIDOR_SQL = """
SELECT *, if(dir = 0, seg - 52, 56 - seg) AS stage FROM reports WHERE seg BETWEEN 52 AND 56
"""
IN_WINDOWS_SQL = """
SELECT *, (floor(time_s / 30)::BIGINT - unnest([0, 1, 2, 3])) * 30 AS window_start_s FROM reports
"""
WINDOW_SUMMARIES_SQL = """
SELECT vid, window_start_s, n_reports, earliest[1] AS time1, time2, earliest[2] AS xway,
    earliest[3] AS seg, earliest[4] AS dir, earliest[5] AS pos, stationary
FROM (
    SELECT vid, window_start_s, count(*) AS n_reports, max(time_s) AS time2,
        min([time_s, xway, seg, dir, pos]) AS earliest, count(DISTINCT pos) = 1 AS stationary
    FROM in_windows GROUP BY ALL)
"""
WINDOW_RULE_SQL = f"WITH in_windows AS ({IN_WINDOWS_SQL}) {WINDOW_SUMMARIES_SQL}"

SPEED_RULE_SQL = "SELECT time_s, vid, xway, seg, dir, spd FROM reports WHERE spd > 90"
ACCIDENT_RULE_SQL = f"""
SELECT time1, time2, vid, xway, seg, dir, pos FROM ({WINDOW_RULE_SQL})
WHERE n_reports = 4 AND stationary
"""
AVG_SPEED_RULE_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_spd FROM ({crossings_sql(CORRIDOR_ZONE_SQL)})
WHERE avg_spd > 60
"""
THREE_RULES_SQL = f"""
SELECT 'speedfines' AS result_name, time_s AS time1, NULL AS time2, vid, xway, seg, dir,
    NULL AS pos, spd AS mph
FROM ({SPEED_RULE_SQL})
UNION ALL
SELECT 'accidents', time1, time2, vid, xway, seg, dir, pos, NULL FROM ({ACCIDENT_RULE_SQL})
UNION ALL
SELECT 'avgspeedfines', time1, time2, vid, xway, NULL, dir, NULL, avg_spd
FROM ({AVG_SPEED_RULE_SQL})
"""

SPEED_FINES_SQL = with_reports_cte(SPEED_RULE_SQL)
ACCIDENTS_SQL = with_reports_cte(ACCIDENT_RULE_SQL)
AVG_SPEED_FINES_SQL = with_reports_cte(AVG_SPEED_RULE_SQL)
VEHICLE_WINDOWS_SQL = with_reports_cte(WINDOW_RULE_SQL)

CORRIDOR_REPORTS_SQL = with_reports_cte(f"""
SELECT * EXCLUDE (received_s), make_timestamp(time_s * 1000000) AS event_ts
FROM ({IN_CORRIDOR_SQL})
""")

CORRIDOR_SESSIONS_SQL = with_reports_cte(f"""
SELECT vid, dir, min(time_s) AS first_s, max(time_s) AS last_s, count(*) AS n_reports,
    count(DISTINCT seg) AS n_segments, count(DISTINCT seg) = 5 AS complete
FROM ({sessions_sql(IN_CORRIDOR_SQL, "vid, dir", 30)})
GROUP BY vid, dir, session
""")

CORRIDOR_CROSSINGS_SQL = with_reports_cte(f"""
SELECT time1, time2, vid, xway, dir, pos1, pos2, avg_spd FROM ({crossings_sql(CORRIDOR_ZONE_SQL)})
""")
