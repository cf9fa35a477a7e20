"""Speed enforcement queries covering offenders, speed limits and missed fines."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.analytics import offences, summaries, zones
from roadwatch.detection.corridor import avg_speed_fines
from roadwatch.detection.speeding import speed_fines
from roadwatch.jobs.exports import issue_notices
from roadwatch.plans.common import with_reports_cte
from roadwatch.plans.detection import (
    AVG_SPEED_FINES_SQL,
    CORRIDOR_CROSSINGS_SQL,
    CORRIDOR_ZONE_SQL,
    IN_CORRIDOR_SQL,
    SPEED_FINES_SQL,
    THREE_RULES_SQL,
    crossings_sql,
    sessions_sql,
)
from roadwatch.sources.scratch import make_scratch_dir
from roadwatch.sources.tables import read_reports, read_table


def speeding_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge consecutive speed fines into speeding episodes."""
    return offences.speeding_episodes(speed_fines(read_reports(spark, tables)))


def vehicle_offence_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize fines and alerts per vehicle, ranked by fine count."""
    return offences.vehicle_offence_summary(read_reports(spark, tables))


def highway_report_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up traffic, fines and alerts by highway, direction and hour, with subtotals."""
    return offences.highway_report_rollup(read_reports(spark, tables))


def speeding_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five segments per carriageway by number of speeding vehicles."""
    return offences.speeding_hotspots(read_reports(spark, tables))


def speed_limit_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count fines under alternative spot and average-speed limits."""
    return offences.speed_limit_sweep(read_reports(spark, tables))


def posted_limit_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Compute speed fines using the variable speed limit in effect at each report's time."""
    limit_changes_df = read_table(spark, tables, "limit_changes")
    return offences.posted_limit_fines(read_reports(spark, tables), limit_changes_df)


def zone_avg_speed_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Compute average-speed fines for each control zone."""
    control_zones_df = read_table(spark, tables, "control_zones")
    return zones.zone_avg_speed_fines(read_reports(spark, tables), control_zones_df)


def corridor_site_survey(spark: SparkSession, tables: str) -> DataFrame:
    """Count crossings and fines for each candidate five-segment corridor."""
    return zones.corridor_site_survey(read_reports(spark, tables))


def escaped_avg_speed_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Find average-speed fines missed because of truncation or missing reports."""
    return zones.escaped_avg_speed_fines(read_reports(spark, tables))


def corridor_u_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Find corridor sessions in which the vehicle changed direction."""
    return zones.corridor_u_turns(read_reports(spark, tables))


def overlapping_fines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each average-speed fine with a summary of speed fines from the same crossing."""
    return offences.overlapping_fines(read_reports(spark, tables))


def fine_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Issue a notice for each fine to the registered keeper at the time of the offence."""
    registrations_df = read_table(spark, tables, "registrations")
    return issue_notices(
        read_reports(spark, tables), registrations_df, make_scratch_dir(spark)
    )


def speeding_packs(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of fined vehicles that crossed the corridor together."""
    return offences.find_speeding_groups(avg_speed_fines(read_reports(spark, tables)))


def approx_frequent_speeders(spark: SparkSession, tables: str) -> DataFrame:
    """Find vehicles that account for at least 1% of a highway's speed fines."""
    return summaries.find_frequent_speeders(speed_fines(read_reports(spark, tables)))


def fine_audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a reproducible random sample of 20 speed fines per carriageway."""
    return summaries.sample_fines_for_audit(speed_fines(read_reports(spark, tables)))


SPEEDING_EPISODES_SQL = f"""
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, min(seg) AS seg_lo,
    max(seg) AS seg_hi, count(*) AS n_fines, max(spd) AS max_spd
FROM ({sessions_sql(SPEED_FINES_SQL, "vid, xway, dir", 30)})
GROUP BY vid, xway, dir, session
"""

RESULT_COUNTS_SQL = """
    count(*) FILTER (result_name = 'speedfines') AS n_speed_fines,
    count(*) FILTER (result_name = 'accidents') AS n_accident_alerts,
    count(*) FILTER (result_name = 'avgspeedfines') AS n_avg_speed_fines
"""

VEHICLE_OFFENCE_SUMMARY_SQL = with_reports_cte(f"""
SELECT *, rank() OVER (ORDER BY n_speed_fines + n_avg_speed_fines DESC) AS rank_no
FROM (
    SELECT vid, {RESULT_COUNTS_SQL},
        max(mph) FILTER (result_name = 'speedfines') AS max_spd,
        max(mph) FILTER (result_name = 'avgspeedfines') AS max_avg_spd,
        least(min(time1), min(time2)) AS first_s, greatest(max(time1), max(time2)) AS last_s
    FROM ({THREE_RULES_SQL}) GROUP BY vid)
""")

HIGHWAY_REPORT_ROLLUP_SQL = with_reports_cte(f"""
WITH facts AS (
    SELECT result_name, vid, xway, dir, if(result_name = 'avgspeedfines', time2, time1) AS time_s
    FROM ({THREE_RULES_SQL})
    UNION ALL SELECT 'report', vid, xway, dir, time_s FROM reports
)
SELECT xway, dir, hour_no, count(*) FILTER (result_name = 'report') AS n_reports,
    {RESULT_COUNTS_SQL}, count(DISTINCT vid) FILTER (result_name LIKE '%fines') AS n_fined_vehicles
FROM (SELECT *, floor(time_s / 3600)::INTEGER AS hour_no FROM facts)
GROUP BY ROLLUP (xway, dir, hour_no)
""")

SPEEDING_HOTSPOTS_SQL = with_reports_cte("""
SELECT xway, dir,
    row_number() OVER (PARTITION BY xway, dir ORDER BY n_speeders DESC, n_fines DESC, seg)
        AS rank_no,
    seg, n_vehicles, n_fines, n_speeders, n_speeders / n_vehicles AS speeder_share
FROM (
    SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles, count(*) FILTER (spd > 90) AS n_fines,
        count(DISTINCT vid) FILTER (spd > 90) AS n_speeders
    FROM reports GROUP BY ALL)
WHERE n_fines > 0 QUALIFY rank_no <= 5
""")

SPEED_LIMIT_SWEEP_SQL = with_reports_cte(f"""
WITH limits AS (
    SELECT 'speed' AS offence, unnest(range(70, 101, 5)) AS limit_mph
    UNION ALL SELECT 'average_speed', unnest(range(50, 81, 5))
), speeds AS (
    SELECT 'speed' AS kind, vid, spd AS mph FROM reports
    UNION ALL SELECT 'average_speed', vid, avg_spd FROM ({CORRIDOR_CROSSINGS_SQL})
)
SELECT offence, limit_mph, count(vid) AS n_fines, count(DISTINCT vid) AS n_vehicles
FROM limits LEFT JOIN speeds ON kind = offence AND mph > limit_mph GROUP BY ALL
""")

POSTED_LIMIT_FINES_SQL = with_reports_cte("""
WITH orders AS (
    SELECT * FROM limit_changes
    QUALIFY row_number() OVER (PARTITION BY xway, dir, seg, from_s ORDER BY change_id DESC) = 1
)
SELECT time_s, vid, r.xway, r.seg, r.dir, spd, coalesce(o.limit_mph, 90) AS limit_mph, change_id
FROM reports r ASOF LEFT JOIN orders o
    ON r.xway = o.xway AND r.dir = o.dir AND r.seg = o.seg AND r.time_s >= o.from_s
WHERE spd > coalesce(o.limit_mph, 90)
""")

ZONE_AVG_SPEED_FINES_SQL = with_reports_cte(f"""
SELECT zone_id, time1, time2, vid, xway, dir, avg_spd, limit_mph
FROM ({crossings_sql("SELECT * FROM control_zones")}) JOIN control_zones USING (zone_id)
WHERE avg_spd > limit_mph
""")

CANDIDATE_SITES_SQL = (
    "SELECT range AS zone_id, range AS seg_lo, range + 4 AS seg_hi FROM range(96)"
)

CORRIDOR_SITE_SURVEY_SQL = with_reports_cte(f"""
SELECT xway, dir, zone_id AS seg_lo, count(*) AS n_crossings,
    count(*) FILTER (avg_spd > 60) AS n_fines, max(avg_spd) AS max_avg_spd
FROM ({crossings_sql(CANDIDATE_SITES_SQL)}) GROUP BY ALL
""")

ESCAPED_AVG_SPEED_FINES_SQL = with_reports_cte(f"""
SELECT time1, time2, vid, xway, dir, avg_spd, metres_per_s * 2.236936::DOUBLE AS exact_mph,
    if(avg_spd <= 60, 'truncation', 'gap') AS cause
FROM ({crossings_sql(CORRIDOR_ZONE_SQL, gap_s=90)}) c
ANTI JOIN ({AVG_SPEED_FINES_SQL}) f
    ON f.vid = c.vid AND f.dir = c.dir AND f.time1 BETWEEN c.time1 AND c.time2
WHERE time2 > time1 AND exact_mph > 60
""")

CORRIDOR_U_TURNS_SQL = with_reports_cte(f"""
SELECT vid, min(time_s) AS first_s, max(time_s) AS last_s,
    count(*) FILTER (dir = 0) AS n_east, count(*) FILTER (dir != 0) AS n_west,
    count(DISTINCT stage) = 5 AND count(DISTINCT stage) FILTER (dir = 0) < 5
        AND count(DISTINCT stage) FILTER (dir != 0) < 5 AS false_crossing
FROM ({sessions_sql(IN_CORRIDOR_SQL, "vid", 30)})
GROUP BY vid, session HAVING n_east > 0 AND n_west > 0
""")

OVERLAPPING_FINES_SQL = f"""
SELECT a.*, count(s.spd) AS n_speed_fines, max(s.spd) AS max_spd
FROM ({AVG_SPEED_FINES_SQL}) a LEFT JOIN ({SPEED_FINES_SQL}) s
    ON s.vid = a.vid AND s.dir = a.dir AND s.seg BETWEEN 52 AND 56
    AND s.time_s BETWEEN a.time1 AND a.time2
GROUP BY ALL
"""

FINE_NOTICES_SQL = f"""
WITH fines AS (
    SELECT 'speed' AS offence, vid, time_s AS offence_s, xway, dir, spd AS mph
    FROM ({SPEED_FINES_SQL})
    UNION SELECT 'average_speed', vid, time2, xway, dir, avg_spd FROM ({AVG_SPEED_FINES_SQL})
)
SELECT f.*, registration_id, keeper_id, plate
FROM fines f LEFT JOIN registrations r ON r.vid = f.vid AND valid_from_s <= offence_s
QUALIFY row_number() OVER (
    PARTITION BY offence, f.vid, offence_s, xway, dir, mph
    ORDER BY valid_from_s DESC, registration_id DESC) = 1
"""

SPEEDING_PACKS_SQL = f"""
WITH RECURSIVE fines AS (SELECT *, [time1, vid, dir] AS id FROM ({AVG_SPEED_FINES_SQL})),
links AS (
    SELECT a.id, b.id AS other FROM fines a JOIN fines b USING (xway, dir)
    WHERE a.vid != b.vid AND abs(a.time1 - b.time1) <= 30 AND abs(a.time2 - b.time2) <= 30
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT vid, dir, time1, xway, avg_spd, min(other)[2] AS lead_vid, min(other)[1] AS lead_time1,
    count(*) AS pack_size
FROM fines JOIN reachable USING (id) GROUP BY vid, dir, time1, xway, avg_spd
"""
