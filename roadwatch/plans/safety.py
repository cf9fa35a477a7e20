"""Road safety queries covering accidents and dangerous driving."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.analytics import safety
from roadwatch.detection import stops
from roadwatch.plans.common import (
    DEDUPLICATE_REPORTS_SQL,
    STEPS_SQL,
    with_reports_cte,
    materialize_episodes,
)
from roadwatch.plans.detection import ACCIDENTS_SQL, AVG_SPEED_FINES_SQL
from roadwatch.sources.tables import read_reports, read_table


def accident_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the overlapping alerts for each stop into one accident episode."""
    return stops.build_accident_episodes(stops.accidents(read_reports(spark, tables)))


def stopped_vehicle_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of four or more reports from one position and flag those that raised an alert."""
    return safety.stopped_vehicle_runs(read_reports(spark, tables))


def multi_vehicle_accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Find positions where multiple vehicles were stopped at the same time."""
    return safety.multi_vehicle_accidents(accident_episodes(spark, tables))


def accident_speed_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare upstream traffic speed before and during each accident."""
    return safety.accident_speed_impact(
        read_reports(spark, tables), materialize_episodes(spark, tables)
    )


def speed_before_accident(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each stopped vehicle's speed and fines shortly before its accident."""
    return safety.speed_before_accident(
        read_reports(spark, tables), materialize_episodes(spark, tables)
    )


def incident_detection_check(spark: SparkSession, tables: str) -> DataFrame:
    """Match logged incidents to accident episodes and compute the alert lead time."""
    incident_log_df = read_table(spark, tables, "incident_log")
    return safety.incident_detection_check(
        incident_log_df, accident_episodes(spark, tables)
    )


def accident_black_spots(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each highway's segments by accident count."""
    episodes_df = accident_episodes(spark, tables)
    return safety.accident_black_spots(read_reports(spark, tables), episodes_df)


def secondary_accident_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each accident through any chain of secondary accidents to its root accident."""
    return safety.secondary_accident_chains(materialize_episodes(spark, tables))


def wrong_way_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of reports in which a vehicle moved against its carriageway's direction."""
    return safety.wrong_way_runs(read_reports(spark, tables))


def merged_spans_sql(intervals_sql: str, keys: str, gap_s: int) -> str:
    """Build SQL that adds a per-key `chain` number to [`time1`, `time2`] intervals.

    Intervals that overlap or are at most `gap_s` seconds apart share a number.
    """
    return f"""
SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY time1, time2) AS chain
FROM (
    SELECT *, if(time1 > {gap_s} + max(time2) OVER (
        PARTITION BY {keys} ORDER BY time1, time2
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1, 0) AS opens
    FROM ({intervals_sql}))
"""


ACCIDENT_EPISODES_SQL = f"""
SELECT vid, xway, dir, pos, min(time1) AS time1, max(time2) AS time2, min(time2) AS alert_s,
    min(seg) AS seg, count(*) AS n_alerts
FROM ({merged_spans_sql(ACCIDENTS_SQL, "vid, xway, dir, pos", 60)})
GROUP BY vid, xway, dir, pos, chain
"""

STOPPED_VEHICLE_RUNS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vid ORDER BY time_s)
        - row_number() OVER (PARTITION BY vid, pos ORDER BY time_s) AS run
    FROM ({DEDUPLICATE_REPORTS_SQL})
), runs AS (
    SELECT min(time_s) AS time1, max(time_s) AS time2, vid, arg_min(xway, time_s) AS xway,
        arg_min(seg, time_s) AS seg, arg_min(dir, time_s) AS dir, pos, count(*) AS n_reports
    FROM numbered GROUP BY vid, pos, run HAVING n_reports >= 4
), alerts AS ({ACCIDENTS_SQL})
SELECT r.*, count(a.vid) > 0 AS alerted
FROM runs r LEFT JOIN alerts a
    ON a.vid = r.vid AND a.pos = r.pos AND a.time1 BETWEEN r.time1 AND r.time2
GROUP BY ALL
"""

MULTI_VEHICLE_ACCIDENTS_SQL = f"""
SELECT xway, dir, pos, min(time1) AS time1, max(time2) AS time2, min(seg) AS seg,
    count(DISTINCT vid) AS n_vehicles, array_to_string(list_sort(list(DISTINCT vid)), ',') AS vids
FROM ({merged_spans_sql(ACCIDENT_EPISODES_SQL, "xway, dir, pos", 0)})
GROUP BY xway, dir, pos, chain HAVING n_vehicles >= 2
"""

ACCIDENT_SPEED_IMPACT_SQL = with_reports_cte(f"""
SELECT e.vid, e.xway, e.dir, e.pos, time1, time2,
    count(*) FILTER (time_s < time1) AS n_before,
    sum(spd) FILTER (time_s < time1) / count(*) FILTER (time_s < time1) AS mean_spd_before,
    count(*) FILTER (time_s >= time1) AS n_during,
    sum(spd) FILTER (time_s >= time1) / count(*) FILTER (time_s >= time1) AS mean_spd_during,
    count(DISTINCT r.vid) FILTER (time_s >= time1) AS n_vehicles_during
FROM ({ACCIDENT_EPISODES_SQL}) e LEFT JOIN reports r
    ON r.xway = e.xway AND r.dir = e.dir AND r.vid != e.vid AND spd BETWEEN 0 AND 100
    AND time_s BETWEEN time1 - 600 AND time2
    AND if(e.dir = 0, e.pos - r.pos, r.pos - e.pos) BETWEEN 1 AND 5280
GROUP BY ALL
""")

SPEED_BEFORE_ACCIDENT_SQL = with_reports_cte(f"""
WITH approaches AS (
    SELECT e.vid, e.xway, e.dir, e.pos, time1, count(spd) AS n_reports,
        count(*) FILTER (spd > 90) AS n_speed_fines, max(spd) AS max_spd,
        last(spd ORDER BY time_s, spd) AS last_spd
    FROM ({ACCIDENT_EPISODES_SQL}) e LEFT JOIN reports r
        ON r.vid = e.vid AND time_s >= time1 - 300 AND time_s < time1
    GROUP BY ALL
)
SELECT a.*, count(f.vid) > 0 AS avg_speed_fined
FROM approaches a LEFT JOIN ({AVG_SPEED_FINES_SQL}) f
    ON f.vid = a.vid AND f.time2 BETWEEN a.time1 - 1800 AND a.time1
GROUP BY ALL
""")

INCIDENT_DETECTION_CHECK_SQL = f"""
SELECT entry_id, kind, count(e.vid) AS n_matches, min(e.alert_s) AS alert_s,
    logged_s - min(e.alert_s) AS lead_s
FROM (SELECT DISTINCT * FROM incident_log WHERE kind IN ('crash', 'breakdown')) i
LEFT JOIN ({ACCIDENT_EPISODES_SQL}) e
    ON e.xway = i.xway AND coalesce(i.dir, e.dir) = e.dir AND abs(e.seg - i.seg) <= 1
    AND logged_s BETWEEN time1 AND time2 + 600
GROUP BY entry_id, kind, logged_s
"""

ACCIDENT_BLACK_SPOTS_SQL = with_reports_cte(f"""
SELECT *, 1000 * n_accidents / n_vehicles AS per_1000_vehicles,
    row_number() OVER (PARTITION BY xway ORDER BY n_accidents DESC, n_vehicles, dir, seg) AS rank_no
FROM (
    SELECT xway, dir, seg, count(*) AS n_accidents, sum(time2 - time1)::BIGINT AS stopped_s
    FROM ({ACCIDENT_EPISODES_SQL}) GROUP BY ALL
) JOIN (
    SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles FROM reports GROUP BY ALL
) USING (xway, dir, seg)
""")

SECONDARY_ACCIDENT_CHAINS_SQL = f"""
WITH RECURSIVE episodes AS (
    SELECT *, [vid, pos, time1, xway, dir] AS id FROM ({ACCIDENT_EPISODES_SQL})
), parents AS (
    SELECT b.id, first(a.id ORDER BY a.time1 DESC, a.vid, a.pos) AS parent
    FROM episodes a JOIN episodes b USING (xway, dir)
    WHERE a.vid != b.vid AND b.time1 BETWEEN a.time1 + 60 AND a.time2 + 600
        AND if(dir = 0, a.pos - b.pos, b.pos - a.pos) BETWEEN 1 AND 5280
    GROUP BY b.id
), rooted AS (
    SELECT id, id AS root, 0 AS depth FROM episodes ANTI JOIN parents USING (id)
    UNION ALL SELECT p.id, root, depth + 1 FROM rooted r JOIN parents p ON p.parent = r.id
)
SELECT vid, xway, dir, pos, time1, depth, root[1] AS root_vid, root[2] AS root_pos,
    root[3] AS root_time1, count(*) OVER (PARTITION BY root) AS chain_size
FROM episodes JOIN rooted USING (id)
"""

WRONG_WAY_RUNS_SQL = f"""
WITH judged AS (
    SELECT *, step_s <= 30 AND same_way
        AND if(dir = 0, pos - next_pos, next_pos - pos) BETWEEN 50 AND 1500 AS backward
    FROM ({STEPS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (NOT backward) OVER (PARTITION BY vid ORDER BY time_s) AS run
    FROM judged
)
SELECT vid, min(time_s) AS time1, max(time_s + step_s) AS time2, xway, dir,
    arg_min(pos, time_s) AS pos1, arg_max(next_pos, time_s) AS pos2, count(*) AS n_steps
FROM numbered WHERE backward GROUP BY vid, xway, dir, run HAVING n_steps >= 3
"""
