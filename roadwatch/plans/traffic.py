"""Query plans for traffic volume, speed, trip and congestion analytics."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.analytics import speed_map, summaries, traffic
from roadwatch.detection.corridor import find_corridor_crossings
from roadwatch.plans.common import COMPLETE_REPORTS_SQL, with_reports_cte, scratch_path
from roadwatch.plans.detection import CORRIDOR_CROSSINGS_SQL, sessions_sql
from roadwatch.sources.tables import read_reports, write_table


def segment_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a table of volume and speed per segment and five-minute window."""
    traffic_df = traffic.aggregate_segment_traffic(read_reports(spark, tables))
    return write_table(traffic_df, scratch_path(spark, "segment_traffic"))


def trips(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips from entry to exit."""
    return traffic.trips(read_reports(spark, tables))


def origin_destination_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute trip counts and travel times for each pair of entry and exit segments."""
    return traffic.origin_destination_flows(trips(spark, tables))


def corridor_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean and percentile corridor travel times per 15-minute window."""
    return traffic.corridor_travel_times(
        find_corridor_crossings(read_reports(spark, tables))
    )


def congestion_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find congestion clusters: connected components of slow traffic in space and time."""
    return traffic.congestion_clusters(read_reports(spark, tables))


def departure_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the travel time over ten segments for each departure segment and time slot."""
    return speed_map.estimate_departure_travel_times(read_reports(spark, tables))


def speed_map_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Return the speed map with missing cells interpolated by smoothing."""
    return speed_map.interpolate_speed_map(read_reports(spark, tables))


def approx_distinct_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct vehicles per highway and hour, with totals, from stored sketches."""
    sketches = summaries.build_vehicle_sketches(read_reports(spark, tables))
    return summaries.estimate_distinct_vehicles(
        write_table(sketches, scratch_path(spark, "sketches"))
    )


def approx_speed_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median, 85th and 95th percentile speed for each segment."""
    return summaries.compute_speed_percentiles(read_reports(spark, tables))


SEGMENT_TRAFFIC_SQL = with_reports_cte("""
SELECT xway, dir, seg, floor(time_s / 300)::BIGINT * 300 AS slot_s, count(*) AS n_reports,
    count(DISTINCT vid) AS n_vehicles, sum(spd) / count(*) AS mean_spd, min(spd) AS min_spd,
    max(spd) AS max_spd, count(*) FILTER (spd = 0) AS n_stopped,
    count(*) FILTER (spd > 90) AS n_speeding
FROM reports WHERE spd BETWEEN 0 AND 100 GROUP BY ALL
""")

TRIPS_SQL = f"""
SELECT vid, xway, dir, way_in[1] AS start_s, way_out[1] AS end_s, way_in[3] AS entry_seg,
    way_out[3] AS exit_seg, (way_out[2] - way_in[2]) * if(dir = 0, 1, -1) AS distance_m,
    n_reports, max_spd, way_in[4] = 0 AND way_out[4] = 4 AS ramp_to_ramp
FROM (
    SELECT vid, xway, dir, count(*) AS n_reports, max(spd) AS max_spd,
        min([time_s, pos, seg, lane]) AS way_in, max([time_s, pos, seg, lane]) AS way_out
    FROM ({sessions_sql(COMPLETE_REPORTS_SQL, "vid, xway, dir", 120)})
    GROUP BY vid, xway, dir, session)
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT xway, dir, entry_seg, exit_seg, count(*) AS n_trips, count(DISTINCT vid) AS n_vehicles,
    sum(end_s - start_s) / count(*) AS mean_travel_s, min(end_s - start_s) AS min_travel_s
FROM ({TRIPS_SQL}) WHERE ramp_to_ramp GROUP BY ALL
"""

CORRIDOR_TRAVEL_TIMES_SQL = f"""
SELECT xway, dir, slot_s, len(times) AS n_crossings, list_sum(times) / n_crossings AS mean_s,
    times[(50 * n_crossings + 99) // 100] AS p50_s, times[(95 * n_crossings + 99) // 100] AS p95_s
FROM (
    SELECT xway, dir, floor(time1 / 900)::BIGINT * 900 AS slot_s,
        list_sort(list(time2 - time1)) AS times
    FROM ({CORRIDOR_CROSSINGS_SQL}) WHERE time2 > time1 GROUP BY ALL)
"""

CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE jammed AS (
    SELECT *, row_number() OVER (ORDER BY slot_s, seg, xway, dir) AS id
    FROM ({SEGMENT_TRAFFIC_SQL}) WHERE n_vehicles >= 2 AND mean_spd < 40
), links AS (
    SELECT a.id, b.id AS other FROM jammed a JOIN jammed b USING (xway, dir)
    WHERE abs(a.seg - b.seg) <= 1 AND abs(a.slot_s - b.slot_s) <= 300
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT xway, dir, min(slot_s) AS start_s, arg_min(seg, id) AS start_seg, max(slot_s) + 300 AS end_s,
    min(seg) AS seg_lo, max(seg) AS seg_hi, count(*) AS n_cells, min(mean_spd) AS worst_spd
FROM jammed JOIN (SELECT id, min(other) AS jam FROM reachable GROUP BY id) USING (id)
GROUP BY xway, dir, jam
"""

DEPARTURE_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE cells AS (SELECT * FROM ({SEGMENT_TRAFFIC_SQL}) WHERE seg BETWEEN 0 AND 99),
drives AS (
    SELECT xway, dir, seg, slot_s, 0 AS n_segments, 0 AS n_observed, 0 AS travel_s, seg AS next_seg
    FROM cells
    UNION ALL
    SELECT d.xway, d.dir, d.seg, d.slot_s, n_segments + 1, n_observed + if(c.seg IS NULL, 0, 1),
        travel_s + ceil(11811 / greatest(floor(coalesce(mean_spd, 60)), 5))::INTEGER,
        next_seg + if(d.dir = 0, 1, -1)
    FROM drives d LEFT JOIN cells c
        ON c.xway = d.xway AND c.dir = d.dir AND c.seg = next_seg
        AND c.slot_s = d.slot_s + travel_s // 300 * 300
    WHERE n_segments < 10 AND next_seg BETWEEN 0 AND 99
)
SELECT * EXCLUDE (next_seg) FROM drives WHERE n_segments = 10 OR next_seg NOT BETWEEN 0 AND 99
"""

SPEED_PERCENTILES_SQL = with_reports_cte("""
SELECT xway, dir, seg, len(speeds) AS n_reports, speeds[(50 * n_reports + 99) // 100] AS p50_spd,
    speeds[(85 * n_reports + 99) // 100] AS p85_spd, speeds[(95 * n_reports + 99) // 100] AS p95_spd
FROM (
    SELECT xway, dir, seg, list_sort(list(spd)) AS speeds FROM reports
    WHERE lane BETWEEN 1 AND 3 AND spd BETWEEN 1 AND 100 GROUP BY ALL)
""")
