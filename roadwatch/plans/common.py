"""Helpers and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.detection.stops import (
    build_accident_episodes,
    accidents,
    filter_accident_candidates,
)
from roadwatch.sources import files
from roadwatch.sources.scratch import checkpoint, make_scratch_dir
from roadwatch.sources.tables import read_reports

COMPLETE_REPORTS_SQL = """
SELECT COLUMNS(*)::BIGINT FROM position_reports WHERE COLUMNS(*) IS NOT NULL
"""

DEDUPLICATE_REPORTS_SQL = f"""
SELECT * FROM ({COMPLETE_REPORTS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY vid, time_s ORDER BY received_s, spd, xway, lane, dir, seg, pos) = 1
"""

STEPS_SQL = f"""
SELECT *, lead(time_s) OVER onward - time_s AS step_s,
    lead(xway) OVER onward = xway AND lead(dir) OVER onward = dir AS same_way,
    lead(pos) OVER onward AS next_pos, lead(spd) OVER onward AS next_spd
FROM ({DEDUPLICATE_REPORTS_SQL})
WINDOW onward AS (PARTITION BY vid ORDER BY time_s) QUALIFY step_s IS NOT NULL
"""

CLOCKED_REPORTS_SQL = f"""
SELECT *, max(time_s) OVER (
    ORDER BY received_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_s
FROM ({COMPLETE_REPORTS_SQL})
"""

ACCEPTED_REPORTS_SQL = f"""
SELECT * FROM ({CLOCKED_REPORTS_SQL}) WHERE clock_s IS NULL OR clock_s - time_s < 60
"""


def with_reports_cte(sql: str, reports_sql: str = COMPLETE_REPORTS_SQL) -> str:
    """Wrap a SQL query with a `reports` CTE defined by `reports_sql`."""
    return f"WITH reports AS ({reports_sql}) SELECT * FROM ({sql})"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an output path in a new scratch directory."""
    return files.join_path(make_scratch_dir(spark), name)


def materialize_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Build and checkpoint accident episodes to avoid recomputing them on each read."""
    alerts_df = accidents(filter_accident_candidates(read_reports(spark, tables)))
    return checkpoint(build_accident_episodes(alerts_df))
