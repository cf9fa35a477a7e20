"""Queries for feed validation, ingestion and storage."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.analytics import quality
from roadwatch.detection.results import union_results
from roadwatch.jobs.archive import ReportArchive
from roadwatch.jobs.incremental import IncrementalResults
from roadwatch.jobs.ingest import LineLoader, load_valid_files
from roadwatch.jobs.retention import RETENTION_CUTOFF_S, RetainedReports
from roadwatch.jobs.three_reports import run_three_reports
from roadwatch.plans.common import (
    COMPLETE_REPORTS_SQL,
    DEDUPLICATE_REPORTS_SQL,
    with_reports_cte,
    scratch_path,
)
from roadwatch.plans.detection import THREE_RULES_SQL
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.csv_files import read_csv, read_results, write_csv
from roadwatch.sources.scratch import make_scratch_dir
from roadwatch.sources.tables import read_reports, read_table, write_table
from roadwatch.sources.text_feed import escape_raw_line, validate_lines


def three_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export the stored feed lines as text files and run the end-to-end batch job on them."""
    feed_path = scratch_path(spark, "feed")
    output_dir = make_scratch_dir(spark)
    read_table(spark, tables, "report_lines").select(escape_raw_line()).write.text(
        feed_path
    )
    run_three_reports(spark, feed_path, output_dir)
    return union_results(read_results(spark, output_dir))


def ingest_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status and error message for each line of the text feed."""
    validated_df = validate_lines(read_table(spark, tables, "report_lines"))
    return validated_df.select("line_id", "verdict", "error")


def strict_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each input file, rejecting the whole file if any line is invalid."""
    return load_valid_files(
        read_table(spark, tables, "report_lines"), make_scratch_dir(spark)
    )


def validated_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the text feed into a typed table and quarantine invalid lines."""
    loader = LineLoader(spark, make_scratch_dir(spark))
    loader.load(read_table(spark, tables, "report_lines"))
    return loader.reports()


def report_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the reports in the feed's CSV format and read them back."""
    path = scratch_path(spark, "reports.csv")
    write_csv(read_reports(spark, tables).select(*REPORT_SCHEMA.names), path)
    return read_csv(spark, path, REPORT_SCHEMA)


def deduped_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate reports by vehicle and event time, and write the result to a table."""
    deduped_df = quality.deduped_reports(read_reports(spark, tables))
    return write_table(deduped_df, scratch_path(spark, "deduped_reports"))


def archive_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the text feed into the report archive and return the merged reports."""
    archive = ReportArchive(spark, make_scratch_dir(spark))
    archive.create(read_reports(spark, tables))
    archive.merge(read_table(spark, tables, "report_lines"))
    return archive.reports()


def incremental_three_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run hourly incremental loads and return the change log for the three result tables."""
    results = IncrementalResults(spark, make_scratch_dir(spark))
    results.catch_up(read_reports(spark, tables), complete=True)
    return results.change_log()


def evidence_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Purge non-evidence reports from the first four hours and return the retained reports."""
    report_store = RetainedReports(spark, make_scratch_dir(spark))
    report_store.create(read_reports(spark, tables))
    report_store.purge(RETENTION_CUTOFF_S)
    return report_store.reports()


VALIDATED_LINES_SQL = """
SELECT *, coalesce(raw_line, '') AS line, string_split(rtrim(line, ','), ',') AS pieces,
    CASE WHEN len(pieces) != 8 THEN 'arity'
         WHEN list_bool_and([regexp_full_match(piece, '[+-]?[0-9]+')
              AND try_cast(piece AS INTEGER) IS NOT NULL FOR piece IN pieces]) THEN 'ok'
         ELSE 'field' END AS verdict,
    CASE verdict WHEN 'arity' THEN 'Invalid record ' || line
                 WHEN 'field' THEN 'Invalid field: ' || line END AS error
FROM report_lines
"""

PARSED_LINES_SQL = f"""
SELECT line_id, n[1] AS time_s, n[2] AS vid, n[3] AS spd, n[4] AS xway, n[5] AS lane,
    n[6] AS dir, n[7] AS seg, n[8] AS pos, received_s
FROM (SELECT *, try_cast(pieces AS BIGINT[]) AS n FROM ({VALIDATED_LINES_SQL}) WHERE verdict = 'ok')
"""

THREE_REPORT_JOB_SQL = with_reports_cte(THREE_RULES_SQL, PARSED_LINES_SQL)

INGEST_VERDICTS_SQL = f"SELECT line_id, verdict, error FROM ({VALIDATED_LINES_SQL})"

STRICT_FILE_CHECK_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'arity') AS n_arity, count(*) FILTER (verdict = 'field') AS n_field,
    n_arity + n_field = 0 AS accepted, min(line_id) FILTER (verdict != 'ok') AS first_bad_line_id,
    arg_min(error, line_id) FILTER (verdict != 'ok') AS error
FROM ({VALIDATED_LINES_SQL}) GROUP BY file_name
"""

VALIDATED_INGEST_SQL = f"""
SELECT *, make_timestamp(time_s * 1000000) AS event_ts, floor(time_s / 3600)::INTEGER AS hour_no
FROM ({PARSED_LINES_SQL})
"""

REPORT_CSV_ROUND_TRIP_SQL = with_reports_cte(
    "SELECT * EXCLUDE (received_s) FROM reports"
)

DEDUPED_REPORTS_SQL = with_reports_cte(f"""
SELECT * FROM ({DEDUPLICATE_REPORTS_SQL}) JOIN (
    SELECT vid, time_s, count(*) AS n_copies,
        count(DISTINCT [spd, xway, lane, dir, seg, pos]) AS n_versions
    FROM reports GROUP BY ALL
) USING (vid, time_s)
""")

ARCHIVE_MERGE_SQL = f"""
WITH stored AS ({DEDUPLICATE_REPORTS_SQL}),
changes AS (
    SELECT * EXCLUDE (line_id) FROM ({PARSED_LINES_SQL})
    QUALIFY row_number() OVER (PARTITION BY vid, time_s ORDER BY received_s DESC, line_id DESC) = 1
), applied AS (
    SELECT c.*, if(s.vid IS NULL, 'inserted', 'updated') AS action
    FROM changes c LEFT JOIN stored s ON s.vid = c.vid AND s.time_s = c.time_s
    WHERE s.vid IS NULL OR c.received_s > s.received_s
        AND [c.spd, c.xway, c.lane, c.dir, c.seg, c.pos]
            != [s.spd, s.xway, s.lane, s.dir, s.seg, s.pos]
)
SELECT * FROM applied
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN applied USING (vid, time_s)
"""

# Key vehicles by (run_no, vid) so a single pass of the rules computes the results for every run.
LOADED_BY_RUN_SQL = f"""
SELECT r.* REPLACE ([run_no, vid] AS vid)
FROM ({COMPLETE_REPORTS_SQL}) r JOIN runs ON floor(received_s / 3600) <= run_no
"""

INCREMENTAL_THREE_REPORTS_SQL = f"""
WITH runs AS (
    SELECT run_no, lead(run_no) OVER (ORDER BY run_no) AS next_run
    FROM (SELECT DISTINCT floor(received_s / 3600)::BIGINT AS run_no FROM ({COMPLETE_REPORTS_SQL}))
), results AS (
    SELECT vid[1] AS run_no, * REPLACE (vid[2] AS vid)
    FROM ({with_reports_cte(THREE_RULES_SQL, LOADED_BY_RUN_SQL)})
), signed AS (
    SELECT *, 1 AS copies FROM results
    UNION ALL
    SELECT results.* REPLACE (next_run AS run_no), -1 FROM results JOIN runs USING (run_no)
    WHERE next_run IS NOT NULL
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS delta FROM signed GROUP BY ALL HAVING delta != 0
"""
