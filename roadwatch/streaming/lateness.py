"""Streaming jobs that evaluate lateness per report.

Spark's watermark advances only between micro-batches, so which rows it drops depends on batch
boundaries. These jobs use the exact arrival clock from `operators.clock` instead, and persist the
clock and open sessions across batches in small state tables. Reports must arrive in `received_s`
order, and reports with the same `received_s` must arrive together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.analytics.lateness import late_reports
from roadwatch.detection.corridor import (
    SESSION_SCHEMA,
    update_sessions,
    compute_session_fines,
)
from roadwatch.functions.timeline import elapsed_seconds
from roadwatch.jobs.ledger import Ledger
from roadwatch.operators.clock import is_too_late, with_clock
from roadwatch.operators.multisets import multiset_diff, union_by_name
from roadwatch.rules import Corridor, Rules
from roadwatch.schema import AVG_SPEED_FINE_SCHEMA, BOOLEAN, INT, LONG, build_schema
from roadwatch.sources.versioned import VersionedTable
from roadwatch.streaming.event_time import STREAM_TS, to_feed_seconds, is_end_marker
from roadwatch.streaming.job import LiveJob

PROGRESS_SCHEMA = build_schema(
    clock_s=LONG, n_reports=LONG, n_dropped=LONG, total_reports=LONG, total_dropped=LONG
)
LATE_REPORT_SCHEMA = build_schema(
    time_s=INT,
    vid=LONG,
    xway=INT,
    seg=INT,
    received_s=INT,
    clock_s=INT,
    behind_s=LONG,
    windows_missed=INT,
    corridor_dropped=BOOLEAN,
)


def start_late_reports(
    job: LiveJob, reports: DataFrame, rules: Rules = Rules()
) -> VersionedTable:
    """Start a query that appends out-of-order reports to `late_reports`, and return that table."""
    table = VersionedTable(job.spark, job.path("late_reports"), LATE_REPORT_SCHEMA)

    def write_late_reports(batch_df: DataFrame, batch_id: int, _: int | None) -> None:
        table.commit(batch_id, late_reports(batch_df, rules))

    foreach_batch_with_clock(
        job, "late_reports", reports, rules.corridor, write_late_reports
    )
    return table


def start_avg_speed_revisions(
    job: LiveJob, reports: DataFrame, corridor: Corridor = Corridor()
) -> Ledger:
    """Maintain the fines for all ended sessions in the `revised_fines` ledger, and return it.

    A fine is written as soon as the clock is one session gap past the session's last report. A late
    report within the allowed lateness can then update or retract it.
    """
    ledger = Ledger(job.spark, job.path("revised_fines"), AVG_SPEED_FINE_SCHEMA)
    sessions = VersionedTable(
        job.spark,
        job.path("state", "revised_fines"),
        build_schema(SESSION_SCHEMA, silent_s=LONG),
    )
    has_ended = F.col("silent_s") >= corridor.gap_s
    is_finalized = F.col("silent_s") >= corridor.gap_s + corridor.lateness_s

    def revise_fines(batch_df: DataFrame, batch_id: int, clock_s: int | None) -> None:
        previous_df = sessions.read(batch_id - 1).filter(~is_finalized)
        updated_df = update_sessions(
            previous_df, batch_df.filter(~is_too_late(corridor)), corridor
        )
        sessions.commit(
            batch_id,
            updated_df.withColumn(
                "silent_s", elapsed_seconds("last_s", F.lit(clock_s))
            ),
        )
        previous_fines = compute_session_fines(previous_df.filter(has_ended), corridor)
        current_fines = compute_session_fines(
            sessions.read(batch_id).filter(has_ended), corridor
        )
        ledger.log(batch_id, multiset_diff(previous_fines, current_fines))
        ledger.apply(batch_id)
        sessions.discard_before(batch_id - 1)

    foreach_batch_with_clock(job, "revised_fines", reports, corridor, revise_fines)
    return ledger


def get_progress_table(job: LiveJob, name: str) -> VersionedTable:
    """Return the per-batch progress of query `name`: end clock, report count and dropped count.

    Both counts also have running totals since the first start, so only two batches are retained.
    """
    return VersionedTable(job.spark, job.path("progress", name), PROGRESS_SCHEMA)


def foreach_batch_with_clock(
    job: LiveJob,
    name: str,
    reports: DataFrame,
    corridor: Corridor,
    process_batch: Callable[[DataFrame, int, int | None], None],
) -> None:
    """Call `process_batch` with each batch's reports (plus `clock_s`), its ID and its end clock."""
    progress = get_progress_table(job, name)

    def read_progress(batch_id: int) -> tuple[int | None, int, int]:
        totals_df = progress.read(batch_id).select(
            "clock_s", "total_reports", "total_dropped"
        )
        return totals_df.first() or (None, 0, 0)

    def process_with_clock(batch_df: DataFrame, batch_id: int) -> None:
        start_s, total_reports, total_dropped = read_progress(batch_id - 1)
        reports_with_clock = with_clock(batch_df.filter(~is_end_marker()), start_s)
        n_reports = F.count_if(~is_end_marker())
        n_dropped = F.count_if(is_too_late(corridor))
        totals_df = union_by_name(
            reports_with_clock, batch_df.filter(is_end_marker())
        ).agg(
            F.greatest(F.max(to_feed_seconds(STREAM_TS)), F.lit(start_s)).alias(
                "clock_s"
            ),
            n_reports.alias("n_reports"),
            n_dropped.alias("n_dropped"),
            (n_reports + total_reports).alias("total_reports"),
            (n_dropped + total_dropped).alias("total_dropped"),
        )
        progress.commit(batch_id, totals_df)
        process_batch(reports_with_clock, batch_id, read_progress(batch_id)[0])
        progress.discard_before(batch_id - 1)

    job.each_batch(name, job.timed(reports), process_with_clock)
