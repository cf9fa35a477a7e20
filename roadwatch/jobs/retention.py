"""Data retention: purge old position reports unless they are evidence for a fine or accident alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    sessionize_visits,
    build_corridor_visits,
    compute_session_fines,
)
from roadwatch.detection.stops import accidents, filter_accident_candidates
from roadwatch.functions.numbers import explode_buckets, floor_div
from roadwatch.functions.road import in_corridor, is_speeding
from roadwatch.functions.timeline import HOUR_S, hour_no
from roadwatch.operators.joins import broadcast_if_small, split_for_left_join
from roadwatch.operators.multisets import union_by_name
from roadwatch.operators.sessions import BLOCK_S, merge_spans
from roadwatch.rules import Rules
from roadwatch.schema import BOOLEAN, INT, RECEIVED_REPORT_SCHEMA, build_schema
from roadwatch.sources.scratch import checkpoint
from roadwatch.sources.versioned import VersionedTable

RETENTION_CUTOFF_S = 4 * HOUR_S

EVIDENCE_FLAGS = ("for_speed", "for_accident", "for_avg_speed")
FLAGGED_REPORT_SCHEMA = build_schema(
    RECEIVED_REPORT_SCHEMA, **dict.fromkeys(EVIDENCE_FLAGS, BOOLEAN)
)

# A task keeps writers open for up to this many hour partitions, then falls back to sorting the remaining rows.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 16


class RetainedReports:
    """A versioned report table in which each purge atomically commits a smaller version."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self._table = VersionedTable(
            spark, path, build_schema(FLAGGED_REPORT_SCHEMA, hour_no=INT)
        )
        self._rules = rules

    def create(self, reports: DataFrame) -> None:
        """Initialise the table with the reports and their evidence flags; no-op if it exists."""
        if not self._table.versions():
            flagged = flag_evidence(reports, self._rules)
            self._commit(0, flagged.withColumn("hour_no", hour_no()))

    def purge(self, cutoff_s: int) -> list[str]:
        """Delete reports older than `cutoff_s` that are not flagged as evidence. This is idempotent.

        The retained reports are committed first, so an interruption loses no data. Superseded
        versions written by this instance are then deleted. The library never deletes an earlier
        run's output: those directories are returned, and their owner must delete them to finish the purge.
        """
        should_retain = (F.col("time_s") >= cutoff_s) | F.greatest(*EVIDENCE_FLAGS)
        if not self._current().filter(~should_retain).isEmpty():
            self._commit(
                self._table.next_version(), self._current().filter(should_retain)
            )
        return self._table.discard_before(self._table.next_version() - 1)

    def reports(self) -> DataFrame:
        return self._current().drop("hour_no")

    def _current(self) -> DataFrame:
        return self._table.read(self._table.next_version() - 1)

    def _commit(self, version: int, df: DataFrame) -> None:
        """Commit using concurrent file writers, which avoids Spark's default sort of each task's rows."""
        conf = self._table.spark.conf
        original_max_writers = conf.get(MAX_FILE_WRITERS_CONF)
        conf.set(MAX_FILE_WRITERS_CONF, int(original_max_writers) or MAX_FILE_WRITERS)
        try:
            self._table.commit(version, df)
        finally:
            conf.set(MAX_FILE_WRITERS_CONF, original_max_writers)


def flag_evidence(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the evidence flags `for_speed`, `for_accident` and `for_avg_speed` to each report.

    An alert requires all reports in its window, and an average-speed fine all reports in its session.
    """
    alerts = accidents(filter_accident_candidates(reports, rules.stop), rules.stop)
    alert_spans = alerts.selectExpr("vid", "time1 AS first_s", "time2 AS last_s")
    sessions = sessionize_visits(
        build_corridor_visits(reports, rules.corridor), rules.corridor
    )
    fined_sessions = compute_session_fines(
        sessions, rules.corridor, ["first_s", "last_s"]
    )
    flagged = reports.withColumn("for_speed", is_speeding(rules.limit_mph))
    flagged = _flag_reports_in_spans(
        flagged, merge_spans(alert_spans, ["vid"], 0), ["vid"], "for_accident"
    )
    flagged = _flag_reports_in_spans(
        flagged, fined_sessions, JOURNEY_KEY, "for_avg_speed"
    )
    return flagged.withColumn(
        "for_avg_speed", F.col("for_avg_speed") & in_corridor(rules.corridor)
    )


def _flag_reports_in_spans(
    reports: DataFrame, spans: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag each report that falls within one of its key's spans. The spans must not overlap.

    Spans are collected per key and 15-minute block, so each report is checked against one short array.
    """
    spans_by_block = checkpoint(
        spans.withColumn("block", explode_buckets("first_s", "last_s", BLOCK_S))
        .groupBy(*keys, "block")
        .agg(F.collect_list(F.struct("first_s", "last_s")).alias("spans"))
    )
    in_span = F.exists(
        "spans", lambda span: F.col("time_s").between(span.first_s, span.last_s)
    )
    with_block = reports.withColumn("block", floor_div("time_s", BLOCK_S))
    candidates, unmatched = split_for_left_join(
        with_block, spans_by_block, [*keys, "block"]
    )
    joined = candidates.join(
        broadcast_if_small(spans_by_block), [*keys, "block"], "left"
    )
    return union_by_name(joined, unmatched).select(
        *reports.columns, in_span.eqNullSafe(True).alias(flag_col)
    )
