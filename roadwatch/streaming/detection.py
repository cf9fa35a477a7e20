"""Streaming versions of the three detection rules, sharing expressions with the batch rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    compute_session_fines,
    session_aggregates,
    with_entry_and_exit,
)
from roadwatch.detection.speeding import speed_fines
from roadwatch.detection.stops import detect_window_alerts
from roadwatch.functions.road import in_corridor
from roadwatch.rules import SPEED_LIMIT_MPH, Corridor, Rules, StopRule
from roadwatch.schema import ACCIDENT_SCHEMA, REPORT_SCHEMA, TEXT, build_schema
from roadwatch.sources.text_feed import (
    as_lines,
    is_valid,
    validate_lines,
    require_valid,
    read_text_stream,
    clear_valid_raw_lines,
)
from roadwatch.sources.versioned import VersionedTable
from roadwatch.streaming.event_time import STREAM_TS, to_feed_seconds, stream_window
from roadwatch.streaming.job import LiveJob

VALIDATED_LINE_SCHEMA = build_schema(
    build_schema(file_name=TEXT, raw_line=TEXT, verdict=TEXT, error=TEXT), REPORT_SCHEMA
)

# To allow chained stateful operators, Spark filters late rows by the previous batch's watermark.
# Under steady load a window would then accept reports for one batch after the clock passed its end.
SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def start_three_reports(
    job: LiveJob,
    input_dir: str,
    rules: Rules = Rules(),
    strict: bool = False,
    max_files: int | None = None,
) -> None:
    """Stream text files from `input_dir` and append to the three CSV results.

    Lines are parsed once into the `lines` table, which the rules read as a stream. Invalid lines go
    to the `quarantine` table; with `strict` they fail the job before their batch reaches any rule.
    """
    table = VersionedTable(job.spark, job.path("lines"), VALIDATED_LINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_lines(as_lines(batch_df))
        table.commit(
            batch_id,
            clear_valid_raw_lines(require_valid(validated) if strict else validated),
        )

    job.each_batch(
        "lines", read_text_stream(job.spark, input_dir, max_files), process_batch
    )
    lines = table.follow()
    job.append_table("quarantine", lines.filter(~is_valid()).drop(*REPORT_SCHEMA.names))
    reports = lines.filter(is_valid()).select(*REPORT_SCHEMA.names)
    events = job.timed(reports)
    start_speed_fines(job, reports, rules.limit_mph)
    job.append_csv(
        "accidents",
        _detect_accidents(events, rules.stop),
        SINGLE_STATEFUL_OPERATOR_CONF,
    )
    job.append_csv("avgspeedfines", _detect_avg_speed_fines(events, rules.corridor))


def start_speed_fines(
    job: LiveJob, reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH
) -> None:
    """Append each fine to `speedfines.csv` as its report arrives, regardless of lateness."""
    job.append_csv("speedfines", speed_fines(reports, limit_mph))


def start_accidents(
    job: LiveJob, reports: DataFrame, rule: StopRule = StopRule()
) -> None:
    """Append each alert to `accidents.csv` as its window closes."""
    job.append_csv(
        "accidents",
        _detect_accidents(job.timed(reports), rule),
        SINGLE_STATEFUL_OPERATOR_CONF,
    )


def start_avg_speed_fines(
    job: LiveJob, reports: DataFrame, corridor: Corridor = Corridor()
) -> None:
    """Append each fine to `avgspeedfines.csv` once the watermark finalizes its session."""
    job.append_csv(
        "avgspeedfines", _detect_avg_speed_fines(job.timed(reports), corridor)
    )


def assign_stream_windows(events: DataFrame, rule: StopRule) -> DataFrame:
    """Expand each report to one row per accident `window`, with its `offset_s` in that window."""
    watermarked = events.withWatermark(STREAM_TS, f"{rule.lateness_s} seconds")
    windowed = watermarked.select("*", stream_window(rule.window_s, rule.slide_s))
    return windowed.withColumn(
        "offset_s", to_feed_seconds(STREAM_TS) - to_feed_seconds("window.start")
    )


def _detect_accidents(events: DataFrame, rule: StopRule) -> DataFrame:
    return detect_window_alerts(
        assign_stream_windows(events, rule), rule, "window"
    ).select(*ACCIDENT_SCHEMA.names)


def _detect_avg_speed_fines(events: DataFrame, corridor: Corridor) -> DataFrame:
    # Spark would push a plain corridor filter below the watermark, so an idle corridor would
    # stall it and delay the last fines. Rows with a gap of 0 are dropped after the watermark.
    gap = F.when(in_corridor(corridor), f"{corridor.gap_s} seconds").otherwise(
        "0 seconds"
    )
    sessions = (
        with_entry_and_exit(
            events.withWatermark(STREAM_TS, f"{corridor.lateness_s} seconds")
        )
        .groupBy(*JOURNEY_KEY, F.session_window(STREAM_TS, gap))
        .agg(*session_aggregates(corridor.seg_lo, corridor.seg_hi))
    )
    return compute_session_fines(sessions, corridor)
