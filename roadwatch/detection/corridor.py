"""Average-speed enforcement.

Reports are aggregated in three steps, each producing its own table:

* a *visit* is a continuous period that a vehicle spends in one segment and direction;
* a *session* is a continuous period in a range of segments, built by merging visits;
* a *crossing* is a session that covers every segment in the range, with its average speed.

Only the first step scans the reports, regardless of how many segment ranges are enforced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadwatch.functions.numbers import Operand, wide
from roadwatch.functions.road import (
    enforced_mph,
    in_corridor,
    segment_offset,
    distance_travelled,
)
from roadwatch.functions.timeline import elapsed_seconds, event_ts
from roadwatch.operators.sessions import merge_spans, partial_sessions
from roadwatch.rules import Corridor
from roadwatch.schema import (
    AVG_SPEED_FINE_SCHEMA,
    INT,
    LONG,
    REPORT_SCHEMA,
    build_schema,
)

# The highway is excluded from the key because changing highway does not end a session.
JOURNEY_KEY = ("vid", "dir")

SESSION_SCHEMA = build_schema(
    vid=LONG,
    dir=INT,
    first_s=INT,
    last_s=INT,
    segments=ArrayType(INT),
    entry=build_schema(time_s=INT, pos=INT),
    exit=build_schema(time_s=INT, pos=INT, xway=INT),
)


def corridor_reports(reports: DataFrame, corridor: Corridor = Corridor()) -> DataFrame:
    """Filter reports to the corridor and add their segment offset (`stage`) and event time."""
    return reports.filter(in_corridor(corridor)).select(
        *REPORT_SCHEMA.names,
        segment_offset(corridor.seg_lo, corridor.seg_hi).cast("int").alias("stage"),
        event_ts().alias("event_ts"),
    )


def summarize_corridor_sessions(
    reports: DataFrame, corridor: Corridor = Corridor()
) -> DataFrame:
    """Count reports and segments per corridor session, flagging those that cover all segments."""
    sessions = merge_spans(
        build_corridor_visits(reports, corridor),
        JOURNEY_KEY,
        corridor.gap_s,
        F.sum("n_reports").alias("n_reports"),
        F.size(F.collect_set("seg")).alias("n_segments"),
    )
    return sessions.withColumn("complete", F.col("n_segments") == corridor.n_segments)


def find_corridor_crossings(
    reports: DataFrame, corridor: Corridor = Corridor()
) -> DataFrame:
    """Return the entry, exit and average speed of every corridor crossing, fined or not."""
    sessions = sessionize_visits(build_corridor_visits(reports, corridor), corridor)
    return sessions_to_crossings(sessions, corridor.n_segments).select(
        "time1", "time2", "vid", "xway", "dir", "pos1", "pos2", "avg_spd"
    )


def avg_speed_fines(reports: DataFrame, corridor: Corridor = Corridor()) -> DataFrame:
    """Return one fine per corridor crossing whose average speed exceeds the limit."""
    return compute_session_fines(
        sessionize_visits(build_corridor_visits(reports, corridor), corridor), corridor
    )


def with_entry_and_exit(reports: DataFrame) -> DataFrame:
    """Add `entry` and `exit` structs, whose field order breaks ties within the same second."""
    return reports.withColumns(
        {"entry": F.struct("time_s", "pos"), "exit": F.struct("time_s", "pos", "xway")}
    )


def build_segment_visits(
    reports: DataFrame, gap_s: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate reports into visits, with the first report as `entry` and the last as `exit`."""
    return partial_sessions(
        with_entry_and_exit(reports),
        [*JOURNEY_KEY, "seg", *extra_keys],
        gap_s,
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.count("*").alias("n_reports"),
    )


def build_corridor_visits(
    reports: DataFrame, corridor: Corridor, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build visits for the segments in the corridor."""
    return build_segment_visits(
        reports.filter(in_corridor(corridor)), corridor.gap_s, extra_keys
    )


def session_aggregates(seg_lo: Operand, seg_hi: Operand) -> list[Column]:
    """Return aggregate expressions for a session's visited segments, entry and exit."""
    stage = segment_offset(seg_lo, seg_hi)
    return [
        F.sort_array(F.collect_set("seg")).alias("segments"),
        F.min(F.when(stage == 0, F.col("entry"))).alias("entry"),
        F.max(F.when(stage == wide(seg_hi) - wide(seg_lo), F.col("exit"))).alias(
            "exit"
        ),
    ]


def sessionize_visits(
    visits: DataFrame, corridor: Corridor, *aggregates: Column
) -> DataFrame:
    """Merge corridor visits into sessions, applying any additional `aggregates` to the visits."""
    base_aggregates = session_aggregates(corridor.seg_lo, corridor.seg_hi)
    return merge_spans(
        visits, JOURNEY_KEY, corridor.gap_s, *base_aggregates, *aggregates
    )


def sessions_to_visits(sessions: DataFrame) -> DataFrame:
    """Explode sessions into one visit row per segment so that they can be merged again."""
    return sessions.withColumn("seg", F.explode("segments")).drop("segments")


def update_sessions(
    sessions: DataFrame, reports: DataFrame, corridor: Corridor
) -> DataFrame:
    """Merge new reports, including arbitrarily late ones, into existing sessions."""
    new_visits = build_corridor_visits(reports, corridor).drop("n_reports")
    return sessionize_visits(
        sessions_to_visits(sessions.select(*SESSION_SCHEMA.names)).unionByName(
            new_visits
        ),
        corridor,
    )


def covers_all_segments(n_segments: Column | int) -> Column:
    """Check whether a session covers all `n_segments` segments, in any order."""
    return F.size("segments") == n_segments


def average_speed() -> Column:
    """Compute a session's enforced speed from its entry and exit, ignoring reported speeds."""
    return enforced_mph(
        distance_travelled("entry.pos", "exit.pos"),
        elapsed_seconds("entry.time_s", "exit.time_s"),
    )


def sessions_to_crossings(sessions: DataFrame, n_segments: Column | int) -> DataFrame:
    """Keep the sessions that cover `n_segments` and add their times, positions and `avg_spd`."""
    return sessions.filter(covers_all_segments(n_segments)).withColumns(
        {
            "time1": F.col("entry.time_s"),
            "time2": F.col("exit.time_s"),
            "pos1": F.col("entry.pos"),
            "pos2": F.col("exit.pos"),
            "xway": F.col("exit.xway"),
            "avg_spd": average_speed(),
        }
    )


def compute_session_fines(
    sessions: DataFrame, corridor: Corridor, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute average-speed fines from corridor sessions, passing through `extra_cols`."""
    exceeds_limit = F.col("avg_spd") > corridor.limit_mph
    crossings = sessions_to_crossings(sessions, corridor.n_segments)
    return crossings.filter(exceeds_limit).select(
        *AVG_SPEED_FINE_SCHEMA.names, *extra_cols
    )
