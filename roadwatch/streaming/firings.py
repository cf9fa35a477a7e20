"""An append-only log of average-speed fines across every version of a corridor session.

A session *fires* when the feed clock is one session gap past its last report. If an accepted late
report then updates it, it fires again, so one crossing can be logged several times. The log
depends on arrival order but not on micro-batch boundaries.

Only a late report can update a closed session. The versions are therefore the sessions that had
closed just before a late report arrived, and those that are closed now. Both come from ordinary
sessionization of the reports received up to that point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    SESSION_SCHEMA,
    compute_session_fines,
    session_aggregates,
    with_entry_and_exit,
)
from roadwatch.functions.numbers import wide
from roadwatch.functions.road import in_corridor
from roadwatch.operators.clock import is_too_late
from roadwatch.operators.joins import range_join
from roadwatch.operators.multisets import union_by_name
from roadwatch.operators.sessions import BLOCK_S, merge_spans, partial_sessions
from roadwatch.rules import Corridor
from roadwatch.schema import AVG_SPEED_FINE_SCHEMA, BOOLEAN, INT, LONG, build_schema
from roadwatch.sources.scratch import checkpoint
from roadwatch.sources.versioned import VersionedTable
from roadwatch.streaming.job import LiveJob
from roadwatch.streaming.lateness import foreach_batch_with_clock

# A row is either a firing record or, if `open`, session state to carry into the next batch.
# `clock_s` is the clock at the session's last update; `fired_s` is null until that version fires.
TRACKED_SESSION_SCHEMA = build_schema(
    SESSION_SCHEMA, clock_s=INT, firing_no=INT, fired_s=LONG, open=BOOLEAN
)
FIRING_SCHEMA = build_schema(AVG_SPEED_FINE_SCHEMA, firing_no=INT, fired_s=LONG)

# A session version is identified by its time bounds and its latest arrival in this batch.
VERSION_KEYS = (*JOURNEY_KEY, "first_s", "last_s", "received_s")
PRE_BATCH_SENTINEL_S = -(2**32)


def start_firing_log(
    job: LiveJob, reports: DataFrame, corridor: Corridor = Corridor()
) -> VersionedTable:
    """Append each firing that incurs a fine to the `firing_log` table, and return the table.

    `firing_no` counts all firings, fined or not, of the session and any sessions merged into it.
    `fired_s` is the feed clock at the time of the firing.
    """
    log_table = VersionedTable(job.spark, job.path("firing_log"), FIRING_SCHEMA)
    state_table = VersionedTable(
        job.spark, job.path("state", "firing_log"), TRACKED_SESSION_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int, clock_s: int | None) -> None:
        open_sessions = state_table.read(batch_id - 1).filter("open")
        state_table.commit(
            batch_id, track_sessions(open_sessions, batch_df, clock_s, corridor)
        )
        firings = state_table.read(batch_id).filter("NOT open")
        log_table.commit(
            batch_id, compute_session_fines(firings, corridor, ["firing_no", "fired_s"])
        )
        state_table.discard_before(batch_id - 1)

    foreach_batch_with_clock(job, "firing_log", reports, corridor, process_batch)
    return log_table


def track_sessions(
    open_sessions: DataFrame,
    reports_with_clock: DataFrame,
    clock_s: int | None,
    corridor: Corridor,
) -> DataFrame:
    """Return the firings up to `clock_s` and the sessions still open at that time."""
    prev_state = open_sessions.drop("open").withColumn(
        "received_s", F.lit(PRE_BATCH_SENTINEL_S)
    )
    partials = checkpoint(
        union_by_name(prev_state, _build_partial_sessions(reports_with_clock, corridor))
    )
    versions = checkpoint(_stays(partials, corridor).withColumn("current", F.lit(True)))
    if not (
        late_arrivals := checkpoint(_find_late_arrivals(partials, corridor))
    ).isEmpty():
        superseded = _closed_sessions_at(
            late_arrivals, partials, versions, corridor
        ).join(versions, [*VERSION_KEYS], "left_anti")
        versions = checkpoint(union_by_name(versions, superseded))

    due_s = wide("last_s") + corridor.gap_s
    now_s = wide(F.lit(clock_s))
    versions = versions.withColumn("fires", F.isnull("fired_s") & (due_s <= now_s))
    fired_s = F.when(F.col("fires"), F.greatest(due_s, "clock_s")).otherwise(
        F.col("fired_s")
    )
    keep_in_state = F.col("current") & (now_s < due_s + corridor.lateness_s)
    open_flags = F.array_compact(
        F.array(F.when(F.col("fires"), False), F.when(keep_in_state, True))
    )
    return (
        versions.join(_count_firings(versions), [*VERSION_KEYS], "left")
        .withColumn(
            "firing_no", (F.col("firing_no") + F.zeroifnull("count")).cast("int")
        )
        .withColumns({"fired_s": fired_s, "open": F.explode(open_flags)})
        .select(*TRACKED_SESSION_SCHEMA.names)
    )


def _build_partial_sessions(
    reports_with_clock: DataFrame, corridor: Corridor
) -> DataFrame:
    """Pre-aggregate accepted reports into partial sessions where arrival order cannot matter.

    A report ahead of the clock arrives before its session is due to fire, so consecutive on-time
    reports form one partial session. Late reports are grouped by arrival second. Even a shared
    vehicle ID produces only a few partial sessions per second.
    """
    accepted = reports_with_clock.filter(in_corridor(corridor) & ~is_too_late(corridor))
    late_at = F.when(F.col("time_s") <= F.col("clock_s"), F.col("received_s"))
    return partial_sessions(
        with_entry_and_exit(accepted).withColumn("late_at", late_at),
        [*JOURNEY_KEY, "late_at"],
        corridor.gap_s,
        F.min("received_s").alias("received_s"),
        F.min("clock_s").alias("clock_s"),
        *session_aggregates(corridor.seg_lo, corridor.seg_hi),
    )


def _stays(partials: DataFrame, corridor: Corridor, *extra_keys: str) -> DataFrame:
    """Merge partial sessions into full sessions. One with no new reports keeps its `fired_s`."""
    is_unchanged = F.max("received_s") == PRE_BATCH_SENTINEL_S
    return merge_spans(
        partials,
        [*JOURNEY_KEY, *extra_keys],
        corridor.gap_s,
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("segments")))).alias(
            "segments"
        ),
        F.min("entry").alias("entry"),
        *(F.max(name).alias(name) for name in ("exit", "received_s", "clock_s")),
        F.zeroifnull(F.sum("firing_no")).alias("firing_no"),
        F.when(is_unchanged, F.max("fired_s")).alias("fired_s"),
    )


def _find_late_arrivals(partials: DataFrame, corridor: Corridor) -> DataFrame:
    """Pair each late report's `arrival_s` with the `end_s` of closed sessions still retained."""
    retention_s = corridor.gap_s + corridor.lateness_s
    arrivals = partials.filter("late_at IS NOT NULL").selectExpr(
        *JOURNEY_KEY, "late_at AS arrival_s", "clock_s AS now_s"
    )
    spans = partials.select(*VERSION_KEYS)
    bounds = ("first_s", wide("last_s") + retention_s)
    candidates = range_join(
        arrivals.distinct(), spans, JOURNEY_KEY, "now_s", bounds, retention_s
    )
    return (
        merge_spans(
            candidates.filter(_received_before_arrival()),
            [*JOURNEY_KEY, "arrival_s", "now_s"],
            corridor.gap_s,
        )
        .filter(wide("last_s") + corridor.gap_s <= F.col("now_s"))
        .selectExpr(*JOURNEY_KEY, "arrival_s", "last_s AS end_s")
    )


def _closed_sessions_at(
    late_arrivals: DataFrame,
    partials: DataFrame,
    current_sessions: DataFrame,
    corridor: Corridor,
) -> DataFrame:
    """Rebuild the sessions closed as of each late arrival. Each lies within a current session."""
    spans = current_sessions.select(*JOURNEY_KEY, "first_s", "last_s")
    matched = range_join(
        late_arrivals, spans, JOURNEY_KEY, "end_s", ("first_s", "last_s"), BLOCK_S
    )
    intervals = matched.selectExpr(*late_arrivals.columns, "first_s AS since_s")
    candidates = range_join(
        partials, intervals, JOURNEY_KEY, "last_s", ("since_s", "end_s"), BLOCK_S
    )
    sessions = _stays(
        candidates.filter(_received_before_arrival()), corridor, "arrival_s", "end_s"
    )
    return sessions.filter("last_s = end_s").drop("arrival_s", "end_s").distinct()


def _count_firings(versions: DataFrame) -> DataFrame:
    """Count this batch's firings per session version, including earlier versions merged into it."""
    firings = versions.filter("fires").selectExpr(
        *JOURNEY_KEY, "last_s AS end_s", "received_s AS as_of"
    )
    spans = versions.select(*VERSION_KEYS)
    return (
        range_join(firings, spans, JOURNEY_KEY, "end_s", ("first_s", "last_s"), BLOCK_S)
        .filter("as_of <= received_s")
        .groupBy(*VERSION_KEYS)
        .count()
    )


def _received_before_arrival() -> Column:
    return F.col("received_s") < F.col("arrival_s")
