"""Average-speed analytics: multi-zone enforcement, site evaluation, missed fines and U-turns."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    sessions_to_visits,
    average_speed,
    sessionize_visits,
    build_corridor_visits,
    covers_all_segments,
    sessions_to_crossings,
    build_segment_visits,
    session_aggregates,
)
from roadwatch.functions.numbers import wide
from roadwatch.functions.road import (
    is_eastbound,
    exact_mph,
    is_valid_segment,
    segment_offset,
    distance_travelled,
)
from roadwatch.functions.timeline import elapsed_seconds
from roadwatch.operators.joins import range_join
from roadwatch.operators.sessions import merge_spans
from roadwatch.rules import N_SEGMENTS, Corridor
from roadwatch.schema import AVG_SPEED_FINE_SCHEMA, CARRIAGEWAY_KEYS


def zone_avg_speed_fines(
    reports: DataFrame, zones: DataFrame, gap_s: int = Corridor.gap_s
) -> DataFrame:
    """Compute average-speed fines for every zone that has a limit.

    Overlapping zones issue fines independently.
    """
    zone_cols = ["zone_id", "seg_lo", "seg_hi", "limit_mph"]
    enforced_zones = zones.filter("limit_mph IS NOT NULL AND seg_lo <= seg_hi").select(
        *zone_cols
    )
    min_seg, max_seg, max_zone_length = enforced_zones.agg(
        F.min("seg_lo"), F.max("seg_hi"), F.zeroifnull(F.max(_segment_count()))
    ).first()
    visits = build_segment_visits(
        reports.filter(F.col("seg").between(min_seg, max_seg)), gap_s
    )
    # One bucket per segment, unless a zone is longer than any highway.
    bucket_size = 1 + max_zone_length // N_SEGMENTS
    zone_visits = range_join(
        visits, enforced_zones, [], "seg", ("seg_lo", "seg_hi"), bucket_size
    )
    return (
        _find_stretch_crossings(zone_visits, zone_cols, gap_s)
        .filter("avg_spd > limit_mph")
        .select("zone_id", *AVG_SPEED_FINE_SCHEMA.names, "limit_mph")
    )


def corridor_site_survey(
    reports: DataFrame, corridor: Corridor = Corridor()
) -> DataFrame:
    """Count crossings and fines at every possible site for a corridor of this length."""
    max_offset = corridor.n_segments - 1
    site_starts = F.sequence(F.col("seg") - max_offset, "seg")
    site_visits = (
        build_segment_visits(reports.filter(is_valid_segment()), corridor.gap_s)
        .withColumn("seg_lo", F.explode(site_starts))
        .withColumn("seg_hi", F.col("seg_lo") + max_offset)
        .filter((F.col("seg_lo") >= 0) & (F.col("seg_hi") < N_SEGMENTS))
    )
    return (
        _find_stretch_crossings(site_visits, ["seg_lo", "seg_hi"], corridor.gap_s)
        .groupBy(*CARRIAGEWAY_KEYS, "seg_lo")
        .agg(
            F.count("*").alias("n_crossings"),
            F.count_if(F.col("avg_spd") > corridor.limit_mph).alias("n_fines"),
            F.max("avg_spd").alias("max_avg_spd"),
        )
    )


def escaped_avg_speed_fines(
    reports: DataFrame, corridor: Corridor = Corridor(), lenient_gap_s: int = 90
) -> DataFrame:
    """Find crossings above the limit that were not fined due to truncation or missing reports.

    The rule's sessions are merged again with the wider gap. Each fined session carries its fine's
    start time, which avoids a join between the strict and lenient crossings.
    """
    is_fined = covers_all_segments(corridor.n_segments) & (
        average_speed() > corridor.limit_mph
    )
    sessions = sessionize_visits(build_corridor_visits(reports, corridor), corridor)
    lenient_sessions = sessionize_visits(
        sessions_to_visits(
            sessions.withColumn("fined_s", F.when(is_fined, F.col("entry.time_s")))
        ),
        replace(corridor, gap_s=lenient_gap_s),
        F.min("fined_s").alias("fined_s"),
    )
    cause = F.when(F.col("avg_spd") <= corridor.limit_mph, "truncation").otherwise(
        "gap"
    )
    return (
        sessions_to_crossings(lenient_sessions, corridor.n_segments)
        .filter("time2 > time1 AND (fined_s IS NULL OR fined_s > time2)")
        .withColumn(
            "exact_mph",
            exact_mph(
                distance_travelled("pos1", "pos2"), elapsed_seconds("time1", "time2")
            ),
        )
        .filter(F.col("exact_mph") > corridor.limit_mph)
        .select(*AVG_SPEED_FINE_SCHEMA.names, "exact_mph", cause.alias("cause"))
    )


def corridor_u_turns(reports: DataFrame, corridor: Corridor = Corridor()) -> DataFrame:
    """Find corridor sessions with reports in both directions.

    A `false_crossing` covers every stage only when both directions are combined. It would count as
    a crossing if sessions were not partitioned by direction.
    """
    stage = segment_offset(corridor.seg_lo, corridor.seg_hi)
    sessions = merge_spans(
        build_corridor_visits(reports, corridor),
        ["vid"],
        corridor.gap_s,
        F.sum(F.when(is_eastbound(), F.col("n_reports"))).alias("n_east"),
        F.sum(F.when(~is_eastbound(), F.col("n_reports"))).alias("n_west"),
        F.size(F.collect_set(F.when(is_eastbound(), stage))).alias("east_stages"),
        F.size(F.collect_set(F.when(~is_eastbound(), stage))).alias("west_stages"),
        F.size(F.collect_set(stage)).alias("all_stages"),
    )
    is_false_crossing = (F.col("all_stages") == corridor.n_segments) & (
        F.greatest("east_stages", "west_stages") < corridor.n_segments
    )
    return sessions.filter("n_east > 0 AND n_west > 0").select(
        "vid",
        "first_s",
        "last_s",
        "n_east",
        "n_west",
        is_false_crossing.alias("false_crossing"),
    )


def _find_stretch_crossings(
    visits: DataFrame, stretch_cols: list[str], gap_s: int
) -> DataFrame:
    """Find crossings per road stretch. `stretch_cols` must include `seg_lo` and `seg_hi`."""
    sessions = merge_spans(
        visits,
        [*stretch_cols, *JOURNEY_KEY],
        gap_s,
        *session_aggregates("seg_lo", "seg_hi")
    )
    return sessions_to_crossings(sessions, _segment_count())


def _segment_count() -> Column:
    return wide("seg_hi") - wide("seg_lo") + 1
