"""Traffic volume, speed, trip and congestion analytics.

A *cell* is one segment of a carriageway over a five-minute window.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadwatch.functions.numbers import floor_div
from roadwatch.functions.road import is_plausible_speed, is_speeding, distance_travelled
from roadwatch.functions.timeline import elapsed_seconds, slot_start
from roadwatch.operators.graphs import label_components, join_adjacent_cells
from roadwatch.operators.ranks import histogram, percentile
from roadwatch.operators.sessions import sessionize
from roadwatch.rules import ENTRY_LANE, EXIT_LANE, SPEED_LIMIT_MPH
from roadwatch.schema import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from roadwatch.sources.scratch import checkpoint

SLOT_S = 300
CELL_KEY = (*SEGMENT_KEYS, "slot_s")

CONGESTION_THRESHOLD_MPH = 40


def group_by_cell(reports: DataFrame) -> GroupedData:
    """Group reports by cell, excluding implausible speeds."""
    bucketed = reports.withColumn("slot_s", slot_start("time_s", SLOT_S))
    return bucketed.filter(is_plausible_speed()).groupBy(*CELL_KEY)


def aggregate_segment_traffic(
    reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Compute volume and speed statistics for every cell that has reports."""
    return group_by_cell(reports).agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.avg("spd").alias("mean_spd"),
        F.min("spd").alias("min_spd"),
        F.max("spd").alias("max_spd"),
        F.count_if(F.col("spd") == 0).alias("n_stopped"),
        F.count_if(is_speeding(limit_mph)).alias("n_speeding"),
    )


def trips(reports: DataFrame, gap_s: int = 120) -> DataFrame:
    """Sessionize reports by vehicle and carriageway, returning one row per trip."""
    waypoint = F.struct("time_s", "pos", "seg", "lane")
    sessions = sessionize(
        reports,
        ["vid", *CARRIAGEWAY_KEYS],
        gap_s,
        entry=(F.min, waypoint),
        exit=(F.max, waypoint),
        n_reports=(F.sum, F.lit(1)),
        max_spd=(F.max, "spd"),
    )
    ramp_to_ramp = (F.col("entry.lane") == ENTRY_LANE) & (
        F.col("exit.lane") == EXIT_LANE
    )
    return sessions.select(
        "vid",
        *CARRIAGEWAY_KEYS,
        F.col("first_s").alias("start_s"),
        F.col("last_s").alias("end_s"),
        F.col("entry.seg").alias("entry_seg"),
        F.col("exit.seg").alias("exit_seg"),
        distance_travelled("entry.pos", "exit.pos").alias("distance_m"),
        "n_reports",
        "max_spd",
        ramp_to_ramp.alias("ramp_to_ramp"),
    )


def origin_destination_flows(all_trips: DataFrame) -> DataFrame:
    """Aggregate counts and travel times of ramp-to-ramp trips by entry and exit segment."""
    travel_s = elapsed_seconds("start_s", "end_s")
    return (
        all_trips.filter("ramp_to_ramp")
        .groupBy(*CARRIAGEWAY_KEYS, "entry_seg", "exit_seg")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("vid").alias("n_vehicles"),
            F.avg(travel_s).alias("mean_travel_s"),
            F.min(travel_s).alias("min_travel_s"),
        )
    )


def corridor_travel_times(crossings: DataFrame, slot_s: int = 900) -> DataFrame:
    """Compute mean, median and 95th percentile travel time by carriageway and entry time slot."""
    keys = [*CARRIAGEWAY_KEYS, "slot_s"]
    bucketed = crossings.filter("time2 > time1").withColumn(
        "slot_s", slot_start("time1", slot_s)
    )
    return (
        histogram(bucketed, keys, elapsed_seconds("time1", "time2"))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_crossings"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_s"),
            percentile(50).alias("p50_s"),
            percentile(95).alias("p95_s"),
        )
    )


def congestion_clusters(
    reports: DataFrame, threshold_mph: int = CONGESTION_THRESHOLD_MPH
) -> DataFrame:
    """Find connected components of congested cells.

    A cell is congested if it has at least two vehicles and a mean speed below `threshold_mph`.
    """
    congested = checkpoint(
        group_by_cell(reports)
        .agg(
            F.avg("spd").alias("mean_spd"),
            (F.min("vid") < F.max("vid")).alias("shared"),
        )
        .filter(F.col("shared") & (F.col("mean_spd") < threshold_mph))
        .withColumns({"x": floor_div("slot_s", SLOT_S), "y": F.col("seg")})
    )
    edges = join_adjacent_cells(
        congested.select(*CARRIAGEWAY_KEYS, "x", "y"), CARRIAGEWAY_KEYS
    ).drop("other")
    return (
        label_components(congested, edges, CARRIAGEWAY_KEYS, tile=(288, 256))
        .groupBy(
            *CARRIAGEWAY_KEYS,
            (F.col("component.x") * SLOT_S).alias("start_s"),
            F.col("component.y").cast("int").alias("start_seg"),
        )
        .agg(
            (F.max("slot_s") + SLOT_S).alias("end_s"),
            F.min("seg").alias("seg_lo"),
            F.max("seg").alias("seg_hi"),
            F.count("*").alias("n_cells"),
            F.min("mean_spd").alias("worst_spd"),
        )
    )
