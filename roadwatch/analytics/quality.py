"""Data quality checks for the feed: duplicates, ranges, cadence, coverage and faulty units."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.numbers import floor_div, wide
from roadwatch.functions.road import (
    exact_mph,
    is_valid_segment,
    is_plausible_speed,
    distance_travelled,
)
from roadwatch.functions.timeline import HOUR_S, elapsed_seconds
from roadwatch.operators.joins import broadcast_if_small, range_join
from roadwatch.operators.ranks import histogram, median
from roadwatch.operators.sequences import (
    READING_COLUMNS,
    carriageway_steps,
    with_next_row,
)
from roadwatch.rules import (
    REPORT_INTERVAL_S,
    ENTRY_LANE,
    EXIT_LANE,
    N_SEGMENTS,
    SEGMENT_M,
)
from roadwatch.schema import RECEIVED_REPORT_SCHEMA, SEGMENT_KEYS
from roadwatch.sources.scratch import checkpoint

# Longer gaps are treated as a pause or an outage rather than a lost report.
REPORT_GAP_S = 300

# The position error and maximum speed together bound the plausible distance between two reports.
POSITION_ERROR_M = 100
MAX_SPEED_M_PER_S = 60

# Jump detection runs in time blocks. An ID with over CROWDED_REPORTS in one block is a hot key.
JUMP_BLOCK_S = 600
CROWDED_REPORTS = 10 * JUMP_BLOCK_S

# Speed range for speedometer checks. Excludes very low speeds and readings at the display's cap.
CHECKABLE_SPEED_RANGE_MPH = (20, 99)


def deduped_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report received per vehicle and second, with copy and version counts."""
    return (
        reports.groupBy("vid", "time_s", *READING_COLUMNS)
        .agg(F.min("received_s").alias("received_s"), F.count("*").alias("n_copies"))
        .groupBy("vid", "time_s")
        .agg(
            F.min(F.struct("received_s", *READING_COLUMNS)).alias("report"),
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_versions"),
        )
        .select("*", "report.*")
        .select(*RECEIVED_REPORT_SCHEMA.names, "n_copies", "n_versions")
    )


def faulty_reports(raw_reports: DataFrame) -> DataFrame:
    """Return rows with null or out-of-range values, listing the failed checks in `faults`."""
    checks = {
        "null_field": F.greatest(*[F.isnull(name) for name in raw_reports.columns]),
        "time_s": F.col("time_s") < 0,
        "spd": ~is_plausible_speed(),
        "xway": F.col("xway") < 0,
        "lane": ~F.col("lane").between(ENTRY_LANE, EXIT_LANE),
        "dir": ~F.col("dir").isin(0, 1),
        "seg": ~is_valid_segment(),
        "pos": ~F.col("pos").between(0, N_SEGMENTS * SEGMENT_M - 1),
        "seg_pos": F.col("seg") != floor_div("pos", SEGMENT_M),
    }
    faults = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return raw_reports.filter(F.greatest(*checks.values())).withColumn("faults", faults)


def compute_fault_rates(raw_reports: DataFrame, faulty_rows: DataFrame) -> DataFrame:
    """Count faulty rows per highway and fault, along with their share of the highway's rows."""
    # Wrap the join key in a struct to make the join null-safe.
    highway_key = F.struct("xway").alias("highway")
    totals = raw_reports.groupBy("xway").count().select(highway_key, "count")
    return (
        faulty_rows.select("xway", F.explode("faults").alias("fault"))
        .groupBy("xway", "fault")
        .agg(F.count("*").alias("n_rows"))
        .select("*", highway_key)
        .join(totals, "highway")
        .select(
            "xway",
            "fault",
            "n_rows",
            (F.col("n_rows") / F.col("count")).alias("row_share"),
        )
    )


def unit_cadence(reports: DataFrame) -> DataFrame:
    """Count each vehicle's total, short and long reporting intervals, and find the most common."""
    report_times = reports.select("vid", "time_s").distinct()
    modal_interval = F.min(F.struct(-F.col("count"), "step_s"))["step_s"]

    def count_intervals(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        with_next_row(report_times, REPORT_GAP_S)
        .filter("step_s IS NOT NULL")
        .groupBy("vid", "step_s")
        .count()
        .groupBy("vid")
        .agg(
            F.sum("count").alias("n_intervals"),
            count_intervals(F.col("step_s") < REPORT_INTERVAL_S).alias("n_short"),
            count_intervals(F.col("step_s") > REPORT_INTERVAL_S).alias("n_long"),
            modal_interval.alias("usual_s"),
        )
    )


def coverage_gaps(reports: DataFrame) -> DataFrame:
    """Measure how often vehicles still on the road exceed the reporting interval, per segment."""
    is_gap = F.col("step_s") > REPORT_INTERVAL_S
    return (
        carriageway_steps(reports, REPORT_GAP_S, ["seg", "lane"])
        .filter(F.col("lane") != EXIT_LANE)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(is_gap).alias("n_gaps"),
            (F.count_if(is_gap) / F.count("*")).alias("gap_share"),
            F.max("step_s").alias("longest_s"),
        )
    )


def feed_outages(
    raw_reports: DataFrame, gap_threshold_s: int = REPORT_GAP_S
) -> DataFrame:
    """Silences of a whole highway, and how many reports sent during each arrived afterwards."""
    outage_keys = ["xway", "last_heard_s", "resumed_s"]
    # An outage is longer than a bucket, so each bucket's first and last arrival times are enough.
    bucket_window = Window.partitionBy("xway").orderBy("bucket")
    outages = checkpoint(
        raw_reports.filter("xway >= 0")
        .groupBy("xway", floor_div("received_s", gap_threshold_s).alias("bucket"))
        .agg(
            F.min("received_s").alias("first_heard_s"),
            F.max("received_s").alias("last_heard_s"),
        )
        .withColumn("resumed_s", F.lead("first_heard_s").over(bucket_window))
        .filter(elapsed_seconds("last_heard_s", "resumed_s") > gap_threshold_s)
        .select(*outage_keys)
    )
    delayed = raw_reports.filter("received_s > time_s")
    outage_range = (wide("last_heard_s") + 1, wide("resumed_s") - 1)
    recovered = (
        range_join(delayed, outages, ["xway"], "time_s", outage_range, HOUR_S)
        .filter("received_s >= resumed_s")
        .groupBy(*outage_keys)
        .agg(F.count("*").alias("n_recovered"))
    )
    return outages.join(recovered, outage_keys, "left").fillna({"n_recovered": 0})


def cloned_vehicle_ids(reports: DataFrame, min_jumps: int = 3) -> DataFrame:
    """Find vehicle IDs with repeated implausible position jumps. One outlier causes two jumps.

    Most IDs gain nothing from pre-aggregation, so their times and positions are shuffled once as
    is. Only hot keys go through an extra shuffle, which bounds how much a single task has to sort.
    """
    points = reports.select("vid", "time_s", "pos")
    hot_keys = broadcast_if_small(
        points.groupBy("vid", floor_div("time_s", JUMP_BLOCK_S))
        .count()
        .filter(F.col("count") > CROWDED_REPORTS)
        .select(F.col("vid").alias("crowded_vid"))
        .distinct()
    )
    same_id = F.col("vid").eqNullSafe(F.col("crowded_vid"))
    max_distance_m = POSITION_ERROR_M + MAX_SPEED_M_PER_S * F.col("step_s")
    jump_s = F.when(F.abs("moved_m") > max_distance_m, F.col("time_s"))
    return (
        _compute_moves_from_points(points.join(hot_keys, same_id, "left_anti"))
        .unionByName(
            _compute_moves_from_bitmasks(points.join(hot_keys, same_id, "left_semi"))
        )
        .groupBy("vid")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count(jump_s).alias("n_jumps"),
            F.min(jump_s).alias("first_jump_s"),
            F.max(jump_s).alias("last_jump_s"),
        )
        .filter(F.col("n_jumps") >= min_jumps)
    )


def speedometer_bias(
    reports: DataFrame, min_steps: int = 10, tolerance: float = 0.1
) -> DataFrame:
    """Compute each vehicle's median ratio of reported speed to position-derived speed."""
    steps = carriageway_steps(reports, REPORT_INTERVAL_S, ["pos", "spd"]).filter(
        (F.col("step_s") == REPORT_INTERVAL_S)
        & (F.col("pos") != F.col("next.pos"))
        & F.col("spd").between(*CHECKABLE_SPEED_RANGE_MPH)
        & F.col("next.spd").between(*CHECKABLE_SPEED_RANGE_MPH)
    )
    reported_mph = (F.col("spd") + F.col("next.spd")) / 2
    measured_mph = exact_mph(
        F.abs(distance_travelled("pos", "next.pos")), F.col("step_s")
    )
    return (
        histogram(steps, ["vid"], reported_mph / measured_mph)
        .groupBy("vid")
        .agg(F.sum("n").alias("n_steps"), median().alias("median_ratio"))
        .filter(F.col("n_steps") >= min_steps)
        .withColumn(
            "suspect", ~F.col("median_ratio").between(1 - tolerance, 1 + tolerance)
        )
    )


def _compute_moves_from_points(points: DataFrame) -> DataFrame:
    """Compute the displacement to each next point, with its `time_s`. Duplicates count once."""
    moved_m = wide("next.pos") - F.col("pos")
    is_duplicate = (F.col("step_s") == 0) & (moved_m == 0)
    n_points = F.when(is_duplicate, 0).when(F.col("pos").isNotNull(), 1)
    return with_next_row(
        points, 2 * REPORT_INTERVAL_S, then_by=["pos"], block_s=JUMP_BLOCK_S
    ).select(
        "vid",
        n_points.alias("n_points"),
        "next.time_s",
        "step_s",
        moved_m.alias("moved_m"),
    )


def _compute_moves_from_bitmasks(points: DataFrame) -> DataFrame:
    """Variant of `_compute_moves_from_points` for hot keys with many positions per second.

    Before sorting, positions are pre-aggregated into one bitmask per 64-metre bucket. A bucket is
    too short to contain a jump.
    """
    position_bit = F.call_function("shiftleft", wide(1), F.pmod("pos", 64))
    buckets = points.groupBy("vid", "time_s", floor_div("pos", 64).alias("patch")).agg(
        F.bit_count(F.bit_or(position_bit)).alias("n_points"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )
    steps = with_next_row(
        buckets.drop("patch"), 2 * REPORT_INTERVAL_S, ["min_pos"], JUMP_BLOCK_S
    )
    moved_m = wide("next.min_pos") - F.col("max_pos")
    return steps.select(
        "vid", "n_points", "next.time_s", "step_s", moved_m.alias("moved_m")
    )
