"""Speeding offence analytics by vehicle, location and frequency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    JOURNEY_KEY,
    avg_speed_fines,
    find_corridor_crossings,
)
from roadwatch.detection.results import union_results, run_detections
from roadwatch.detection.speeding import speed_fines
from roadwatch.functions.numbers import floor_div
from roadwatch.functions.road import in_corridor, is_speeding
from roadwatch.functions.timeline import elapsed_seconds, hour_no
from roadwatch.operators.graphs import label_components, join_adjacent_cells
from roadwatch.operators.joins import as_of_join, range_join
from roadwatch.operators.multisets import union_by_name
from roadwatch.operators.ranks import rank_by_count
from roadwatch.operators.sessions import sessionize
from roadwatch.rules import REPORT_INTERVAL_S, SPEED_LIMIT_MPH, Corridor, Rules
from roadwatch.schema import (
    AVG_SPEED_FINE_SCHEMA,
    CARRIAGEWAY_KEYS,
    SEGMENT_KEYS,
    SPEED_FINE_SCHEMA,
)
from roadwatch.sources.scratch import checkpoint


def speeding_episodes(fines: DataFrame, gap_s: int = REPORT_INTERVAL_S) -> DataFrame:
    """Sessionize a vehicle's consecutive speed fines on one carriageway into a single offence."""
    episodes = sessionize(
        fines,
        ["vid", *CARRIAGEWAY_KEYS],
        gap_s,
        seg_lo=(F.min, "seg"),
        seg_hi=(F.max, "seg"),
        n_fines=(F.sum, F.lit(1)),
        max_spd=(F.max, "spd"),
    )
    return episodes.withColumnsRenamed({"first_s": "time1", "last_s": "time2"})


def vehicle_offence_summary(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one summary row per vehicle with any fine or alert, ranked by number of fines."""
    vehicles = (
        union_results(run_detections(reports, rules))
        .groupBy("vid")
        .agg(
            *_result_count_aggregates(),
            F.max(F.when(_is_result_type("speedfines"), F.col("mph"))).alias("max_spd"),
            F.max(F.when(_is_result_type("avgspeedfines"), F.col("mph"))).alias(
                "max_avg_spd"
            ),
            F.min(F.least("time1", "time2")).alias("first_s"),
            F.max(F.greatest("time1", "time2")).alias("last_s"),
        )
        .withColumn("n_fines", F.col("n_speed_fines") + F.col("n_avg_speed_fines"))
    )
    return rank_by_count(checkpoint(vehicles), "n_fines").drop("n_fines")


def highway_report_rollup(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Count reports, fines and alerts by highway, direction and hour, with subtotals and a total.

    Average-speed fines are assigned to their exit hour, alerts to the hour of their first report.
    """
    rollup_keys = [*CARRIAGEWAY_KEYS, "hour_no"]
    count_columns = [
        "n_reports",
        "n_speed_fines",
        "n_accident_alerts",
        "n_avg_speed_fines",
    ]
    event_time = F.when(_is_result_type("avgspeedfines"), F.col("time2")).otherwise(
        F.col("time1")
    )
    fined_vid = F.when(~_is_result_type("accidents"), F.col("vid"))
    detection_counts = (
        union_results(run_detections(reports, rules))
        .groupBy(
            *CARRIAGEWAY_KEYS,
            hour_no(event_time).alias("hour_no"),
            fined_vid.alias("fined_vid"),
        )
        .agg(*_result_count_aggregates())
    )
    report_counts = reports.groupBy(*CARRIAGEWAY_KEYS, hour_no().alias("hour_no")).agg(
        F.count("*").alias("n_reports")
    )
    # Spark's rollup omits the grand total on empty input, so add a zero-count row to guarantee it.
    zero_row = reports.sparkSession.range(1).select(F.lit(0).alias("n_reports"))
    return (
        union_by_name(detection_counts, report_counts, zero_row)
        .rollup(*rollup_keys)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            F.count_distinct("fined_vid").alias("n_fined_vehicles"),
            F.grouping("xway").alias("is_total"),
        )
        .filter("n_reports > 0 OR is_total = 1")
        .drop("is_total")
    )


def speeding_hotspots(
    reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` segments of each carriageway by number of speeding vehicles."""
    rank_window = Window.partitionBy(*CARRIAGEWAY_KEYS).orderBy(
        F.desc("n_speeders"), F.desc("n_fines"), "seg"
    )
    return (
        reports.groupBy(*SEGMENT_KEYS, "vid")
        .agg(F.count_if(is_speeding(limit_mph)).alias("fines"))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("n_vehicles"),
            F.sum("fines").alias("n_fines"),
            F.count_if(F.col("fines") > 0).alias("n_speeders"),
        )
        .filter("n_fines > 0")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            *CARRIAGEWAY_KEYS, "rank_no", "seg", "n_vehicles", "n_fines", "n_speeders"
        )
        .withColumn("speeder_share", F.col("n_speeders") / F.col("n_vehicles"))
    )


def speed_limit_sweep(
    reports: DataFrame,
    spot_limits: Sequence[int] = range(70, 101, 5),
    average_limits: Sequence[int] = range(50, 81, 5),
    corridor: Corridor = Corridor(),
) -> DataFrame:
    """Count fines and fined vehicles for each candidate spot-speed and average-speed limit."""
    crossings = find_corridor_crossings(reports, corridor)
    return union_by_name(
        _count_fines_per_limit(reports, "spd", "speed", spot_limits),
        _count_fines_per_limit(crossings, "avg_spd", "average_speed", average_limits),
    )


def posted_limit_fines(
    reports: DataFrame, limit_changes: DataFrame, default_mph: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Compute speed fines against the variable limit in effect, falling back to `default_mph`."""
    posted_limits = limit_changes.select(
        *SEGMENT_KEYS, "from_s", "change_id", "limit_mph"
    )
    min_limit_mph = posted_limits.agg(
        F.least(F.min("limit_mph"), F.lit(default_mph))
    ).first()[0]
    candidates = speed_fines(reports, min_limit_mph)
    return (
        as_of_join(
            candidates,
            posted_limits,
            SEGMENT_KEYS,
            at="time_s",
            since="from_s",
            tiebreak="change_id",
        )
        .withColumn("limit_mph", F.coalesce("limit_mph", F.lit(default_mph)))
        .filter(is_speeding(F.col("limit_mph")))
        .select(*SPEED_FINE_SCHEMA.names, "limit_mph", "change_id")
    )


def overlapping_fines(reports: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each average-speed fine with the count and top speed of its crossing's spot fines."""
    avg_fines = checkpoint(avg_speed_fines(reports, rules.corridor))
    spot_fines = speed_fines(reports, rules.limit_mph).filter(
        in_corridor(rules.corridor)
    )
    crossings = avg_fines.select(*JOURNEY_KEY, "time1", "time2")
    overlaps = (
        range_join(
            spot_fines, crossings, JOURNEY_KEY, "time_s", ("time1", "time2"), bucket=600
        )
        .groupBy(*JOURNEY_KEY, "time1")
        .agg(F.count("*").alias("n_speed_fines"), F.max("spd").alias("max_spd"))
    )
    return (
        avg_fines.join(overlaps, [*JOURNEY_KEY, "time1"], "left")
        .fillna({"n_speed_fines": 0})
        .select(*AVG_SPEED_FINE_SCHEMA.names, "n_speed_fines", "max_spd")
    )


def build_fine_notices(
    reports: DataFrame, registrations: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Build one notice per distinct fine, with the registration valid at offence time, if any."""

    def select_offence_columns(
        fines: DataFrame, offence: str, time_col: str, speed_col: str
    ) -> DataFrame:
        return fines.select(
            F.lit(offence).alias("offence"),
            "vid",
            F.col(time_col).alias("offence_s"),
            *CARRIAGEWAY_KEYS,
            F.col(speed_col).alias("mph"),
        )

    fines = union_by_name(
        select_offence_columns(
            speed_fines(reports, rules.limit_mph), "speed", "time_s", "spd"
        ),
        select_offence_columns(
            avg_speed_fines(reports, rules.corridor),
            "average_speed",
            "time2",
            "avg_spd",
        ),
    )
    registration_history = registrations.select(
        "vid", "valid_from_s", "registration_id", "keeper_id", "plate"
    )
    notices = as_of_join(
        checkpoint(fines.distinct()),
        registration_history,
        ["vid"],
        at="offence_s",
        since="valid_from_s",
        tiebreak="registration_id",
    )
    return notices.drop("valid_from_s")


def find_speeding_groups(fines: DataFrame, within_s: int = 30) -> DataFrame:
    """Group average-speed fines into connected components by entry and exit time.

    Two fines are linked if their entry times and their exit times each differ by at most
    `within_s`. Fines are bucketed into an entry-by-exit grid whose cells are small enough that all
    fines in a cell are linked. Only adjacent cells are compared, using the min and max exit time
    per entry second, which avoids work quadratic in the group size. Crossings by the same vehicle
    are further apart than the corridor's session gap, so they never link to each other as long as
    `within_s` does not exceed that gap.
    """
    cell_size_s = within_s + 1
    bucketed_fines = checkpoint(
        fines.withColumns(
            {"x": floor_div("time1", cell_size_s), "y": floor_div("time2", cell_size_s)}
        )
    )
    exit_bounds = bucketed_fines.groupBy(*CARRIAGEWAY_KEYS, "x", "y", "time1").agg(
        F.min("time2").alias("first_exit"), F.max("time2").alias("last_exit")
    )
    time_diff_s = F.greatest(
        F.abs(elapsed_seconds("time1", "other.time1")),
        elapsed_seconds("last_exit", "other.first_exit"),
        elapsed_seconds("other.last_exit", "first_exit"),
    )
    links = join_adjacent_cells(exit_bounds, CARRIAGEWAY_KEYS).filter(
        time_diff_s <= within_s
    )
    edges = links.select(*CARRIAGEWAY_KEYS, "x", "y", "x2", "y2").distinct()
    members = label_components(
        bucketed_fines, edges, CARRIAGEWAY_KEYS, tile=(1024, 1024)
    )
    groups = (
        members.groupBy(*CARRIAGEWAY_KEYS, "component")
        .agg(
            F.min(F.struct("time1", "vid")).alias("lead"),
            F.count("*").alias("pack_size"),
        )
        .filter("pack_size > 1")
    )
    lead_columns = [
        F.col("lead.vid").alias("lead_vid"),
        F.col("lead.time1").alias("lead_time1"),
    ]
    return members.join(groups, [*CARRIAGEWAY_KEYS, "component"]).select(
        *JOURNEY_KEY, "time1", "xway", "avg_spd", *lead_columns, "pack_size"
    )


def _is_result_type(result_name: str) -> Column:
    return F.col("result_name") == result_name


def _result_count_aggregates() -> list[Column]:
    return [
        F.count_if(_is_result_type("speedfines")).alias("n_speed_fines"),
        F.count_if(_is_result_type("accidents")).alias("n_accident_alerts"),
        F.count_if(_is_result_type("avgspeedfines")).alias("n_avg_speed_fines"),
    ]


def _count_fines_per_limit(
    df: DataFrame, speed_col: str, offence: str, limits: Sequence[int]
) -> DataFrame:
    """Count fines and fined vehicles for all limits in one pass, then unpivot by limit."""
    per_vehicle = (
        df.filter(F.col(speed_col) > min(limits))
        .groupBy("vid")
        .agg(
            *[
                F.count_if(F.col(speed_col) > limit).alias(f"above_{limit}")
                for limit in limits
            ]
        )
    )
    totals = [
        F.struct(
            F.lit(limit).alias("limit_mph"),
            F.zeroifnull(F.sum(f"above_{limit}")).alias("n_fines"),
            F.count_if(F.col(f"above_{limit}") > 0).alias("n_vehicles"),
        )
        for limit in limits
    ]
    return per_vehicle.agg(F.array(*totals).alias("totals")).select(
        F.lit(offence).alias("offence"), F.inline("totals")
    )
