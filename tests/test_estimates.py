"""Check results with no SQL equivalent against brute-force references or withheld ground truth."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.analytics.speed_map import (
    TILE_S,
    estimate_departure_travel_times,
    interpolate_speed_map,
)
from roadwatch.analytics.summaries import (
    estimate_distinct_vehicles,
    sample_fines_for_audit,
    find_frequent_speeders,
    build_vehicle_sketches,
)
from roadwatch.analytics.tracks import (
    _find_candidate_links,
    tracks_to_reports,
    split_tracks,
    compute_track_detections,
)
from roadwatch.detection.corridor import compute_session_fines
from roadwatch.detection.results import union_results, run_detections
from roadwatch.detection.speeding import speed_fines
from roadwatch.operators.clock import with_clock
from roadwatch.plans import enforcement, quality, traffic
from roadwatch.plans.common import with_reports_cte
from roadwatch.plans.detection import SPEED_FINES_SQL
from roadwatch.rules import MPH_PER_METRE_PER_SECOND, Corridor
from roadwatch.schema import INT_MAX, INT_MIN, SPEED_FINE_SCHEMA
from roadwatch.sources.tables import read_reports
from roadwatch.streaming.event_time import END_MARKER_S
from roadwatch.streaming.firings import TRACKED_SESSION_SCHEMA, track_sessions
from tests.helpers import (
    to_multiset,
    make_crossing,
    connect_duckdb,
    make_df,
    make_report,
    stop,
)


def test_approx_distinct_vehicles_at_every_cube_level(spark, data):
    tables = str(data / "sf0.1")
    exact_sql = with_reports_cte("""
        SELECT xway, floor(time_s / 3600) AS hour_no, count(*), count(DISTINCT vid)
        FROM reports GROUP BY CUBE (xway, hour_no)""")
    expected = {
        row[:3]: row[3] for row in connect_duckdb(tables).sql(exact_sql).fetchall()
    }
    actual = {
        row[:3]: row[3]
        for row in traffic.approx_distinct_vehicles(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_distinct_vehicles_returns_grand_total_for_empty_input(spark):
    assert to_multiset(
        estimate_distinct_vehicles(build_vehicle_sketches(make_df(spark, [])))
    ) == to_multiset([(None, None, 0, 0)])


def test_frequent_speeders_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitters = {1: 30_000, 2: 1000, 3: 499}
    vids = [
        *Counter(heavy_hitters).elements(),
        *range(100, 100 + 100_000 - sum(heavy_hitters.values())),
    ]
    random.Random(3).shuffle(vids)
    speeders = find_frequent_speeders(
        make_df(spark, [(0, vid) for vid in vids], "xway int, vid bigint")
    )
    estimates = {
        (row.vid, row.highway_fines): row.est_fines for row in speeders.collect()
    }
    assert estimates == pytest.approx(
        {(1, 100_000): 30_000, (2, 100_000): 1000}, abs=100
    )


def test_frequent_speeders_on_every_highway(spark, rough_tables):
    counts_sql = f"""
        SELECT xway, vid, count(*) AS n, sum(n) OVER (PARTITION BY xway)
        FROM ({SPEED_FINES_SQL}) GROUP BY xway, vid"""
    exact_counts = connect_duckdb(rough_tables).sql(counts_sql).fetchall()
    actual = set(to_multiset(enforcement.approx_frequent_speeders(spark, rough_tables)))
    assert {row for row in exact_counts if row[2] >= 0.01 * row[3]} <= actual
    assert actual <= {row for row in exact_counts if row[2] >= 0.005 * row[3]}


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, data):
    tables = str(data / "sf0.1")
    fines = speed_fines(read_reports(spark, tables))
    groups = defaultdict(list)
    for fine in sorted(set(fines.collect())):
        groups[fine.xway, fine.dir].append(tuple(fine))
    sample = enforcement.fine_audit_sample(spark, tables).collect()

    assert to_multiset(row[:4] for row in sample) == to_multiset(
        (*key, n + 1, len(group))
        for key, group in groups.items()
        for n in range(min(20, len(group)))
    )
    sampled_fines = [
        (groups[row[:2]], tuple(row[name] for name in SPEED_FINE_SCHEMA.names))
        for row in sample
    ]
    assert len({fine for _, fine in sampled_fines}) == len(sample)
    percentile_ranks = [
        (group.index(fine) + 0.5) / len(group) for group, fine in sampled_fines
    ]
    assert np.mean(percentile_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(percentile_ranks))
    )
    assert to_multiset(sample_fines_for_audit(fines.repartition(5))) == to_multiset(
        sample
    )
    assert to_multiset(sample_fines_for_audit(fines, seed=1)) != to_multiset(sample)


def test_speed_map_interpolation_matches_direct_solve_across_tiles(spark):
    rng = random.Random(5)
    slots = [TILE_S + 300 * n for n in (-3, -2, -1, 0, 1, 3, 4, 50)]
    observed = {
        (slot_s, seg): rng.randint(0, 100)
        for slot_s in slots
        for seg in (0, slot_s % 97)
    }
    feed = [
        make_report(slot_s, 1, spd=spd, seg=seg)
        for (slot_s, seg), spd in observed.items()
    ]
    out_of_range = [make_report(0, 1, spd=101), make_report(0, 1, seg=100)]

    cell_index = {
        cell: n for n, cell in enumerate((s, seg) for s in slots for seg in range(100))
    }
    coefficients = np.eye(len(cell_index))
    rhs = np.zeros(len(cell_index))
    for (slot_s, seg), row in cell_index.items():
        rhs[row] = observed.get((slot_s, seg), np.mean(list(observed.values())))
        neighbours = [
            (slot_s - 300, seg),
            (slot_s + 300, seg),
            (slot_s, seg - 1),
            (slot_s, seg + 1),
        ]
        for neighbour in neighbours:
            if neighbour in cell_index and (slot_s, seg) not in observed:
                coefficients[row, [row, cell_index[neighbour]]] += [1, -1]
    expected = dict(zip(cell_index, np.linalg.solve(coefficients, rhs)))

    interpolated = interpolate_speed_map(make_df(spark, feed + out_of_range)).collect()
    assert len(interpolated) == len(expected)
    assert {(row.slot_s, row.seg): row.mph for row in interpolated} == pytest.approx(
        expected
    )
    assert {(row.slot_s, row.seg) for row in interpolated if row.observed} == set(
        observed
    )


def test_interpolated_cells_average_neighbours_and_overall_mean(spark, rough_tables):
    means_sql = with_reports_cte("""
        SELECT xway, dir, avg(spd) FROM reports
        WHERE spd BETWEEN 0 AND 100 AND seg BETWEEN 0 AND 99 GROUP BY ALL""")
    overall_means = {
        row[:2]: row[2]
        for row in connect_duckdb(rough_tables).sql(means_sql).fetchall()
    }
    interpolated = traffic.speed_map_fill(spark, rough_tables).collect()
    mph_by_cell = {row[:4]: row.mph for row in interpolated}
    for xway, direction, seg, slot_s, observed, mph in interpolated:
        neighbours = [
            (seg - 1, slot_s),
            (seg + 1, slot_s),
            (seg, slot_s - 300),
            (seg, slot_s + 300),
        ]
        terms = [
            mph_by_cell[key]
            for cell in neighbours
            if (key := (xway, direction, *cell)) in mph_by_cell
        ]
        assert observed or math.isclose(
            mph, (sum(terms) + overall_means[xway, direction]) / (len(terms) + 1)
        )


def test_departure_travel_times_span_day_boundary(spark):
    feed = [
        make_report(TILE_S - 1, 1, seg=98, spd=0),
        make_report(TILE_S + 2063, 2, seg=99, spd=100),
    ]
    travel_times = estimate_departure_travel_times(make_df(spark, feed)).drop(
        "xway", "dir", "slot_s"
    )
    assert to_multiset(travel_times) == to_multiset(
        [(98, 2, 2, 2363 + 119), (99, 1, 1, 119)]
    )


def test_split_tracks_handles_overtaking_stops_and_missing_reports(spark):
    vehicles = [
        make_crossing(0, 900, spd=67),
        make_crossing(0, 1200, start_s=120, spd=89),
        make_crossing(0, 700, spd=52)[1:12] + make_crossing(0, 700, spd=52)[13:],
        make_crossing(0, 930, start_s=7, every_s=31, spd=67),
        make_crossing(0, -900, spd=67),
        2 * stop(0, range(0, 600, 30), pos=280123),
    ]
    feed = make_df(
        spark, [row for rows in vehicles for row in rows] + make_crossing(5, 900)
    )
    tracks = defaultdict(list)
    for row in split_tracks(feed, make_df(spark, [(0,)], "vid bigint")).collect():
        tracks[row.track_id].append(row[:9])
    assert sorted(map(sorted, tracks.values())) == sorted(map(sorted, vehicles))


def test_split_tracks_separates_braking_vehicle_from_queue_with_same_id(spark):
    braking = [make_report(0, 0, 1000, spd=60), make_report(30, 0, 1500, spd=30)]
    queue = [stop(0, range(0, 120, 30), pos=pos) for pos in range(900, 2100, 6)]
    feed = make_df(spark, [row for rows in (braking, *queue) for row in rows])
    tracks = defaultdict(list)
    for row in split_tracks(feed, make_df(spark, [(0,)], "vid bigint")).collect():
        tracks[row.track_id].append(row[:9])
    assert sorted(map(sorted, tracks.values())) == sorted(
        map(sorted, (braking, *queue))
    )


def test_candidate_links_match_brute_force_in_dense_traffic(spark, either_join):
    rng = random.Random(2)
    speeds = [*range(0, 101, 4), -30, 140, INT_MAX, INT_MIN]
    points = {
        (
            0,
            0,
            direction,
            rng.randrange(-130, 130),
            rng.randrange(-4000, 4000),
            rng.choice(speeds),
        )
        for direction in 400 * (0, 1)
    }
    points |= {
        (0, 0, 0, time_s, INT_MAX, 0) for time_s in (INT_MAX - 120, INT_MAX, INT_MIN)
    }

    def is_candidate_link(parent, node):
        step_s = node[3] - parent[3]
        distance_m = (node[4] - parent[4]) * (-1 if node[2] else 1)
        error_m = abs(
            distance_m - (parent[5] + node[5]) / 2 / MPH_PER_METRE_PER_SECOND * step_s
        )
        return (
            parent[:3] == node[:3] and 1 <= step_s <= 120 and error_m <= 2 + 12 * step_s
        )

    points_df = make_df(
        spark, points, "vid bigint, xway int, dir int, time_s int, pos int, spd int"
    )
    links = _find_candidate_links(points_df.select(F.struct("*").alias("node"))).select(
        "parent.*", "node.*"
    )
    assert to_multiset(links) == to_multiset(
        a + b for a in points for b in points if is_candidate_link(a, b)
    )


def test_vehicle_keeps_one_track_and_its_detections_at_every_report_interval(spark):
    def generate_reports(interval_s):
        """Yield reports for a fast crossing, one minute of braking and a five-minute stop."""
        for time_s in range(0, 1400, interval_s):
            braking_s = min(max(time_s - 1040, 0), 60)
            pos = (
                273_000
                + 30 * min(time_s, 1040)
                + round(30 * braking_s - braking_s**2 / 4)
            )
            yield make_report(
                time_s, 7, pos, spd=round(67 - 67 * braking_s / 60), xway=interval_s
            )

    feed = make_df(
        spark,
        [row for interval_s in range(1, 61) for row in generate_reports(interval_s)],
    )
    tracks = split_tracks(feed, make_df(spark, [(7,)], "vid bigint"))
    track_counts = tracks.groupBy("xway").agg(F.count_distinct("track_id"))
    assert to_multiset(track_counts) == to_multiset(
        (interval_s, 1) for interval_s in range(1, 61)
    )
    expected = union_results(
        run_detections(feed.withColumn("vid", F.col("xway").cast("long")))
    )
    assert to_multiset(
        compute_track_detections(tracks).drop("track_id")
    ) == to_multiset(expected.withColumn("vid", F.lit(7)))


def test_tracks_recover_detections_when_vehicle_ids_are_masked(spark, tables):
    original = read_reports(spark, tables).filter("vid != 0")
    masked = original.withColumn("vid", F.lit(0).cast("long"))
    recovered = tracks_to_reports(
        split_tracks(masked, make_df(spark, [(0,)], "vid bigint"))
    )
    for name in ("accidents", "avgspeedfines"):
        expected, actual = (
            to_multiset(run_detections(df)[name].drop("vid"))
            for df in (original, recovered)
        )
        assert (expected & actual).total() >= 0.85 * expected.total()
        assert (expected & actual).total() >= 0.95 * actual.total()


def test_splitting_shared_ids_preserves_speed_fines_and_adds_detections(
    spark, rough_tables
):
    shared_id_fines_sql = f"FROM ({SPEED_FINES_SQL}) SEMI JOIN ({quality.CLONED_VEHICLE_IDS_SQL}) USING (vid)"
    detections = quality.shared_id_findings(spark, rough_tables).collect()
    counts = Counter(row.result_name for row in detections)
    assert counts["speedfines"] == len(
        connect_duckdb(rough_tables).sql(shared_id_fines_sql).fetchall()
    )
    assert counts["accidents"] > 0 and counts["avgspeedfines"] > 0


def compute_expected_alerts(reports, corridor):
    """Compute the expected average-speed fines by brute force.

    Rebuild all sessions after each second of arrivals and evaluate every closed session
    that has not already fired with the same rows.
    """
    accepted, fired, candidates, watermark_s = [], set(), [], -math.inf
    end_of_feed = math.inf
    for received_s in [*sorted({row.received_s for row in reports}), end_of_feed]:
        arrivals = [row for row in reports if row.received_s == received_s]
        accepted += [
            row
            for row in arrivals
            if watermark_s - row.time_s < corridor.lateness_s
            and corridor.seg_lo <= row.seg <= corridor.seg_hi
        ]
        watermark_s = max(
            watermark_s, max((row.time_s for row in arrivals), default=end_of_feed)
        )
        sessions = []
        for row in sorted(accepted, key=lambda row: (row.vid, row.time_s, row.pos)):
            previous = sessions[-1][-1] if sessions else None
            if (
                not previous
                or previous.vid != row.vid
                or row.time_s - previous.time_s > corridor.gap_s
            ):
                sessions.append(())
            sessions[-1] += (row,)
        closed = {
            session
            for session in sessions
            if session[-1].time_s + corridor.gap_s <= watermark_s
        }
        for session in closed - fired:
            if len({row.seg for row in session}) == corridor.n_segments:
                entry_report = [row for row in session if row.seg == corridor.seg_lo][0]
                exit_report = [row for row in session if row.seg == corridor.seg_hi][-1]
                duration_s = exit_report.time_s - entry_report.time_s or math.inf
                mph = int(
                    int((exit_report.pos - entry_report.pos) / duration_s) * 2.236936
                )
                candidates.append(
                    (
                        entry_report.time_s,
                        exit_report.time_s,
                        entry_report.vid,
                        1,
                        0,
                        mph,
                    )
                )
        fired |= closed
    return [fine for fine in candidates if fine[-1] > corridor.limit_mph]


@pytest.mark.parametrize("seed", range(3))
def test_session_firings_match_brute_force(spark, seed):
    rng = random.Random(seed)
    corridor = Corridor(52, 53)
    feed = []
    for vid in range(5):
        time_s = -500
        for _ in range(150):
            time_s += rng.choice([0, 5, 20, 30, 30, 31, 50])
            received_s = time_s + rng.choice([0, 0, 0, 0, 0, -20, 3, 30, 55, 65, 90])
            feed.append(
                make_report(
                    time_s, vid, rng.randint(274000, 286000), received_s=received_s
                )
            )
    reports_with_clock = with_clock(make_df(spark, feed))
    sessions = track_sessions(
        make_df(spark, [], TRACKED_SESSION_SCHEMA),
        reports_with_clock,
        END_MARKER_S,
        corridor,
    )
    expected = to_multiset(compute_expected_alerts(feed, corridor))
    assert to_multiset(compute_session_fines(sessions, corridor)) == expected
    assert max(expected.values()) > 1
