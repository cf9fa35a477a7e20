"""Check generic operators against brute-force references on random rows spanning block boundaries."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from roadwatch.operators.clock import with_clock
from roadwatch.operators.graphs import find_roots, label_components, join_adjacent_cells
from roadwatch.operators.joins import as_of_join, range_join, reports_near
from roadwatch.operators.multisets import multiset_diff, repeat_rows
from roadwatch.operators.ranks import histogram, median, percentile, rank_by_count
from roadwatch.operators.sequences import find_equal_value_runs, with_next_row
from roadwatch.operators.sessions import sessionize
from roadwatch.operators.sliding import sliding_windows
from tests.helpers import to_multiset, make_df

VEHICLE_TIME_SCHEMA = "vid int, time_s int"


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def moments(chance):
    """Return sorted (vid, time_s) rows with duplicates, skewed towards vehicle 0."""
    vids = chance.choices(range(4), weights=[20, 5, 2, 1], k=1500)
    return sorted((vid, chance.randint(-8000, 8000)) for vid in vids)


@pytest.mark.parametrize("gap_s", [0, 30, 1000])
def test_sessionize(spark, moments, gap_s):
    expected = []
    for vid, time_s in moments:
        if expected and expected[-1][0] == vid and time_s - expected[-1][2] <= gap_s:
            expected[-1][2:] = time_s, expected[-1][3] + 1
        else:
            expected.append([vid, time_s, time_s, 1])
    actual = sessionize(
        make_df(spark, moments, VEHICLE_TIME_SCHEMA),
        ["vid"],
        gap_s,
        n=(F.sum, F.lit(1)),
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("window_s, slide_s", [(120, 30), (7, 7), (5, 1)])
def test_sliding_windows(spark, moments, window_s, slide_s):
    expected = Counter(
        (vid, start_s)
        for vid, time_s in moments
        for start_s in range(time_s - window_s + 1, time_s + 1)
        if start_s % slide_s == 0
    )
    aggregations = [F.count("*").alias("n")], [F.sum("n")]
    actual = sliding_windows(
        make_df(spark, moments, VEHICLE_TIME_SCHEMA),
        ["vid"],
        window_s,
        slide_s,
        *aggregations,
    )
    assert to_multiset(actual) == to_multiset(
        (*window, n) for window, n in expected.items()
    )


@pytest.mark.parametrize("within_s", [30, 5000])
def test_with_next_row(spark, moments, within_s):
    points = sorted(set(moments))
    gaps = {
        (vid, time_s): next_s - time_s
        for (vid, time_s), (next_vid, next_s) in zip(points, points[1:])
        if vid == next_vid and next_s - time_s <= within_s
    }
    actual = with_next_row(make_df(spark, points, VEHICLE_TIME_SCHEMA), within_s).drop(
        "next"
    )
    assert to_multiset(actual) == to_multiset(
        (*point, gaps.get(point)) for point in points
    )


def test_find_equal_value_runs(spark, chance):
    points = [
        (vid, time_s, chance.choice([1, 1, 1, 2]), chance.randrange(99))
        for vid, interval_s in enumerate([100, 900, 3600, 10_000])
        for time_s in range(-40 * interval_s, 40 * interval_s, interval_s)
    ]
    runs = [list(run) for _, run in groupby(points, lambda point: (point[0], point[2]))]
    expected = [(*run[0], run[-1][1], len(run)) for run in runs if len(run) >= 3]
    actual = find_equal_value_runs(
        make_df(spark, points, f"{VEHICLE_TIME_SCHEMA}, pos int, seg int"),
        "pos",
        3,
        ["seg"],
    )
    assert to_multiset(
        actual.select("vid", "first_s", "pos", "seg", "last_s", "length")
    ) == to_multiset(expected)


def test_range_join(spark, either_join, moments, chance):
    ranges = [(vid, low, low + chance.randint(-50, 900)) for vid, low in moments[::25]]
    expected = [
        (vid, time_s, low, high)
        for vid, time_s in moments
        for range_vid, low, high in ranges
        if range_vid == vid and low <= time_s <= high
    ]
    points_df = make_df(spark, moments, VEHICLE_TIME_SCHEMA)
    ranges_df = make_df(spark, ranges, "vid int, lo int, hi int")
    assert to_multiset(
        range_join(points_df, ranges_df, ["vid"], "time_s", ("lo", "hi"), 300)
    ) == to_multiset(expected)

    nearby_counts = to_multiset(reports_near(points_df, ranges_df, ("lo", "hi"), 300))
    assert set(nearby_counts) >= {row[:2] for row in expected}
    assert all(n == moments.count(point) for point, n in nearby_counts.items())


def test_as_of_join(spark, either_join, moments, chance):
    history = [
        (vid, time_s, chance.randrange(10**6), chance.choice([None, "a", "b"]))
        for vid, time_s in 2 * moments[::90]
    ]

    def get_record_as_of(vid, time_s):
        candidates = [row[1:] for row in history if row[0] == vid and row[1] <= time_s]
        return max(candidates, key=lambda row: row[:2], default=(None, None, None))

    events_df = make_df(spark, moments, VEHICLE_TIME_SCHEMA)
    history_df = make_df(
        spark, 2 * history, "vid int, since_s int, id int, value string"
    )
    actual = as_of_join(
        events_df, history_df, ["vid"], at="time_s", since="since_s", tiebreak="id"
    )
    assert to_multiset(actual) == to_multiset(
        (*event, *get_record_as_of(*event)) for event in moments
    )


def test_as_of_join_with_a_change_every_second(spark):
    events_df = spark.range(-2500, 2500).selectExpr("0 AS sign", "id AS time_s")
    history_df = events_df.selectExpr("sign", "time_s AS since_s", "-time_s AS id")
    joined = as_of_join(
        events_df, history_df, ["sign"], at="time_s", since="since_s", tiebreak="id"
    )
    assert joined.filter("id = -time_s").count() == 5000


@pytest.mark.parametrize("start_s", [None, 5])
def test_with_clock(spark, either_join, chance, start_s):
    arrivals = [1000 * chance.randint(-300, 300) for _ in range(400)]
    rows = [
        (received_s, received_s - chance.randint(0, 90_000)) for received_s in arrivals
    ]

    def compute_expected_clock(received_s):
        prior_event_times = [
            time_s for arrival_s, time_s in rows if arrival_s < received_s
        ]
        return max(
            prior_event_times + ([] if start_s is None else [start_s]), default=None
        )

    actual = with_clock(make_df(spark, rows, "received_s int, time_s int"), start_s)
    assert to_multiset(actual) == to_multiset(
        (*row, compute_expected_clock(row[0])) for row in rows
    )


def test_connected_components_across_multiple_tile_levels(spark, chance):
    coords = range(-12, 12)
    random_cells = {
        ("a", x, y) for x in coords for y in coords if chance.random() < 0.38
    }
    zigzag_cells = {("b", x, abs(x) % 2) for x in range(-300, 300)}
    cells, expected = random_cells | zigzag_cells, {}
    for start_cell in sorted(cells):
        frontier = [start_cell]
        while frontier:
            key, x, y = cell = frontier.pop()
            if cell in cells and cell not in expected:
                expected[cell] = start_cell[1:]
                frontier += [
                    (key, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                ]
    nodes = make_df(spark, cells, "key string, x bigint, y int")
    actual = label_components(
        nodes, join_adjacent_cells(nodes, ["key"]), ["key"], tile=(3, 5)
    )
    assert to_multiset(actual) == to_multiset(
        (*cell, root) for cell, root in expected.items()
    )


def test_find_roots_in_a_deep_forest(spark, chance):
    parents = {node: None if node % 150 == 0 else node - 1 for node in range(300)}
    parents |= {node: chance.randrange(node) for node in range(300, 400)}
    expected = {}
    for node, parent in parents.items():
        root, depth = expected.get(parent, (node, -1))
        expected[node] = root, depth + 1
    actual = find_roots(make_df(spark, parents.items(), "node int, parent int"))
    assert to_multiset(actual) == to_multiset(
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    )


def test_percentiles(spark, chance):
    groups = {size: sorted(chance.choices(range(12), k=size)) for size in range(1, 45)}
    df = make_df(
        spark, [(key, x) for key in groups for x in groups[key]], "key int, x int"
    )
    actual = (
        histogram(df, ["key"], F.col("x")).groupBy("key").agg(median(), percentile(95))
    )
    assert to_multiset(actual) == to_multiset(
        (size, statistics.median(values), values[(95 * size + 99) // 100 - 1])
        for size, values in groups.items()
    )


def test_ties_share_a_rank(spark):
    ranked = rank_by_count(make_df(spark, [(7,), (0,), (7,), (9,), (3,)], "n int"), "n")
    assert to_multiset(ranked) == to_multiset([(9, 1), (7, 2), (7, 2), (3, 4), (0, 5)])


def test_multiset_diff_counts_duplicates_and_nulls(spark):
    old_df = make_df(spark, [(1,), (1,), (2,), (None,)], "x int")
    new_df = make_df(spark, [(2,), (3,), (None,), (None,)], "x int")
    assert to_multiset(multiset_diff(old_df, new_df)) == to_multiset(
        [(1, -2), (3, 1), (None, 1)]
    )


def test_repeat_rows_across_multiple_chunks(spark):
    counts = [1, 3, 100_000, 250_001]
    repeated = repeat_rows(
        make_df(spark, [(n,) for n in [0, *counts]], "n bigint"), "n"
    )
    assert to_multiset(repeated.groupBy("n").count()) == to_multiset(
        (n, n) for n in counts
    )
