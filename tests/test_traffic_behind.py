"""Upstream traffic totals per location, checked against a brute-force reference."""

from random import Random

import pytest

from roadwatch.operators.behind import with_upstream_traffic
from roadwatch.schema import INT_MAX, INT_MIN
from tests.helpers import to_multiset, make_df, make_report, settings
from tests.test_skew import count_shuffled_rows

LOCATION_WINDOW_SCHEMA = "xway int, dir int, pos int, from_s int, until_s int"
MAX_DISTANCE_M = 20


def compute_expected_totals(location, reports):
    xway, direction, pos, from_s, until_s = location
    upstream = [
        row
        for row in reports
        if (row.xway, row.dir) == (xway, direction)
        and from_s <= row.time_s <= until_s
        and 1 <= (row.pos - pos if direction else pos - row.pos) <= MAX_DISTANCE_M
    ]
    return (
        len(upstream),
        sum(row.spd for row in upstream),
        len({row.vid for row in upstream}),
    )


@pytest.mark.usefixtures("either_join")
def test_vehicles_reentering_range_are_counted_once(spark):
    rng, reports, locations = Random(0), [], set()
    for start_s in (INT_MIN, -100, 1000, INT_MAX - 199):
        times = range(start_s, start_s + 200)
        positions = range(-30, 30)
        for _ in range(500):
            overrides = {"dir": rng.randrange(2), "spd": rng.randrange(101)}
            vid = min(rng.randrange(40), rng.randrange(40))
            reports.append(
                make_report(rng.choice(times), vid, rng.choice(positions), **overrides)
            )
            from_s, until_s = sorted(rng.choices(times, k=2))
            until_s = min(until_s, from_s + rng.choice([0, 10, 200]))
            locations.add((1, rng.randrange(2), rng.choice(positions), from_s, until_s))
    reports += reports[::7]
    result_df = with_upstream_traffic(
        make_df(spark, locations, LOCATION_WINDOW_SCHEMA),
        make_df(spark, reports),
        MAX_DISTANCE_M,
    )
    assert to_multiset(result_df) == to_multiset(
        (*location, *compute_expected_totals(location, reports))
        for location in locations
    )


def test_handles_empty_reports_and_empty_time_range(spark):
    locations = make_df(
        spark, [(1, 0, 5, 0, 90), (1, 0, 5, 90, 89)], LOCATION_WINDOW_SCHEMA
    )
    result_df = with_upstream_traffic(locations, make_df(spark, []), MAX_DISTANCE_M)
    assert to_multiset(result_df) == to_multiset([(1, 0, 5, 0, 90, 0, 0, 0)])


def test_shuffles_once_per_vehicle_and_location_with_few_locations(spark):
    locations = [(1, 0, 20 + 3 * n, 100 + 170 * n, 600 + 170 * n) for n in range(3)]
    reports = [
        make_report(3 * vid + 30 * n, vid, 3 * n)
        for vid in range(300)
        for n in range(9)
    ]
    expected = [
        (*location, *compute_expected_totals(location, reports))
        for location in locations
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_upstream_traffic(
            make_df(spark, locations, LOCATION_WINDOW_SCHEMA),
            make_df(spark, reports),
            MAX_DISTANCE_M,
        )
        assert count_shuffled_rows(result_df) < 1.1 * sum(row[-1] for row in expected)
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("n_places", [2, 20])
def test_null_and_duplicate_handling_is_independent_of_location_count(spark, n_places):
    locations = [(1, 0, 15, 0, 90 + n) for n in range(n_places)]
    null_key_locations = [
        (None, 0, 15, 0, 90),
        (1, None, 15, 0, 90),
        (1, 0, None, 0, 90),
    ]
    row = make_report(30, 1, 5, spd=10)
    reports = [row, row, *(row._replace(**{name: None}) for name in row._fields)]
    result_df = with_upstream_traffic(
        make_df(spark, locations + null_key_locations, LOCATION_WINDOW_SCHEMA),
        make_df(spark, reports),
        MAX_DISTANCE_M,
    )
    expected = [(*location, 7, 60, 2) for location in locations] + [
        (*location, 0, 0, 0) for location in null_key_locations
    ]
    assert to_multiset(result_df) == to_multiset(expected)
