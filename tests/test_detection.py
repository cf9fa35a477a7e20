"""Tests for the speeding, average-speed and accident rules on golden cases and generated trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.detection.corridor import (
    avg_speed_fines,
    find_corridor_crossings,
    summarize_corridor_sessions,
)
from roadwatch.detection.results import union_results, run_detections
from roadwatch.detection.speeding import speed_fines
from roadwatch.detection.stops import (
    build_accident_episodes,
    accidents,
    vehicle_windows,
)
from roadwatch.rules import Corridor, StopRule
from roadwatch.schema import ACCIDENT_SCHEMA, INT_MAX, INT_MIN
from tests import golden
from tests.helpers import to_multiset, make_crossing, make_df, make_report, stop

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
start_time_strategy = st.integers(INT_MIN, INT_MAX - 3000)


@pytest.fixture(scope="module")
def results(spark):
    reports_df = make_df(spark, golden.FEED)
    return {
        name: result_df.collect()
        for name, result_df in run_detections(reports_df).items()
    }


@pytest.mark.parametrize(
    "name, case",
    [(name, case) for name, cases in golden.CASES.items() for case in cases],
)
def test_detections_match_golden_case(results, name, case):
    reports, expected = golden.CASES[name][case]
    assert to_multiset(
        row for row in results[name] if row.vid == reports[0].vid
    ) == to_multiset(expected)


def test_results_are_independent_of_order_and_partitioning(spark):
    shuffled_df = make_df(spark, reversed(golden.FEED)).repartition(13)
    for name, result_df in run_detections(shuffled_df).items():
        assert to_multiset(result_df) == to_multiset(golden.EXPECTED[name])


def test_empty_input_returns_no_rows(spark):
    assert union_results(run_detections(make_df(spark, []))).collect() == []


@few_examples
@given(
    st.lists(
        st.tuples(start_time_strategy, st.integers(1, 80)), min_size=10, max_size=30
    )
)
def test_stop_with_n_reports_yields_n_minus_three_alerts(spark, stops):
    reports, expected = [], []
    for vid, (start_s, n_reports) in enumerate(stops):
        times = range(start_s, start_s + 30 * n_reports, 30)
        reports += stop(vid, times)
        expected += [
            golden.make_alert(vid, time_s, time_s + 90) for time_s in times[:-3]
        ]
    assert to_multiset(accidents(make_df(spark, reports))) == to_multiset(expected)


@few_examples
@given(
    st.lists(
        st.tuples(start_time_strategy, st.integers(700, 5000)), min_size=10, max_size=30
    )
)
def test_mirrored_crossings_have_equal_speeds(spark, trips):
    reports = [
        row
        for vid, (start_s, step_m) in enumerate(trips)
        for row in make_crossing(vid, step_m, start_s)
        + make_crossing(vid, -step_m, start_s)
    ]
    crossings = find_corridor_crossings(make_df(spark, reports)).select(
        "vid", "time1", "time2", "avg_spd"
    )
    assert list(to_multiset(crossings).values()) == [2] * len(trips)


@pytest.mark.parametrize("rule", [StopRule(), StopRule(60, 20, 2), StopRule(35, 7, 1)])
def test_alerts_match_stationary_windows_with_required_report_count(spark, rule):
    reports_df = make_df(spark, golden.FEED)
    windows = vehicle_windows(reports_df, rule).filter(
        f"stationary AND n_reports = {rule.n_reports}"
    )
    assert (
        to_multiset(accidents(reports_df, rule))
        == to_multiset(windows.select(*ACCIDENT_SCHEMA.names))
        != to_multiset([])
    )


def test_speed_limit_is_configurable(spark):
    reports_df = make_df(spark, [make_report(0, 1, spd=50), make_report(0, 2, spd=51)])
    assert [fine.vid for fine in speed_fines(reports_df, limit_mph=50).collect()] == [2]


def test_long_corridor_can_start_at_position_zero(spark):
    reports_df = make_df(
        spark, [make_report(100 * seg, 1, 5280 * seg) for seg in range(90)]
    )
    corridor = Corridor(seg_lo=0, seg_hi=79, gap_s=100)
    assert to_multiset(avg_speed_fines(reports_df, corridor)) == to_multiset(
        [(0, 7900, 1, 1, 0, 116)]
    )


def test_reports_outside_corridor_do_not_bridge_session_gap(spark):
    reports = [
        make_report(0, 1, seg=52),
        make_report(30, 1, seg=52),
        make_report(45, 1),
        make_report(61, 1, seg=53),
    ]
    assert to_multiset(
        summarize_corridor_sessions(make_df(spark, reports))
    ) == to_multiset([(1, 0, 0, 30, 2, 1, False), (1, 0, 61, 61, 1, 1, False)])


def test_episode_tolerates_one_missing_report_but_not_two(spark):
    times = [*range(0, 91, 30), *range(150, 241, 30), *range(330, 421, 30)]
    episodes = build_accident_episodes(accidents(make_df(spark, stop(1, times))))
    assert to_multiset(
        episodes.select("time1", "time2", "alert_s", "n_alerts")
    ) == to_multiset([(0, 240, 90, 2), (330, 420, 420, 1)])


@pytest.mark.parametrize(
    "rule, options",
    [
        (StopRule, {"slide_s": 50}),
        (StopRule, {"slide_s": 0}),
        (StopRule, {"n_reports": 0}),
        (Corridor, {"seg_lo": 57}),
        (Corridor, {"gap_s": 0}),
    ],
)
def test_rejects_invalid_rule_options(rule, options):
    with pytest.raises(ValueError):
        rule(**options)
