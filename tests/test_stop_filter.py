"""Filtering out moving traffic before accident detection must not change the alerts."""

from random import Random

import pytest

from roadwatch.detection.stops import (
    build_accident_episodes,
    accidents,
    filter_accident_candidates,
)
from roadwatch.plans.common import materialize_episodes
from roadwatch.rules import StopRule
from roadwatch.schema import INT_MAX, INT_MIN
from roadwatch.sources.tables import read_reports
from tests.helpers import to_multiset, make_df, make_report, stages_run, stop


def test_materialize_episodes_shuffles_less_than_unfiltered_detection(spark, tables):
    with stages_run(spark) as baseline_stages:
        expected = to_multiset(
            build_accident_episodes(accidents(read_reports(spark, tables)))
        )
    with stages_run(spark) as filtered_stages:
        assert to_multiset(materialize_episodes(spark, tables)) == expected
    baseline_bytes, filtered_bytes = (
        sum(s.shuffleWriteBytes() for s in run)
        for run in (baseline_stages, filtered_stages)
    )
    assert 0 < filtered_bytes < 0.6 * baseline_bytes


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("rule", [StopRule(), StopRule(60, 60, 2), StopRule(21, 7, 1)])
def test_filter_preserves_alerts_for_irregular_stops_with_nulls_and_duplicates(
    spark, rule
):
    rng, rows = Random(0), []
    for vid in range(600):
        time_s = rng.choice([INT_MIN, -1000, INT_MAX - 3000]) + rng.randrange(1000)
        pos = 0
        for _ in range(30):
            time_s += rng.choice([0, 1, 30, 30, 30, 30, 60])
            pos += rng.choice([0, 0, 1, 800])
            rows.append(make_report(time_s, vid, pos))
            if rng.random() < 0.03:
                rows[-1] = rows[-1]._replace(
                    **{rng.choice(["time_s", "pos", "xway"]): None}
                )
    reports = make_df(spark, rows + rows[::50])
    alerts = accidents(filter_accident_candidates(reports, rule), rule)
    assert (
        to_multiset(alerts) == to_multiset(accidents(reports, rule)) != to_multiset([])
    )


def test_filter_keeps_only_reports_around_vehicle_stops(spark):
    moving = [make_report(30 * n, 1, 800 * n) for n in range(100)]
    daily_reports = [make_report(86400 * day, 2) for day in range(1, 10)]
    stopped = stop(2, [0, 30, 30, 60])
    candidates_df = filter_accident_candidates(
        make_df(spark, moving + daily_reports + stopped)
    )
    assert to_multiset(candidates_df.select(*stopped[0]._fields)) == to_multiset(
        stopped
    )
    assert filter_accident_candidates(make_df(spark, [])).isEmpty()
