"""Tests for cloned vehicle ID detection and its shuffle cost."""

from itertools import pairwise
from random import Random

import pytest

from roadwatch.analytics import quality
from tests.helpers import to_multiset, make_df, make_report, settings
from tests.test_skew import count_shuffled_rows


def test_reports_of_non_skewed_ids_are_shuffled_about_once(spark):
    reports = spark.range(60_000, numPartitions=4).selectExpr(
        "id DIV 1000 * 30 AS time_s", "id % 1000 AS vid", "id AS pos"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0 < count_shuffled_rows(quality.cloned_vehicle_ids(reports)) <= 1.2 * 60_000
        )


def test_skewed_id_is_aggregated_before_shuffle(spark):
    reports = spark.range(60_000, numPartitions=4).selectExpr(
        "id DIV 6000 AS time_s", "0 AS vid", "id % 6000 AS pos"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0 < count_shuffled_rows(quality.cloned_vehicle_ids(reports)) <= 60_000 / 20
        )


@pytest.mark.parametrize("crowded_reports", [0, 200, 10_000])
def test_detected_jumps_are_independent_of_skew_threshold(
    spark, monkeypatch, crowded_reports
):
    rng, rows, expected = Random(6), [], []
    for vid, n_reports in ((0, 2000), (None, 1500), (1, 150), (2, 60)):
        readings = [
            (rng.randrange(-700, 700, 20), rng.randrange(9000))
            for _ in range(n_reports)
        ]
        rows += [
            make_report(time_s, vid, pos) for time_s, pos in readings + readings[::3]
        ]
        jump_times = [
            end_s
            for (start_s, start_m), (end_s, end_m) in pairwise(sorted(set(readings)))
            if end_s - start_s <= 60
            and abs(end_m - start_m) > 100 + 60 * (end_s - start_s)
        ]
        expected.append(
            (vid, len(set(readings)), len(jump_times), min(jump_times), max(jump_times))
        )

    monkeypatch.setattr(quality, "CROWDED_REPORTS", crowded_reports)
    assert to_multiset(quality.cloned_vehicle_ids(make_df(spark, rows))) == to_multiset(
        expected
    )
