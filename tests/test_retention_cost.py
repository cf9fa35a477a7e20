"""Shuffle and sort costs of storing and purging evidence."""

import pytest

from roadwatch.detection.stops import accidents
from roadwatch.jobs.retention import (
    MAX_FILE_WRITERS_CONF,
    RetainedReports,
    flag_evidence,
)
from roadwatch.schema import RECEIVED_REPORT_SCHEMA
from tests.helpers import (
    to_multiset,
    make_crossing,
    make_df,
    make_report,
    settings,
    stages_run,
    stop,
)
from tests.test_large_lookups import LOW_BROADCAST_THRESHOLD_CONF
from tests.test_skew import count_shuffled_rows


def generate_moving_traffic(spark, n_vehicles):
    """Generate ten hours of reports per vehicle, outside the corridor and with no stops."""
    reports = spark.range(1200 * n_vehicles, numPartitions=2).selectExpr(
        "id % 1200 * 30 AS time_s",
        "id DIV 1200 AS vid",
        "id % 1200 * 100 AS pos",
        "time_s AS received_s",
        *[f"1 AS {name}" for name in ("spd", "xway", "lane", "dir", "seg")],
    )
    return reports.to(RECEIVED_REPORT_SCHEMA)


def test_flag_evidence_does_not_shuffle_window_aggregates_for_moving_traffic(spark):
    with stages_run(spark) as evidence_stages:
        assert (
            flag_evidence(generate_moving_traffic(spark, 100))
            .filter("for_accident")
            .count()
            == 0
        )
    with stages_run(spark) as baseline_stages:
        accidents(generate_moving_traffic(spark, 100)).collect()
    evidence_bytes, baseline_bytes = (
        sum(s.shuffleWriteBytes() for s in run)
        for run in (evidence_stages, baseline_stages)
    )
    assert 0 < evidence_bytes < 0.6 * baseline_bytes


@pytest.mark.usefixtures("either_join")
def test_flag_evidence_handles_duplicates_and_nulls(spark):
    stopped = [*stop(1, [450, 480, 510]), make_report(540, 1)._replace(pos=None)]
    fined = make_crossing(2, 900)[:30]
    others = [
        *stop(None, [0, 30, 60, 90]),
        make_report(None, 1),
        make_report(0, 3),
        make_report(0, 3),
    ]
    flagged_df = flag_evidence(make_df(spark, stopped + 2 * fined + others))
    expected = [(*row, False, True, False) for row in stopped]
    expected += [(*row, False, False, True) for row in 2 * fined]
    expected += [(*row, False, False, False) for row in others]
    assert to_multiset(flagged_df) == to_multiset(expected)
    assert flag_evidence(make_df(spark, [])).isEmpty()


def test_purge_does_not_buffer_rows_to_sort_by_hour(spark, tmp_path):
    retained = RetainedReports(spark, str(tmp_path))
    retained.create(generate_moving_traffic(spark, 10))
    with stages_run(spark) as stages:
        retained.purge(3600)
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert retained.reports().count() == 10 * 9 * 120
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"


def test_task_can_write_more_hour_partitions_than_max_file_writers(spark, tmp_path):
    rows = [
        make_report(3600 * hour, vid, pos=hour)
        for vid in (1, 2)
        for hour in range(-20, 20)
    ]
    retained = RetainedReports(spark, str(tmp_path))
    retained.create(make_df(spark, rows).coalesce(1))
    assert to_multiset(retained.reports()) == to_multiset(
        (*row, False, False, False) for row in rows
    )
    assert len(list(tmp_path.glob("version=0/hour_no=*"))) == 40


def test_reports_are_prefiltered_when_detections_exceed_broadcast_threshold(spark):
    stopped = [row for vid in range(100, 400) for row in stop(vid, [0, 30, 30, 60])]
    fined = [row for vid in range(400, 700) for row in make_crossing(vid, 900)[:30]]
    edge_cases = [
        make_report(0, None),
        make_report(None, 100),
        make_report(0, 400, dir=None),
        make_report(800, 100),
    ]
    reports = make_df(spark, stopped + fined + edge_cases).unionByName(
        generate_moving_traffic(spark, 50)
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        flag_counts = (
            flag_evidence(reports).groupBy("for_accident", "for_avg_speed").count()
        )
        assert count_shuffled_rows(flag_counts) < 15_000
    assert to_multiset(flag_counts) == to_multiset(
        [(True, False, 1200), (False, True, 9000), (False, False, 60_004)]
    )
