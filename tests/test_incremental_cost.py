"""Tests for the lookup cost of an hourly incremental load."""

from roadwatch.jobs import incremental
from tests import golden
from tests.helpers import to_multiset, make_df, make_report, stop


def test_neighbour_lookup_is_limited_to_reports_within_a_window_of_stored_data(
    spark, tmp_path, monkeypatch
):
    original_reports_near = incremental.reports_near
    lookup_counts = []

    def reports_near_spy(stored_df, new_df, *args):
        lookup_counts.append(new_df.count())
        return original_reports_near(stored_df, new_df, *args)

    monkeypatch.setattr(incremental, "reports_near", reports_near_spy)
    results = incremental.IncrementalResults(spark, str(tmp_path))
    results.run(0, make_df(spark, stop(1, [3510, 3540, 3570])))
    results.run(
        1,
        make_df(
            spark, stop(1, [3600]) + [make_report(3691 + n, n) for n in range(2, 500)]
        ),
    )
    assert lookup_counts == [0, 1]
    assert to_multiset(results.result("accidents")) == to_multiset(
        [golden.make_alert(1, 3510, 3600)]
    )
