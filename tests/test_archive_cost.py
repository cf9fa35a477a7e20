"""Tests for the shuffle cost of archive upserts."""

from roadwatch.jobs.archive import VALUE_COLUMNS, upsert
from tests.helpers import to_multiset, settings
from tests.test_skew import count_shuffled_rows


def test_upsert_does_not_shuffle_reports_of_unchanged_vehicles(spark):
    def make_reports_df(first_vid, end_vid, value):
        return spark.range(100 * first_vid, 100 * end_vid).selectExpr(
            "id DIV 100 AS vid",
            "id % 100 AS time_s",
            *[f"{value} AS {name}" for name in VALUE_COLUMNS],
        )

    changes = make_reports_df(499, 501, 2).selectExpr(
        "*", "100 * vid + time_s AS line_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        action_counts = (
            upsert(make_reports_df(0, 500, 1), changes).groupBy("action", "pos").count()
        )
        assert count_shuffled_rows(action_counts) < 1000
    assert to_multiset(action_counts) == to_multiset(
        [("kept", 1, 49_900), ("updated", 2, 100), ("inserted", 2, 100)]
    )
