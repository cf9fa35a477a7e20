"""Tests for joins whose smaller side is too large to broadcast."""

from roadwatch.operators.joins import BROADCAST_LIMIT_KEY, range_join
from tests.helpers import to_multiset, settings
from tests.test_skew import count_shuffled_rows

LOW_BROADCAST_THRESHOLD_CONF = {
    BROADCAST_LIMIT_KEY: "16000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_points_outside_all_ranges_are_not_shuffled(spark):
    points = spark.range(100_000).selectExpr(
        "int(id % 1000) AS vid", "id DIV 1000 AS time_s"
    )
    ranges = spark.range(1000).selectExpr("id AS vid", "10 AS low", "11 AS high")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined = range_join(points, ranges, ["vid"], "time_s", ("low", "high"), 2)
        assert 3000 <= count_shuffled_rows(joined) < 5000
    assert to_multiset(joined) == to_multiset(
        (vid, time_s, 10, 11) for vid in range(1000) for time_s in (10, 11)
    )
