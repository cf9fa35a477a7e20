"""Data skew: hot keys must be partially aggregated before the shuffle and never self-joined."""

import pytest

from roadwatch.analytics.offences import find_speeding_groups
from roadwatch.analytics.quality import coverage_gaps
from roadwatch.analytics.traffic import trips
from roadwatch.detection.corridor import avg_speed_fines
from roadwatch.detection.stops import accidents, vehicle_windows
from roadwatch.schema import RECEIVED_REPORT_SCHEMA
from tests.helpers import to_multiset, settings, stop

N_SHARED = 300_000

# A self-join of this many rows would produce ten billion pairs.
N_JAMMED = 100_000


def count_shuffled_rows(df) -> int:
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        metric = node.metrics().get("shuffleRecordsWritten")
        total += metric.get().value() if metric.isDefined() else 0
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@pytest.mark.parametrize(
    "query", [accidents, vehicle_windows, avg_speed_fines, trips, coverage_gaps]
)
def test_hot_vehicle_id_is_aggregated_before_shuffle(spark, query):
    reports = spark.range(N_SHARED, numPartitions=4).selectExpr(
        "id DIV 500 AS time_s",
        "0 AS vid",
        "id % 101 AS spd",
        "0 AS xway",
        "1 AS lane",
        "0 AS dir",
        "274560 + id * 7919 % 26400 AS pos",
        "pos DIV 5280 AS seg",
        "time_s AS received_s",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0
            < count_shuffled_rows(query(reports.to(RECEIVED_REPORT_SCHEMA)))
            < N_SHARED / 50
        )


@pytest.fixture
def jam(spark):
    """Return a traffic jam in a single segment, with twenty vehicles per metre."""
    vehicles = spark.range(N_JAMMED)
    return vehicles.selectExpr("id AS vid", "0 AS xway", "0 AS dir", "id DIV 20 AS pos")


def test_reports_in_arrival_order_are_shuffled_about_once(spark):
    reports = spark.range(60_000, numPartitions=60).selectExpr(
        "id DIV 1000 * 30 AS time_s",
        "id % 1000 AS vid",
        "0 xway",
        "0 dir",
        "0 seg",
        "id AS pos",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_shuffled_rows(accidents(reports)) <= 1.2 * 60_000


def test_find_speeding_groups_handles_single_large_group(jam):
    fines = jam.selectExpr(
        "*", "vid % 200 AS time1", "700 + vid % 199 AS time2", "80 AS avg_spd"
    )
    group_counts = find_speeding_groups(fines).groupBy("lead_vid", "pack_size").count()
    assert to_multiset(group_counts) == to_multiset([(0, N_JAMMED, N_JAMMED)])
