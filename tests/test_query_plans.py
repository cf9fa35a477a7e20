"""Checks on the query plan properties that determine whether the rules scale."""

import re

import pytest

from roadwatch.analytics.offences import posted_limit_fines
from roadwatch.analytics.quality import coverage_gaps
from roadwatch.analytics.zones import zone_avg_speed_fines
from roadwatch.detection.corridor import avg_speed_fines
from roadwatch.detection.speeding import speed_fines
from roadwatch.detection.stops import accidents, vehicle_windows
from roadwatch.sources.tables import read_reports, read_table
from roadwatch.sources.text_feed import is_valid, validate_lines
from tests.helpers import get_query_plan


@pytest.fixture
def reports(spark, tables):
    return read_reports(spark, tables)


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, ordered from the scan upwards."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_query_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


@pytest.mark.parametrize("rule", [speed_fines, accidents, avg_speed_fines])
def test_rules_use_no_python_udfs_or_joins(reports, rule):
    assert not re.search("Python|Pandas|Arrow|Join", get_query_plan(rule(reports)))


def test_speed_fines_push_down_filter_and_do_not_shuffle(reports):
    plan = get_query_plan(speed_fines(reports), "formatted")
    assert "GreaterThan(spd,90)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("query", [accidents, vehicle_windows])
def test_windows_use_partial_aggregation_and_one_shuffle(reports, query):
    assert get_shuffle_keys(query(reports)) == [["vid", "block"]]
    assert "partial_count" in get_query_plan(query(reports))


def test_avg_speed_fines_push_down_filter_and_partition_by_segment_and_time(reports):
    assert "GreaterThanOrEqual(seg,52)" in get_query_plan(
        avg_speed_fines(reports), "formatted"
    )
    report_keys, visit_keys = get_shuffle_keys(avg_speed_fines(reports))
    assert report_keys == ["vid", "dir", "seg", "block"] and visit_keys == [
        "vid",
        "dir",
    ]


def test_coverage_gaps_do_not_partition_by_vehicle_alone(reports):
    assert get_shuffle_keys(coverage_gaps(reports))[:2] == [
        ["vid", "time_s"],
        ["vid", "block"],
    ]


def test_validation_regex_is_evaluated_once_per_line(spark, tables):
    validated_df = validate_lines(read_table(spark, tables, "report_lines"))
    assert (
        get_query_plan(speed_fines(validated_df.where(is_valid()))).count("RLIKE") == 1
    )


@pytest.mark.parametrize(
    "query, table",
    [(posted_limit_fines, "limit_changes"), (zone_avg_speed_fines, "control_zones")],
)
def test_lookups_use_equi_joins_and_respect_broadcast_threshold(
    spark, tables, reports, either_join, query, table
):
    plan = get_query_plan(query(reports, read_table(spark, tables, table)))
    assert not re.search("NestedLoop|Cartesian", plan)
    assert ("BroadcastHashJoin" in plan) == (either_join == "broadcast")
