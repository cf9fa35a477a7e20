"""Versioned tables, scratch directories and pipelined execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from roadwatch.jobs.ledger import Ledger
from roadwatch.schema import INT, build_schema
from roadwatch.session import run_pipelined
from roadwatch.sources.scratch import make_scratch_dir, checkpoint_to_parquet
from roadwatch.streaming.vehicles import VEHICLE_SCHEMA, VehicleTable
from tests.helpers import to_multiset, make_df


def test_ledger_retracts_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), build_schema(time1=INT))
    for version, changes in enumerate(
        [[(5, 1), (3600, 3), (7200, 1)], [(5, -1), (3600, -1)], []]
    ):
        ledger.log(version, make_df(spark, changes, "time1 int, delta bigint"))
        ledger.apply(version)
    assert to_multiset(ledger.rows()) == to_multiset([(3600,), (3600,), (7200,)])
    assert ledger.balances.hours_of(1) == [0, 1]


def test_vehicle_upsert_preserves_unchanged_rows_across_full_snapshots(spark, tmp_path):
    def make_vehicle_row(vid, time_s):
        return (vid, time_s, *[0] * 8)

    table = VehicleTable(spark, str(tmp_path), full_every=2)
    for version, vid in [(0, 1), (1, 2), (1, 9), (2, 3), (3, 2)]:
        table.upsert(
            make_df(spark, [make_vehicle_row(vid, version)], VEHICLE_SCHEMA), version
        )
    assert to_multiset(table.rows()) == to_multiset(
        [make_vehicle_row(1, 0), make_vehicle_row(3, 2), make_vehicle_row(2, 3)]
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(make_scratch_dir(spark)).parent == Path(checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_dir(mock_spark)


def test_pipeline_preserves_item_and_step_order_and_stops_downstream_on_failure(spark):
    completed = []

    def make_step(name):
        def run(item):
            if (name, item) == ("b", 7):
                raise OSError("disk full")
            completed.append((name, item))

        return run

    with pytest.raises(OSError, match="disk full"):
        run_pipelined(
            spark, range(30), [make_step("a"), make_step("b"), make_step("c")]
        )
    for name, n_items in {"a": 30, "b": 7, "c": 7}.items():
        assert [item for step_name, item in completed if step_name == name] == list(
            range(n_items)
        )
    assert [name for name, item in completed if item == 5] == ["a", "b", "c"]
