"""Test data builders and helpers for comparing results."""

from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadwatch.schema import RECEIVED_REPORT_SCHEMA, TABLE_SCHEMAS


class Report(NamedTuple):
    time_s: int
    vid: int
    spd: int
    xway: int
    lane: int
    dir: int
    seg: int
    pos: int
    received_s: int

    def line(self) -> str:
        return ",".join(map(str, self[:8]))


def make_report(time_s: int, vid: int, pos: int = 53000, **overrides) -> Report:
    """Build an on-time eastbound report on highway 1, with optional field `overrides`."""
    return Report(time_s, vid, 65, 1, 1, 0, pos // 5280, pos, time_s)._replace(
        **overrides
    )


def stop(vid: int, times: Iterable[int], **overrides) -> list[Report]:
    return [make_report(time_s, vid, **{"spd": 0, **overrides}) for time_s in times]


def make_crossing(
    vid: int, step_m: int, start_s: int = 0, every_s: int = 30, **overrides
) -> list[Report]:
    """Build 33 reports starting at the corridor entrance. A negative `step_m` is westbound."""
    start_m, direction = (274560, 0) if step_m > 0 else (300959, 1)
    return [
        make_report(
            start_s + every_s * n,
            vid,
            start_m + step_m * n,
            **{"dir": direction, **overrides},
        )
        for n in range(33)
    ]


def make_arrow_table(
    rows: Iterable[tuple], schema: StructType = RECEIVED_REPORT_SCHEMA
) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark, rows: Iterable[tuple], schema: StructType | str = RECEIVED_REPORT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, since results are unordered and may contain duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    stages = []
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(jvm_sc.statusStore().lastStageAttempt, stage_ids)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override the session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
