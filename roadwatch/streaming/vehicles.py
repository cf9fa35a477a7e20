"""Streaming jobs that maintain per-vehicle state."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.functions.numbers import wide
from roadwatch.functions.road import is_speeding
from roadwatch.operators.multisets import union_by_name
from roadwatch.operators.sequences import READING_COLUMNS
from roadwatch.rules import SPEED_LIMIT_MPH
from roadwatch.schema import INT, LONG, build_schema
from roadwatch.sources.versioned import VersionedTable
from roadwatch.streaming.job import LiveJob, drain_batch

VEHICLE_SCHEMA = build_schema(
    vid=LONG,
    time_s=INT,
    **dict.fromkeys(READING_COLUMNS, INT),
    n_reports=LONG,
    n_speed_fines=LONG
)
OFFENCE_SCHEMA = build_schema(vid=LONG, time_s=INT, n_offences=LONG)


class VehicleTable:
    """A versioned table with one row per vehicle.

    Each version is a delta of changed vehicles, with a full snapshot every `full_every` versions,
    so read and write costs do not grow with the number of versions.
    """

    def __init__(self, spark: SparkSession, path: str, full_every: int = 50) -> None:
        self._table = VersionedTable(spark, path, VEHICLE_SCHEMA)
        self._full_every = full_every

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        if self._table.has(version):
            drain_batch(updates_df)
        elif version % self._full_every:
            self._table.commit(version, updates_df)
        else:
            delta_df = updates_df.withColumn("version", F.lit(version))
            self._table.commit(
                version,
                _latest_per_vehicle(
                    self._since_full(version - 1).unionByName(delta_df)
                ),
            )
            self._table.discard_before(version - self._full_every)

    def rows(self) -> DataFrame:
        return _latest_per_vehicle(self._since_full(self._table.next_version() - 1))

    def _since_full(self, version: int) -> DataFrame:
        snapshot_version = version - version % self._full_every
        return self._table.history(range(snapshot_version, version + 1))


def start_vehicle_state(
    job: LiveJob, reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH
) -> VehicleTable:
    """Upsert each vehicle's latest report and running counts into the `vehicles` table.

    "Latest" is by event time, so a late report is counted but never overwrites a newer one.
    """
    table = VehicleTable(job.spark, job.path("vehicles"))
    vehicles_df = reports.groupBy("vid").agg(
        F.max(F.struct("time_s", "received_s", *READING_COLUMNS)).alias("latest"),
        F.count("*").alias("n_reports"),
        F.count_if(is_speeding(limit_mph)).alias("n_speed_fines"),
    )
    updates_df = vehicles_df.select("*", "latest.*").select(*VEHICLE_SCHEMA.names)
    job.each_batch("vehicles", updates_df, table.upsert, output_mode="update")
    return table


@dataclass(frozen=True)
class RepeatRule:
    """Alert on `n_offences` offences in `within_s` seconds, with a cooldown of `quiet_s` seconds.

    A vehicle's speeding reports in the same second count as one offence.
    """

    limit_mph: int = SPEED_LIMIT_MPH
    n_offences: int = 5
    within_s: int = 600
    quiet_s: int = 1800


def start_repeat_speeders(
    job: LiveJob, reports: DataFrame, rule: RepeatRule = RepeatRule()
) -> None:
    """Append an alert to the `repeat_speeders` table when a vehicle speeds repeatedly.

    Reports must arrive in event-time order. Offences are counted with window functions over each
    batch plus the recent offences from the previous batch's state. Only those that reach the
    threshold are written to `repeat_offences`. That table feeds a second query, whose state is the
    last alert for each vehicle that has triggered one.
    """
    state_table = VersionedTable(
        job.spark, job.path("state", "repeat_speeders"), OFFENCE_SCHEMA
    )
    repeat_offences = VersionedTable(
        job.spark, job.path("repeat_offences"), OFFENCE_SCHEMA
    )

    def update_offence_counts(batch_df: DataFrame, batch_id: int) -> None:
        state_table.commit(
            batch_id, _count_offences(state_table.read(batch_id - 1), batch_df, rule)
        )
        qualifying_df = state_table.read(batch_id).where(
            F.col("n_offences") >= rule.n_offences
        )
        if not qualifying_df.isEmpty():
            repeat_offences.commit(batch_id, qualifying_df)
        state_table.discard_before(batch_id - 1)

    offences_df = reports.where(is_speeding(rule.limit_mph)).select("vid", "time_s")
    job.each_batch("offences", offences_df, update_offence_counts)
    alerts_df = (
        repeat_offences.follow()
        .groupBy("vid")
        .applyInPandasWithState(
            partial(_throttle_alerts, quiet_s=rule.quiet_s),
            "vid bigint, alert_s int, alert_no int, n_offences int",
            "alert_no int, alert_s int",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    job.append_table("repeat_speeders", alerts_df)


def _count_offences(
    state_df: DataFrame, batch_df: DataFrame, rule: RepeatRule
) -> DataFrame:
    """Return deduplicated recent offences, with a rolling `n_offences` count on the new rows."""
    clock_s = state_df.agg(F.max("time_s")).first()[0] or 0
    recent_df = state_df.where(F.col("time_s") > clock_s - rule.within_s)
    window = (
        Window.partitionBy("vid")
        .orderBy(wide("time_s"))
        .rangeBetween(1 - rule.within_s, 0)
    )
    return (
        union_by_name(
            recent_df.withColumn("is_new", F.lit(False)),
            batch_df.withColumn("is_new", F.lit(True)),
        )
        .groupBy("vid", "time_s")
        .agg(F.bool_and("is_new").alias("is_new"))
        .withColumn("n_offences", F.when(F.col("is_new"), F.count("*").over(window)))
    )


def _latest_per_vehicle(history_df: DataFrame) -> DataFrame:
    latest_row = F.max_by(F.struct(*VEHICLE_SCHEMA.names), "version").alias("row")
    return history_df.groupBy("vid").agg(latest_row).select("row.*")


def _throttle_alerts(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, *, quiet_s: int
) -> Iterator[pd.DataFrame]:
    """Emit alerts for a vehicle's qualifying offences, at most one every `quiet_s` seconds."""
    alert_no, alert_s = state.getOption or (0, None)
    offences_pdf = pd.concat(frames).sort_values("time_s")
    alerts = []
    for time_s, n_offences in zip(offences_pdf["time_s"], offences_pdf["n_offences"]):
        if alert_s is None or time_s - alert_s >= quiet_s:
            alert_no, alert_s = alert_no + 1, time_s
            alerts.append((*key, alert_s, alert_no, n_offences))
    if alerts:
        state.update((alert_no, alert_s))
        yield pd.DataFrame(alerts, columns=["vid", "alert_s", "alert_no", "n_offences"])
