"""Hourly incremental loads that keep the three result tables equal to a full recomputation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.detection.corridor import (
    SESSION_SCHEMA,
    update_sessions,
    compute_session_fines,
)
from roadwatch.detection.results import COMMON_COLUMN_MAPPING, union_results
from roadwatch.detection.speeding import speed_fines
from roadwatch.detection.stops import detect_window_alerts, explode_sliding_windows
from roadwatch.functions.numbers import explode_literals, wide
from roadwatch.functions.timeline import HOUR_S, hour_no
from roadwatch.jobs.ledger import Ledger
from roadwatch.operators.joins import reports_near
from roadwatch.operators.multisets import multiset_diff, net_changes, union_by_name
from roadwatch.rules import Rules
from roadwatch.schema import (
    COMBINED_RESULT_SCHEMA,
    INT,
    LONG,
    REPORT_SCHEMA,
    RESULT_SCHEMAS,
    build_schema,
)
from roadwatch.session import run_pipelined
from roadwatch.sources import files
from roadwatch.sources.scratch import make_scratch_dir
from roadwatch.sources.versioned import HourlyTable


class IncrementalResults:
    """Loads reports in numbered runs and updates any earlier results that new reports affect.

    Besides the results, it stores the reports, partitioned by event hour, and a signed change log
    of corridor sessions. A run reads only the hour partitions near its own reports.
    All runs on one path must use the same rules.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self._spark = spark
        self._rules = rules
        self._results = Ledger(
            spark, files.join_path(path, "results"), COMBINED_RESULT_SCHEMA
        )
        self._stays = HourlyTable(
            spark,
            files.join_path(path, "stays"),
            build_schema(SESSION_SCHEMA, delta=LONG, hour_no=INT),
        )
        self._reports = HourlyTable(
            spark,
            files.join_path(path, "reports"),
            build_schema(REPORT_SCHEMA, hour_no=INT),
        )

    def catch_up(self, reports: DataFrame, complete: bool = False) -> None:
        """Execute one run per arrival hour after the last finished run.

        Reports for an already finished hour are ignored. The latest hour may still be incomplete,
        so it is deferred to a later call unless `complete` is set.
        """
        if finished := self.finished_runs():
            reports = reports.filter(F.col("received_s") >= (finished[-1] + 1) * HOUR_S)
        backlog_path = files.join_path(make_scratch_dir(self._spark), "backlog")
        by_run = reports.select(
            *REPORT_SCHEMA.names, hour_no("received_s").alias("run_no")
        )
        by_run.write.parquet(backlog_path, partitionBy="run_no")
        pending_runs = files.list_partition_values(self._spark, backlog_path, "run_no")
        self._run_all(
            {
                n: self._spark.read.schema(REPORT_SCHEMA).parquet(
                    files.join_path(backlog_path, f"run_no={n}")
                )
                for n in (pending_runs if complete else pending_runs[:-1])
            }
        )

    def run(self, run_no: int, batch: DataFrame) -> None:
        """Process one batch of reports. An interrupted run is resumed and a finished one skipped."""
        if run_no not in self.finished_runs():
            self._run_all({run_no: batch})

    def finished_runs(self) -> list[int]:
        return self._results.balances.versions()

    def result(self, name: str) -> DataFrame:
        """Return the current 'speedfines', 'accidents' or 'avgspeedfines' table."""
        columns = [
            F.col(COMMON_COLUMN_MAPPING.get(column, column)).alias(column)
            for column in RESULT_SCHEMAS[name].names
        ]
        return (
            self._results.rows().filter(F.col("result_name") == name).select(*columns)
        )

    def change_log(self) -> DataFrame:
        """Return each run's changes to the results, with a signed row count in `delta`."""
        run_no = F.col("version").cast("int").alias("run_no")
        return self._results.changes.history().select(
            run_no, *COMBINED_RESULT_SCHEMA.names, "delta"
        )

    def _run_all(self, batches: Mapping[int, DataFrame]) -> None:
        """Pipeline the runs. They can overlap as each step commits one version and reads no later ones."""
        started = set(self._reports.versions())
        interrupted = started - {*self.finished_runs(), *batches}
        for run_no in batches:
            if run_no not in started and run_no < max(started, default=run_no):
                raise ValueError(f"run {run_no} cannot follow run {max(started)}")
            if run_no > min(interrupted, default=run_no):
                raise ValueError(
                    f"the interrupted run {min(interrupted)} must be completed first"
                )

        def ingest_batch(run_no: int) -> None:
            self._reports.commit(
                run_no, batches[run_no].withColumn("hour_no", hour_no())
            )

        steps = [
            ingest_batch,
            self._track_stays,
            self._log_changes,
            self._results.apply,
        ]
        run_pipelined(self._spark, sorted(batches), steps)

    def _hours_near(self, run_no: int, margin_s: int) -> set[int]:
        """Return the hour partitions within `margin_s` of the run's event hours."""
        margin_hours = margin_s // HOUR_S + 1
        hours = self._reports.hours_of(run_no)
        return {
            nearby_hour
            for hour in hours
            for nearby_hour in range(hour - margin_hours, hour + margin_hours + 1)
        }

    def _track_stays(self, run_no: int) -> None:
        """Log session changes to every hour partition a session spans, so it can be read from any of them."""
        corridor = self._rules.corridor
        session_log = self._stays.current(
            self._hours_near(run_no, corridor.gap_s), before=run_no
        )
        existing = (
            net_changes(session_log.drop("version"))
            .select(*SESSION_SCHEMA.names)
            .distinct()
        )
        changes = multiset_diff(
            existing, update_sessions(existing, self._reports.read(run_no), corridor)
        )
        spanned_hours = F.explode(F.sequence(hour_no("first_s"), hour_no("last_s")))
        self._stays.commit(run_no, changes.withColumn("hour_no", spanned_hours))

    def _log_changes(self, run_no: int) -> None:
        new_reports = self._reports.read(run_no)
        session_changes = self._stays.read(run_no).filter(
            F.col("hour_no") == hour_no("first_s")
        )
        changes = {
            "speedfines": speed_fines(new_reports, self._rules.limit_mph).withColumn(
                "delta", F.lit(1)
            ),
            "accidents": self._alert_changes(run_no, new_reports),
            "avgspeedfines": compute_session_fines(
                session_changes, self._rules.corridor, ["delta"]
            ),
        }
        self._results.log(run_no, net_changes(union_results(changes)))

    def _alert_changes(self, run_no: int, new_reports: DataFrame) -> DataFrame:
        """Compute alert deltas by evaluating nearby stored reports before and after adding the new ones.

        Every window containing a new report is complete in both evaluations. Any other window,
        complete or not, is identical in both and cancels out.
        """
        rule = self._rules.stop
        existing = self._reports.current(
            self._hours_near(run_no, rule.window_s), before=run_no
        )
        time_range = (wide("time_s") - rule.window_s, wide("time_s") + rule.window_s)
        # Most new reports are more than one window later than all stored reports, so have no neighbours.
        latest_s = existing.agg(F.max("time_s")).first()[0]
        overlapping = new_reports.filter(time_range[0] <= F.lit(latest_s))
        neighbours = reports_near(existing, overlapping, time_range, rule.window_s)
        signed_reports = union_by_name(
            neighbours.withColumn("delta", explode_literals(-1, 1)),
            new_reports.withColumn("delta", F.lit(1)),
        )
        alerts = detect_window_alerts(
            explode_sliding_windows(signed_reports, rule),
            rule,
            "window_start_s",
            "delta",
        )
        return alerts.drop("window_start_s")
