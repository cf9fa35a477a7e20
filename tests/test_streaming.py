"""Output timing, state eviction and restart recovery of the streaming jobs."""

import os
from contextlib import nullcontext
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.cli import main
from roadwatch.rules import StopRule
from roadwatch.schema import TABLE_SCHEMAS
from roadwatch.session import STREAMING_SPARK_CONF
from roadwatch.sources import files
from roadwatch.sources.csv_files import read_result, read_results
from roadwatch.sources.tables import read_reports_stream, read_table_stream
from roadwatch.streaming import detection, firings, ingest, lateness, vehicles
from roadwatch.streaming.job import LiveJob
from tests import golden
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_crossing,
    make_report,
    settings,
    stop,
)

EXPECTED_FINE = (0, 870, 1, 1, 0, 67)
EXPECTED_EARLY_FINE = (0, 840, 1, 1, 0, 67)


class StreamingHarness:
    """Writes input files to a source directory and creates jobs that share one output directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        (base_dir / "inbox").mkdir()

    def job(self):
        return LiveJob(self.spark, self.output, state_partitions=2)

    def reports(self):
        return read_reports_stream(self.spark, self.inbox)

    def send(self, job, *batches, table="position_reports"):
        """Write and process each list of rows as a separate micro-batch."""
        for rows in batches:
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[table]), self.folder / "draft"
            )
            self.publish()
            job.drain()

    def send_text(self, lines):
        (self.folder / "draft").write_text("".join(f"{line}\n" for line in lines))
        self.publish()

    def publish(self):
        (self.folder / "draft").rename(f"{self.inbox}/{next(self.numbers)}")

    def result(self, name):
        return to_multiset(read_result(self.spark, self.output, name))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def make_heartbeat(time_s):
    """Return a batch with one unrelated report, outside the corridor, to advance the watermark."""
    return [make_report(time_s, 999, pos=time_s, xway=9)]


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_application_resumes_with_recommended_state_store(spark, feed):
    lines = [row.line() for row in golden.FEED]
    split_index = next(n for n, row in enumerate(golden.FEED) if row.time_s == 60) + 3
    watch_args = ["watch", feed.inbox, feed.output, "--until"]
    with settings(spark, {**STREAMING_SPARK_CONF, "spark.sql.shuffle.partitions": "2"}):
        # The last line is deliberately malformed; its timestamp must not advance the watermark.
        feed.send_text([*lines[:split_index], "99999,1,1,1,x,1,1,1"])
        main([*watch_args, "idle"])
        assert feed.result("avgspeedfines") == to_multiset([])
        feed.send_text(lines[split_index:])
        main([*watch_args, "end"])
    for name, result_df in read_results(spark, feed.output).items():
        assert to_multiset(result_df) == to_multiset(golden.EXPECTED[name])
    assert spark.read.parquet(f"{feed.output}/quarantine").count() == 1


def test_cli_runs_individual_streaming_jobs(spark, feed):
    row = make_report(0, 1, spd=81)
    commands = (["live", "speed_fines", "--limit", "80"], ["land"])
    inputs = {"position_reports": [row], "report_lines": [(0, "a", 0, row.line())]}
    for command, (name, rows) in zip(commands, inputs.items()):
        pq.write_to_dataset(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), feed.folder / name
        )
        with settings(spark, STREAMING_SPARK_CONF):
            main([*command, str(feed.folder / name), feed.output, "--until", "idle"])
    assert feed.result("speedfines") == to_multiset([(0, 1, 1, 10, 0, 81)])
    assert to_multiset(
        spark.read.parquet(f"{feed.output}/reports").drop("version")
    ) == to_multiset([(*row[:8], 0)])


def test_strict_mode_fails_batch_before_writing_fines(feed):
    # The second line is deliberately malformed.
    feed.send_text([make_report(0, 1, spd=99).line(), "1,2,3"])
    with feed.job() as job, pytest.raises(
        StreamingQueryException, match="Invalid record 1,2,3"
    ):
        detection.start_three_reports(job, feed.inbox, strict=True)
        job.wait()
    assert feed.result("speedfines") == to_multiset([])


@pytest.mark.parametrize("strict", [False, True])
def test_byte_order_mark_makes_numeric_field_invalid(feed, strict):
    first, second = (make_report(0, vid, spd=99).line() for vid in (1, 2))
    feed.send_text(["\ufeff" + first, second])
    expected_error = pytest.raises(
        StreamingQueryException, match=f"Invalid field: \ufeff{first}"
    )
    with feed.job() as job, expected_error if strict else nullcontext():
        detection.start_three_reports(job, feed.inbox, strict=strict)
        job.drain()
    assert feed.result("speedfines") == to_multiset(
        [] if strict else [(0, 2, 1, 10, 0, 99)]
    )
    assert strict or job.table("quarantine").first().raw_line == "\ufeff" + first


@pytest.mark.parametrize("whole_application", [False, True])
def test_window_closes_between_back_to_back_batches(spark, feed, whole_application):
    backlog = [
        stop(2, [0, 30, 60]) + stop(3, [0, 30, 60, 90]) + make_heartbeat(500),
        stop(2, [90]),
    ]
    with feed.job() as job:
        for index, rows in enumerate(backlog):
            if whole_application:
                feed.send_text(row.line() for row in rows)
            else:
                feed.send(job, rows)
            os.utime(f"{feed.inbox}/{index}", (index + 1, index + 1))
        if whole_application:
            detection.start_three_reports(job, feed.inbox, max_files=1)
        else:
            detection.start_accidents(
                job, read_reports_stream(spark, feed.inbox, max_files=1)
            )
        job.finish()
    assert feed.result("accidents") == to_multiset([golden.make_alert(3, 0, 90)])


def test_backlog_processing_respects_max_files_per_trigger(spark, feed):
    with feed.job() as job:
        feed.send(job, *[[make_report(time_s, 1, spd=91)] for time_s in range(3)])
        detection.start_speed_fines(
            job, read_reports_stream(spark, feed.inbox, max_files=2)
        )
        job.drain()
    batch_sizes = [progress.numInputRows for progress in job.queries[0].recentProgress]
    assert batch_sizes[:2] == [2, 1]


def test_speed_fines_are_emitted_immediately_and_exactly_once(feed):
    for n, time_s in enumerate([5000, 0], start=1):
        with feed.job() as job:
            detection.start_speed_fines(job, feed.reports())
            feed.send(
                job,
                [
                    make_report(time_s, 1, spd=91),
                    make_report(time_s, 2, spd=91, lane=None),
                ],
            )
        assert feed.result("speedfines").total() == n


def test_window_accepts_reports_until_watermark_reaches_window_end(feed):
    with feed.job() as job:
        detection.start_accidents(job, feed.reports())
        feed.send(
            job,
            stop(1, [0, 30, 60]) + stop(2, [0, 30, 60]) + make_heartbeat(119),
            stop(1, [90]),
        )
        assert feed.result("accidents") == to_multiset([])
        feed.send(job, make_heartbeat(120))
        assert feed.result("accidents") == to_multiset([golden.make_alert(1, 0, 90)])
        feed.send(job, stop(2, [90]) + stop(3, [0, 30, 60, 90]) + make_heartbeat(9000))
        assert feed.result("accidents") == to_multiset([golden.make_alert(1, 0, 90)])
        assert count_state_rows(job.queries[0]) == 4


def test_window_size_slide_and_allowed_lateness_are_configurable(feed):
    rule = StopRule(window_s=14, slide_s=7, n_reports=2, lateness_s=100)
    with feed.job() as job:
        detection.start_accidents(job, feed.reports(), rule)
        feed.send(
            job,
            stop(1, [0]) + stop(2, [1, 14]) + make_heartbeat(113),
            stop(1, [13]) + make_heartbeat(500),
        )
    assert feed.result("accidents") == to_multiset([golden.make_alert(1, 0, 13)])


def test_restarting_finished_job_warns_and_leaves_output_unchanged(feed):
    with feed.job() as job:
        detection.start_accidents(job, feed.reports())
        feed.send(job, stop(1, [0, 30, 60, 90]))
        job.finish()
    with feed.job() as job, pytest.warns(UserWarning, match="has ended"):
        detection.start_accidents(job, feed.reports())
        job.finish()
    assert feed.result("accidents") == to_multiset([golden.make_alert(1, 0, 90)])


def test_session_accepts_late_reports_until_non_corridor_traffic_advances_watermark(
    feed,
):
    trip = make_crossing(1, 900)[:30]
    with feed.job() as job:
        detection.start_avg_speed_fines(job, feed.reports())
        feed.send(job, trip[:-1] + make_heartbeat(929), trip[-1:] + make_heartbeat(959))
        assert feed.result("avgspeedfines") == to_multiset([])
        feed.send(job, make_heartbeat(960))
        assert feed.result("avgspeedfines") == to_multiset([EXPECTED_FINE])
        assert count_state_rows(job.queries[0]) == 0


def test_ingest_deduplicates_across_restarts_and_evicts_expired_state(spark, feed):
    line = make_report(0, 1).line()
    batches = [
        [
            (0, "a", 0, line),
            (1, "a", 0, make_report(1, 1).line()),
            (2, "a", 600, make_report(600, 1).line()),
        ],
        [
            (3, "b", 600, f"+{line},,"),
            (4, "b", 600, make_report(0, 2).line()),
            (5, "b", 601, line),
        ],
        [(6, "c", 5000, None), (7, "c", 5000, make_report(5000, 1).line())],
    ]
    for rows in batches:
        with feed.job() as job:
            table = ingest.start_ingest(
                job, read_table_stream(spark, feed.inbox, "report_lines")
            )
            feed.send(job, rows, table="report_lines")
    ingested_df = table.appended().select("time_s", "vid")
    assert to_multiset(ingested_df) == to_multiset(
        [(0, 1), (600, 1), (0, 2), (5000, 1)]
    )
    quarantined_df = job.table("quarantine").select("line_id", "verdict")
    assert to_multiset(quarantined_df) == to_multiset(
        [(1, "untimely"), (5, "untimely"), (6, "arity")]
    )
    assert count_state_rows(job.queries[-1]) == 1


def test_late_reports_watermark_persists_across_restarts(feed):
    late = [make_report(time_s, 1, seg=52, received_s=101) for time_s in (40, 41, 100)]
    for rows in (make_heartbeat(100) + [make_report(0, 2, received_s=100)], late):
        with feed.job() as job:
            table = lateness.start_late_reports(job, feed.reports())
            feed.send(job, rows)
    assert to_multiset(
        table.history().drop("vid", "xway", "seg", "received_s", "version")
    ) == to_multiset([(40, 100, 60, 2, True), (41, 100, 59, 2, False)])


def test_provisional_fines_are_stored_then_revised_or_retracted(feed):
    trips = [row for vid in (1, 2, 3) for row in make_crossing(vid, 900)[:29]]
    with feed.job() as job:
        fines = lateness.start_avg_speed_revisions(job, feed.reports())
        feed.send(job, trips + make_heartbeat(910))
        assert to_multiset(fines.rows().select("vid", "time2")) == to_multiset(
            [(1, 840), (2, 840), (3, 840)]
        )
    further = make_report(870, 1, 300660)
    slower = make_report(870, 2, 295700)
    too_late = make_report(850, 3, 295700)
    with feed.job() as job:
        fines = lateness.start_avg_speed_revisions(job, feed.reports())
        feed.send(
            job, [row._replace(received_s=911) for row in (further, slower, too_late)]
        )
    assert to_multiset(fines.rows().select("vid", "time2")) == to_multiset(
        [(1, 870), (3, 840)]
    )
    assert to_multiset(
        lateness.get_progress_table(job, "revised_fines").read(1)
    ) == to_multiset([(910, 3, 1, 91, 1)])


@pytest.mark.parametrize("cuts", [[], [30, 31]])
def test_late_report_refires_session_regardless_of_batch_boundaries(feed, cuts):
    trip = make_crossing(1, 900)[:30]
    arrivals = [
        *trip[:29],
        *make_heartbeat(875),
        trip[29]._replace(received_s=880),
        *make_heartbeat(910),
        trip[29]._replace(received_s=911),
        trip[28]._replace(received_s=912),
    ]
    with feed.job() as job:
        log = firings.start_firing_log(job, feed.reports())
        feed.send(
            job, *[arrivals[start:end] for start, end in zip([0, *cuts], [*cuts, None])]
        )
    assert to_multiset(log.appended()) == to_multiset(
        [
            (*EXPECTED_EARLY_FINE, 1, 870),
            (*EXPECTED_FINE, 2, 900),
            (*EXPECTED_FINE, 3, 910),
        ]
    )


def test_late_report_updates_counts_but_not_vehicle_position(feed):
    for row in (
        make_report(60, 1, 54000),
        make_report(30, 1, 53000, spd=95, received_s=70),
    ):
        with feed.job() as job:
            table = vehicles.start_vehicle_state(job, feed.reports())
            feed.send(job, [row])
    assert to_multiset(table.rows()) == to_multiset(
        [(1, 60, 65, 1, 1, 0, 10, 54000, 2, 1)]
    )


def test_batch_retry_is_idempotent(feed, monkeypatch):
    original_upsert = vehicles.VehicleTable.upsert

    def crash_after_upsert(*args):
        original_upsert(*args)
        raise OSError("crashed")

    with monkeypatch.context() as patch, feed.job() as job:
        patch.setattr(vehicles.VehicleTable, "upsert", crash_after_upsert)
        vehicles.start_vehicle_state(job, feed.reports())
        with pytest.raises(StreamingQueryException, match="crashed"):
            feed.send(job, [make_report(0, 1)])
    with feed.job() as job:
        table = vehicles.start_vehicle_state(job, feed.reports())
        feed.send(job, [make_report(30, 1)])
    assert to_multiset(table.rows().select("time_s", "n_reports")) == to_multiset(
        [(30, 2)]
    )


def test_repeat_speeders_job_applies_alert_cooldown_and_evicts_expired_state(feed):
    def make_speeding_reports(vid, times):
        return [make_report(time_s, vid, spd=95) for time_s in times]

    batches = [
        make_speeding_reports(1, [0, 0, 10, 20, 30])
        + make_speeding_reports(2, [0, 10, 20, 30]),
        make_speeding_reports(1, [30, 40, 50, *range(1835, 1842)])
        + make_speeding_reports(2, [30, 600]),
    ]
    for rows in batches:
        with feed.job() as job:
            vehicles.start_repeat_speeders(job, feed.reports())
            feed.send(job, rows)
    assert to_multiset(job.table("repeat_speeders")) == to_multiset(
        [(1, 40, 1, 5), (1, 1840, 2, 6)]
    )
    assert count_state_rows(job.queries[-1]) == 1


@pytest.mark.parametrize(
    "start, kept",
    [
        (lateness.start_late_reports, {"progress/late_reports": [2, 3]}),
        (
            vehicles.start_repeat_speeders,
            {"state/repeat_speeders": [2, 3], "repeat_offences": []},
        ),
    ],
)
def test_old_versions_of_internal_tables_are_deleted(spark, feed, start, kept):
    with feed.job() as job:
        start(job, feed.reports())
        for time_s in range(4):
            feed.send(job, [make_report(time_s, 1, spd=95)])
    assert {
        name: files.list_partition_values(spark, job.path(name), "version")
        for name in kept
    } == kept
