"""Tests for batch job outputs, input validation and failure recovery."""

import pyarrow.parquet as pq
import pytest

from roadwatch.cli import main
from roadwatch.detection.results import run_detections
from roadwatch.jobs.archive import ReportArchive
from roadwatch.jobs.exports import audit_ranges, issue_notices
from roadwatch.jobs.incremental import IncrementalResults
from roadwatch.jobs.ingest import LineLoader, load_valid_files
from roadwatch.jobs.retention import RetainedReports
from roadwatch.jobs.three_reports import run_three_reports
from roadwatch.plans.loading import evidence_retention
from roadwatch.schema import REPORT_SCHEMA, TABLE_SCHEMAS
from roadwatch.sources import files
from roadwatch.sources.csv_files import read_csv, read_results, write_csv
from roadwatch.sources.tables import read_reports
from roadwatch.sources.text_feed import InvalidLineError
from tests import golden
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    make_crossing,
    make_df,
    make_report,
    settings,
    stop,
)

# Synthetic test data, intentionally malformed.
MALFORMED_LINE = "8,2,99,4,x,0,7,8"


def write_feed(path, *extra_lines):
    path.write_text(
        "\n".join([*[row.line() for row in golden.FEED], *extra_lines]) + "\n"
    )
    return str(path)


def create_numbered_lines_df(spark, *lines):
    """Build a DataFrame from (file_name, received_s, raw_line) tuples, with zero-based line IDs."""
    return make_df(
        spark,
        [(n, *line) for n, line in enumerate(lines)],
        TABLE_SCHEMAS["report_lines"],
    )


@pytest.fixture
def crash_at(monkeypatch):
    """Return a function that makes the next publish to a path with the given suffix fail."""
    original_publish = files.publish
    failing_suffixes = []

    def flaky_publish(spark, draft, target):
        if failing_suffixes and target.endswith(failing_suffixes[0]):
            failing_suffixes.clear()
            raise OSError("crashed")
        original_publish(spark, draft, target)

    monkeypatch.setattr(files, "publish", flaky_publish)
    return failing_suffixes.append


def test_three_reports_with_single_file_output(spark, tmp_path):
    output = tmp_path / "out"
    main(
        [
            "run",
            write_feed(tmp_path / "feed.csv", MALFORMED_LINE),
            f"{output}/",
            "--single-file",
        ]
    )
    for name, rows in golden.EXPECTED.items():
        output_lines = (output / f"{name}.csv").read_text().splitlines()
        assert sorted(output_lines) == sorted(",".join(map(str, row)) for row in rows)
    (quarantined,) = spark.read.parquet(str(output / "quarantine")).collect()
    assert (quarantined.raw_line, quarantined.verdict) == (MALFORMED_LINE, "field")
    assert quarantined.file_name.endswith("feed.csv")


def test_three_reports_on_an_empty_feed(spark, tmp_path):
    (tmp_path / "feed.csv").touch()
    run_three_reports(
        spark, str(tmp_path / "feed.csv"), str(tmp_path / "out"), strict=True
    )
    assert all(
        df.isEmpty() for df in read_results(spark, str(tmp_path / "out")).values()
    )


def test_strict_run_reports_invalid_line_and_writes_nothing(spark, tmp_path):
    feed_path = write_feed(tmp_path / "feed.csv", MALFORMED_LINE)
    with pytest.raises(InvalidLineError, match=f"^Invalid field: {MALFORMED_LINE}$"):
        run_three_reports(spark, feed_path, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_run_aborts_if_any_output_exists(spark, tmp_path):
    (tmp_path / "accidents.csv").write_text("earlier")
    with pytest.raises(SystemExit, match="accidents.csv already exists"):
        main(["run", write_feed(tmp_path / "feed.csv"), str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "accidents.csv",
        "feed.csv",
    ]
    assert (tmp_path / "accidents.csv").read_text() == "earlier"


def test_cli_lists_and_runs_queries(spark, data, tmp_path, capsys):
    main(["queries"])
    assert "speeding_hotspots" in capsys.readouterr().out
    main(
        [
            "query",
            "speeding_hotspots",
            str(data / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_cli_jobs_persist_their_output(spark, tmp_path):
    rows = [
        make_report(0, 1, spd=80),
        make_report(3600, 1, spd=80),
        make_report(7200, 2),
    ]
    inputs = {
        "position_reports": rows[:2],
        "report_lines": [(0, "a", 7200, rows[2].line())],
    }
    for name, table_rows in inputs.items():
        pq.write_table(
            make_arrow_table(table_rows, TABLE_SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
        )
    tables = str(tmp_path)

    main(["load", tables, f"{tables}/loaded"])
    assert LineLoader(spark, f"{tables}/loaded").reports().count() == 1
    main(["merge", tables, f"{tables}/archive"])
    assert to_multiset(
        ReportArchive(spark, f"{tables}/archive").reports().drop("action")
    ) == to_multiset(rows)
    main(["update", tables, f"{tables}/results", "--before-hour", "1", "--limit", "70"])
    fines = IncrementalResults(spark, f"{tables}/results").result("speedfines")
    assert to_multiset(fines) == to_multiset([(0, 1, 1, 10, 0, 80)])
    main(["train", "speed_forecast", tables, f"{tables}/model"])
    main(
        [
            "score",
            "speed_forecast",
            tables,
            f"{tables}/model",
            "--output",
            f"{tables}/scored",
        ]
    )
    assert set(
        to_multiset(spark.read.parquet(f"{tables}/scored").select("forecast_spd"))
    ) == {(80.0,)}


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("rows", [[], 2 * [(-5, 2**40, 255, -1, 9, 2, -1, 999999)]])
def test_csv_round_trips_and_is_never_overwritten(spark, tmp_path, rows, single_file):
    path = str(tmp_path / "reports.csv")
    write_csv(make_df(spark, rows, REPORT_SCHEMA), path, single_file)
    with pytest.raises(FileExistsError):
        write_csv(make_df(spark, [], REPORT_SCHEMA), path, single_file)
    assert to_multiset(read_csv(spark, path, REPORT_SCHEMA)) == to_multiset(rows)


def test_reload_appends_only_missing_lines(spark, tmp_path, crash_at):
    lines = [
        ("a", 0, make_report(-1, 1).line()),
        ("a", 0, MALFORMED_LINE),
        ("b", 0, make_report(-1, 1).line()),
    ]
    loader = LineLoader(spark, str(tmp_path))
    crash_at("quarantine/version=0")
    with pytest.raises(OSError, match="crashed"):
        loader.load(create_numbered_lines_df(spark, *lines[:2]))
    for _ in range(2):
        loader.load(
            create_numbered_lines_df(
                spark, *lines, ("b", 0, make_report(3600, 1).line())
            )
        )
    assert to_multiset(loader.reports().select("line_id", "hour_no")) == to_multiset(
        [(0, -1), (2, -1), (3, 1)]
    )
    assert to_multiset(loader.quarantine().drop("error")) == to_multiset(
        [(1, "a", 0, MALFORMED_LINE, "field")]
    )


def test_file_with_any_invalid_line_is_rejected(spark, tmp_path):
    valid_line = make_report(0, 1).line()
    lines = create_numbered_lines_df(
        spark,
        ("a", 0, valid_line),
        ("A", 0, valid_line),
        ("A", 0, MALFORMED_LINE),
        ("A", 0, None),
    )
    load_valid_files(lines, str(tmp_path))
    assert [
        row.line_id for row in spark.read.parquet(f"{tmp_path}/reports").collect()
    ] == [0]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/rejected_files")) == to_multiset(
        [("A", 3, 1, 1, False, 2, f"Invalid field: {MALFORMED_LINE}")]
    )


def test_archive_merge_is_atomic_and_idempotent(spark, tmp_path, crash_at):
    existing = [
        make_report(0, 1),
        make_report(0, 2),
        make_report(0, 3, received_s=9),
        make_report(7200, 1),
    ]
    updated = make_report(0, 1, spd=1, received_s=9)
    inserted = make_report(3600, 4)
    incoming = [
        updated,
        inserted,
        make_report(0, 2, received_s=9),
        make_report(0, 3, spd=1, received_s=9),
    ]
    lines = create_numbered_lines_df(
        spark, *[("a", row.received_s, row.line()) for row in incoming], ("a", 0, "")
    )
    archive = ReportArchive(spark, str(tmp_path))
    archive.create(make_df(spark, existing))

    crash_at("reports/version=1")
    with pytest.raises(OSError, match="crashed"):
        archive.merge(lines)
    assert to_multiset(archive.reports().drop("action")) == to_multiset(existing)

    archive.merge(lines)
    expected = [
        (*updated, "updated"),
        (*inserted, "inserted"),
        *[(*row, "kept") for row in existing[1:]],
    ]
    assert to_multiset(archive.reports()) == to_multiset(expected)
    assert not (tmp_path / "reports" / "version=1" / "hour_no=2").exists()

    archive.merge(lines)
    assert to_multiset(archive.reports()) == to_multiset(
        (*row[:-1], "kept") for row in expected
    )
    assert archive.quarantine().count() == 1


def test_incremental_runs_update_results_and_recover_from_failure(
    spark, tmp_path, crash_at
):
    fast_crossing = make_crossing(1, 900, start_s=2790)
    late_crossing = make_crossing(2, 900)
    late_crossing[10] = late_crossing[10]._replace(received_s=7300)
    retracted_stop = stop(3, [0, 30, 60, 90]) + [
        make_report(45, 3, 1, spd=99, received_s=4000)
    ]
    feed = make_df(
        spark,
        fast_crossing
        + late_crossing
        + retracted_stop
        + stop(4, [3540, 3570, 3600, 3630]),
    )
    results = IncrementalResults(spark, str(tmp_path))

    crash_at("changes/version=1")
    with pytest.raises(OSError, match="crashed"):
        results.catch_up(feed, complete=True)
    assert results.finished_runs() == [0]
    assert to_multiset(results.result("accidents")) == to_multiset(
        [golden.make_alert(3, 0, 90)]
    )
    with pytest.raises(ValueError, match="run 1 must be completed"):
        results.run(5, feed)
    with pytest.raises(ValueError, match="cannot follow"):
        results.run(-1, feed)

    for _ in range(2):
        IncrementalResults(spark, str(tmp_path)).catch_up(feed, complete=True)
    results.run(1, feed)
    changes = results.change_log().select(
        "run_no", "result_name", "vid", "time2", "delta"
    )
    assert to_multiset(changes) == to_multiset(
        [
            (0, "avgspeedfines", 1, 3570, 1),
            (0, "accidents", 3, 90, 1),
            (1, "avgspeedfines", 1, 3570, -1),
            (1, "avgspeedfines", 1, 3660, 1),
            (1, "accidents", 3, 90, -1),
            (1, "accidents", 4, 3630, 1),
            (1, "speedfines", 3, None, 1),
            (2, "avgspeedfines", 2, 870, 1),
        ]
    )
    for name, expected in run_detections(feed).items():
        assert to_multiset(results.result(name)) == to_multiset(expected)


def test_mid_hour_update_loses_no_data(spark, tmp_path):
    speeding_reports = [make_report(time_s, 1, spd=99) for time_s in (10, 2000, 3600)]
    results = IncrementalResults(spark, str(tmp_path))
    for n_reports, complete, expected_count in [
        (1, False, 0),
        (3, False, 2),
        (3, True, 3),
    ]:
        results.catch_up(make_df(spark, speeding_reports[:n_reports]), complete)
        assert results.result("speedfines").count() == expected_count


def test_incremental_run_reads_only_adjacent_hour_partitions(spark, tmp_path):
    results = IncrementalResults(spark, str(tmp_path))
    results.run(0, make_df(spark, make_crossing(1, 900)))
    # Corrupt the old files so that any attempt to read them fails.
    for table in ("reports", "stays"):
        for path in (tmp_path / table).rglob("*.parquet"):
            path.write_text("unreadable")
    results.run(5, make_df(spark, make_crossing(1, 900, start_s=18_000)))
    assert results.result("avgspeedfines").count() == 2


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_byte_order_mark_invalidates_first_line_of_file(spark, tmp_path, ending):
    line = make_report(30, 17, spd=91).line()
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for name, bom in {"marked": "\ufeff", "plain": ""}.items():
        (feed_dir / name).write_bytes((bom + "\n".join([line] * 20) + ending).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        run_three_reports(spark, str(feed_dir), str(tmp_path / "out"))
    assert read_results(spark, str(tmp_path / "out"))["speedfines"].count() == 39
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine").first().raw_line
        == "\ufeff" + line
    )
    with pytest.raises(InvalidLineError, match=f"Invalid field: \ufeff{line}"):
        run_three_reports(spark, str(feed_dir), str(tmp_path / "strict"), strict=True)


def test_purge_retains_evidence_and_recovers_from_failure(spark, tmp_path, crash_at):
    speeding = make_report(0, 1, spd=91)
    fined_crossing = make_crossing(3, 900)
    stopped = stop(2, [910, 940, 970, 1000])
    expired = [
        make_report(999, 1),
        make_report(0, 2),
        *stop(4, [0, 30, 60]),
        *make_crossing(5, 800),
    ]
    feed = [
        speeding,
        speeding,
        *stopped,
        *fined_crossing,
        *expired,
        make_report(1000, 1),
    ]
    retained = RetainedReports(spark, str(tmp_path))
    retained.create(make_df(spark, feed))
    crash_at("version=1")
    with pytest.raises(OSError, match="crashed"):
        retained.purge(1000)
    assert retained.reports().count() == len(feed)

    expected = [(*speeding, True, False, False)] * 2 + [
        (*make_report(1000, 1), False, False, False)
    ]
    expected += [(*row, False, True, False) for row in stopped]
    expected += [(*row, False, False, True) for row in fined_crossing[:30]]
    for _ in range(2):
        assert retained.purge(1000) == []
        assert to_multiset(retained.reports()) == to_multiset(expected)
        assert [path.name for path in tmp_path.iterdir()] == ["version=1"]
    assert RetainedReports(spark, str(tmp_path)).purge(2000) == [
        f"{tmp_path}/version=1"
    ]


def test_cli_purge_prints_paths_pending_removal(spark, tmp_path, capsys):
    rows = [make_report(0, 1, spd=91), make_report(0, 2), make_report(50, 2, 54000)]
    pq.write_table(make_arrow_table(rows), tmp_path / "position_reports.parquet")
    for cutoff_s in ("10", "100"):
        main(["purge", str(tmp_path), f"{tmp_path}/kept", "--before", cutoff_s])
    assert RetainedReports(spark, f"{tmp_path}/kept").reports().count() == 1
    assert (
        capsys.readouterr().out.strip().endswith(f"remove: {tmp_path}/kept/version=1")
    )


def test_all_detections_are_reproducible_after_purge(spark, rough_tables):
    reports = read_reports(spark, rough_tables)
    retained = evidence_retention(spark, rough_tables)
    assert retained.count() < reports.count()
    for name, detections in run_detections(reports).items():
        assert to_multiset(detections) <= to_multiset(run_detections(retained)[name])


def test_notices_without_registered_keeper_are_written_separately(spark, tmp_path):
    feed = make_df(spark, [make_report(100, vid, spd=95) for vid in (1, 1, 2, 3)])
    # Keeper IDs and plates are synthetic.
    registrations = [
        (1, 1, 0, 7, "X", "car"),
        (2, 2, 0, 8, "Y", "car"),
        (3, 2, 100, None, None, None),
    ]
    notices = issue_notices(
        feed,
        make_df(spark, registrations, TABLE_SCHEMAS["registrations"]),
        str(tmp_path),
    )
    assert to_multiset(notices.select("vid", "keeper_id")) == to_multiset(
        [(1, 7), (2, None), (3, None)]
    )
    unaddressed = spark.read.parquet(f"{tmp_path}/unaddressed")
    assert to_multiset(unaddressed.select("vid", "registration_id")) == to_multiset(
        [(2, 3), (3, None)]
    )


def test_invalid_rows_are_written_with_their_failed_checks(spark, tmp_path):
    rows = [
        make_report(0, 1),
        make_report(0, 2, -1, seg=0),
        make_report(0, 3, spd=101, xway=None),
    ]
    audit_ranges(make_df(spark, rows), str(tmp_path))
    invalid_rows = spark.read.parquet(f"{tmp_path}/faulty_reports").collect()
    faults_by_vid = {row.vid: row.faults for row in invalid_rows}
    assert faults_by_vid == {2: ["pos", "seg_pos"], 3: ["null_field", "spd"]}
