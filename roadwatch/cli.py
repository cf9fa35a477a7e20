"""The command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from operator import attrgetter

from pyspark.sql import DataFrame

from roadwatch.functions.timeline import HOUR_S
from roadwatch.jobs.archive import ReportArchive
from roadwatch.jobs.incremental import IncrementalResults
from roadwatch.jobs.ingest import LineLoader, load_valid_files
from roadwatch.jobs.learners import MODEL_SPECS
from roadwatch.jobs.retention import RetainedReports
from roadwatch.jobs.three_reports import run_three_reports
from roadwatch.plans.catalog import QUERIES
from roadwatch.rules import SPEED_LIMIT_MPH, Corridor, Rules
from roadwatch.session import STREAMING_SPARK_CONF, start_session
from roadwatch.sources.tables import (
    read_reports,
    read_table,
    read_reports_stream,
    read_table_stream,
    write_table,
)
from roadwatch.sources.text_feed import InvalidLineError
from roadwatch.streaming import (
    detection,
    firings,
    incidents,
    ingest,
    lateness,
    vehicles,
)
from roadwatch.streaming.job import LiveJob

# The live jobs that follow typed position reports, each with how it gets its part of the rules.
REPORT_JOBS = {
    "speed_fines": (detection.start_speed_fines, attrgetter("limit_mph")),
    "accidents": (detection.start_accidents, attrgetter("stop")),
    "avg_speed_fines": (detection.start_avg_speed_fines, attrgetter("corridor")),
    "late_reports": (lateness.start_late_reports, lambda rules: rules),
    "avg_speed_revisions": (lateness.start_avg_speed_revisions, attrgetter("corridor")),
    "firing_log": (firings.start_firing_log, attrgetter("corridor")),
    "vehicle_state": (vehicles.start_vehicle_state, attrgetter("limit_mph")),
    "repeat_speeders": (
        vehicles.start_repeat_speeders,
        lambda rules: vehicles.RepeatRule(rules.limit_mph),
    ),
    "congestion_alerts": (incidents.start_congestion_alerts,),
    "accident_lifecycle": (incidents.start_accident_lifecycle, attrgetter("stop")),
    "accident_warnings": (incidents.start_accident_warnings, attrgetter("stop")),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (FileExistsError, InvalidLineError) as error:
        raise SystemExit(f"roadwatch: {error}") from error


def run(options: Namespace) -> None:
    """Write the three results for a complete text feed."""
    spark, rules = start_session(), _rules(options)
    run_three_reports(
        spark, options.feed, options.output, rules, options.strict, options.single_file
    )


def watch(options: Namespace) -> None:
    """Append to the three results as text files appear."""
    with _run_live_job(options) as job:
        rules = _rules(options)
        detection.start_three_reports(
            job, options.inbox, rules, options.strict, options.max_files
        )


def live(options: Namespace) -> None:
    """Run one live job on Parquet files of position reports."""
    with _run_live_job(options) as job:
        start, *parts = REPORT_JOBS[options.job]
        reports = read_reports_stream(job.spark, options.inbox, options.max_files)
        start(job, reports, *(part(_rules(options)) for part in parts))


def land(options: Namespace) -> None:
    """Land Parquet files of report lines in a typed table as they appear."""
    with _run_live_job(options) as job:
        lines = read_table_stream(
            job.spark, options.inbox, "report_lines", options.max_files
        )
        ingest.start_ingest(job, lines)


def load(options: Namespace) -> None:
    """Load the report lines into a typed table and set the invalid ones aside."""
    spark = start_session()
    lines = read_table(spark, options.tables, "report_lines")
    if options.whole_files:
        load_valid_files(lines, options.output)
    else:
        LineLoader(spark, options.output).load(lines)


def merge(options: Namespace) -> None:
    """Upsert the report lines into the archive, creating it from the position reports if new."""
    spark = start_session()
    archive = ReportArchive(spark, options.output)
    archive.create(read_reports(spark, options.tables))
    archive.merge(read_table(spark, options.tables, "report_lines"))


def update(options: Namespace) -> None:
    """Bring the three stored results up to date with the hours that have ended since."""
    spark = start_session()
    reports = read_reports(spark, options.tables)
    if options.before_hour is not None:
        reports = reports.filter(reports.received_s < options.before_hour * HOUR_S)
    complete = options.complete or options.before_hour is not None
    IncrementalResults(spark, options.output, _rules(options)).catch_up(
        reports, complete
    )


def purge(options: Namespace) -> None:
    """Drop old reports that are no evidence from a table, made from the position reports if new."""
    spark = start_session()
    retained = RetainedReports(spark, options.output, _rules(options))
    retained.create(read_reports(spark, options.tables))
    for folder in retained.purge(options.before):
        print(f"written by an earlier run, so left for you to remove: {folder}")


def train(options: Namespace) -> None:
    """Train a model on the tables and save it."""
    MODEL_SPECS[options.model].train_and_keep(
        start_session(), options.tables, options.saved
    )


def score(options: Namespace) -> None:
    """Apply a saved model to the tables."""
    learner = MODEL_SPECS[options.model]
    _write_or_show(
        learner.score_with_kept(start_session(), options.tables, options.saved), options
    )


def query(options: Namespace) -> None:
    """Run a ready-made query on the tables."""
    _write_or_show(QUERIES[options.name](start_session(), options.tables), options)


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:30}{function.__doc__}")


def _rules(options: Namespace) -> Rules:
    return Rules(
        options.limit, corridor=Corridor(*options.corridor, options.average_limit)
    )


@contextmanager
def _run_live_job(options: Namespace) -> Iterator[LiveJob]:
    trigger_s = options.every if options.until == "stopped" else 0
    with LiveJob(
        start_session(settings=STREAMING_SPARK_CONF), options.output, trigger_s
    ) as job:
        yield job
        {"stopped": job.wait, "idle": job.drain, "end": job.finish}[options.until]()


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        write_table(rows, options.output)
    else:
        rows.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="roadwatch", description="Highway enforcement and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers: dict[Callable, ArgumentParser] = {}
    streaming = [watch, live, land]
    storing = [load, merge, update, purge]
    for command in (run, *streaming, *storing, train, score, query, queries):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(command=command)

    def add(commands: list[Callable], name: str, **details) -> None:
        for command in commands:
            parsers[command].add_argument(name, **details)

    with_rules = [run, watch, live, update, purge]
    add([live], "job", choices=REPORT_JOBS, metavar="job", help=", ".join(REPORT_JOBS))
    add([train, score], "model", choices=MODEL_SPECS)
    add(
        [query],
        "name",
        choices=QUERIES,
        metavar="name",
        help="see the command 'queries'",
    )
    add(
        [run],
        "feed",
        help="a text file with one position report per line, or a folder of them",
    )
    add(streaming, "inbox", help="the folder in which new files appear")
    add([*storing, train, score, query], "tables", help="a folder of Parquet tables")
    add([run, *streaming, *storing], "output", help="the folder that the job writes to")
    add([train, score], "saved", help="the folder of the trained model")

    add([run, watch], "--strict", action="store_true", help="fail at an invalid line")
    add(
        [run],
        "--single-file",
        action="store_true",
        help="write one plain file per result",
    )
    add(
        [load],
        "--whole-files",
        action="store_true",
        help="reject a file for one invalid line",
    )
    add(
        [update],
        "--before-hour",
        type=int,
        metavar="N",
        help="the hour that is still arriving",
    )
    add(
        [update],
        "--complete",
        action="store_true",
        help="the newest hour has ended too",
    )
    add(
        [purge],
        "--before",
        type=int,
        required=True,
        metavar="SECOND",
        help="first time to keep",
    )
    add(
        [score, query],
        "--output",
        help="write a Parquet table here instead of showing some rows",
    )
    add(with_rules, "--limit", type=int, default=SPEED_LIMIT_MPH, metavar="MPH")
    add(
        with_rules,
        "--average-limit",
        type=int,
        default=Corridor.limit_mph,
        metavar="MPH",
    )
    segments = (Corridor.seg_lo, Corridor.seg_hi)
    add(
        with_rules,
        "--corridor",
        type=int,
        nargs=2,
        default=segments,
        metavar=("FIRST", "LAST"),
    )
    add(
        streaming,
        "--every",
        type=int,
        default=10,
        metavar="SECONDS",
        help="time between batches",
    )
    add(streaming, "--max-files", type=int, metavar="N", help="most files in one batch")
    add(
        streaming,
        "--until",
        choices=["stopped", "idle", "end"],
        default="stopped",
        help="'idle' pauses once the files so far are done; 'end' also closes the feed for good",
    )
    return parser
