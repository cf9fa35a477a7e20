"""End-to-end batch job that reads a text feed and writes the three results as CSV."""

from functools import partial

from pyspark.sql import SparkSession

from roadwatch.detection.results import run_detections
from roadwatch.rules import Rules
from roadwatch.schema import REPORT_SCHEMA, RESULT_SCHEMAS
from roadwatch.session import run_concurrently
from roadwatch.sources import files
from roadwatch.sources.csv_files import result_path, write_csv
from roadwatch.sources.scratch import checkpoint_to_parquet
from roadwatch.sources.tables import write_table
from roadwatch.sources.text_feed import (
    InvalidLineError,
    is_valid,
    validate_lines,
    read_lines,
    clear_valid_raw_lines,
)


def run_three_reports(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    rules: Rules = Rules(),
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write `speedfines.csv`, `accidents.csv` and `avgspeedfines.csv` for a feed into `output`.

    `feed` is a text file or a folder of them, and is parsed once for all three results. Invalid
    lines go to the Parquet table `quarantine`; with `strict` they raise `InvalidLineError`. That
    error, like the `FileExistsError` for a target that is taken, comes before any output.
    """
    quarantine_path = files.join_path(output_dir, "quarantine")
    files.raise_if_exists(
        spark,
        *[result_path(output_dir, name) for name in RESULT_SCHEMAS],
        quarantine_path,
    )

    validated = checkpoint_to_parquet(
        clear_valid_raw_lines(validate_lines(read_lines(spark, feed_path)))
    )
    invalid = validated.filter(~is_valid()).drop(*REPORT_SCHEMA.names)
    if strict and (first_invalid := invalid.first()):
        raise InvalidLineError(first_invalid.error)

    results = run_detections(validated.filter(is_valid()), rules)
    writes = [
        partial(write_csv, df, result_path(output_dir, name), single_file)
        for name, df in results.items()
    ]
    run_concurrently(spark, [*writes, partial(write_table, invalid, quarantine_path)])
