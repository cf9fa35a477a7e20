"""Ingestion of raw lines into typed tables, with line-level or file-level validation.

`lines` have a unique `line_id`, a `file_name`, `received_s` and the `raw_line`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from roadwatch.functions.timeline import event_ts, hour_no
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.schema import (
    INT,
    LONG,
    RECEIVED_REPORT_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    build_schema,
)
from roadwatch.session import run_concurrently
from roadwatch.sources import files
from roadwatch.sources.scratch import checkpoint_to_parquet
from roadwatch.sources.tables import write_table
from roadwatch.sources.text_feed import is_valid, validate_lines, clear_valid_raw_lines
from roadwatch.sources.versioned import VersionedTable

LOADED_REPORT_SCHEMA = build_schema(
    build_schema(line_id=LONG),
    RECEIVED_REPORT_SCHEMA,
    event_ts=TimestampType(),
    hour_no=INT,
)
QUARANTINED_LINE_SCHEMA = build_schema(
    TABLE_SCHEMAS["report_lines"], verdict=TEXT, error=TEXT
)


class LineLoader:
    """Loads each line exactly once into either the `reports` or the `quarantine` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._reports = VersionedTable(
            spark, files.join_path(path, "reports"), LOADED_REPORT_SCHEMA
        )
        self._quarantine = VersionedTable(
            spark, files.join_path(path, "quarantine"), QUARANTINED_LINE_SCHEMA
        )

    def load(self, lines: DataFrame) -> None:
        """Append the lines that are not yet loaded. Rerunning an interrupted load completes it."""
        validated = checkpoint_to_parquet(clear_valid_raw_lines(validate_lines(lines)))
        valid_reports = validated.filter(is_valid()).withColumns(
            {"event_ts": event_ts(), "hour_no": hour_no()}
        )
        loads = [
            partial(add_unseen_lines, self._reports, valid_reports),
            partial(add_unseen_lines, self._quarantine, validated.filter(~is_valid())),
        ]
        run_concurrently(lines.sparkSession, loads)

    def reports(self) -> DataFrame:
        """Return the typed reports; a filter on `hour_no` enables partition pruning."""
        return self._reports.appended()

    def quarantine(self) -> DataFrame:
        """Return the invalid lines, each with its `verdict` and error message."""
        return self._quarantine.appended()


def validate_files(validated: DataFrame) -> DataFrame:
    """Summarise validated lines per file: error counts, the `accepted` flag and the first invalid line."""
    file_stats = validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("verdict") == "arity").alias("n_arity"),
        F.count_if(F.col("verdict") == "field").alias("n_field"),
        F.bool_and(is_valid()).alias("accepted"),
    )
    first_errors = (
        validated.filter(~is_valid())
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("first_bad_line_id"),
            F.min_by("error", "line_id").alias("error"),
        )
    )
    return file_stats.join(first_errors, "file_name", "left")


def load_valid_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load only the files with no invalid lines, and return the validation result for every file.

    Writes the tables `files` (all validation results), `rejected_files` and `reports` to `output_dir`.
    """
    spark = lines.sparkSession
    paths = {
        name: files.join_path(output_dir, name)
        for name in ("files", "rejected_files", "reports")
    }
    files.raise_if_exists(spark, *paths.values())
    validated = checkpoint_to_parquet(clear_valid_raw_lines(validate_lines(lines)))
    file_results = write_table(validate_files(validated), paths["files"])
    rejected_files = write_table(
        file_results.filter("NOT accepted"), paths["rejected_files"]
    )
    accepted_lines = validated.join(
        broadcast_if_small(rejected_files.select("file_name")), "file_name", "anti"
    )
    write_table(
        accepted_lines.select("line_id", "file_name", *RECEIVED_REPORT_SCHEMA.names),
        paths["reports"],
    )
    return file_results


def add_unseen_lines(table: VersionedTable, rows: DataFrame) -> None:
    """Commit the rows whose `line_id` is not yet in the table as its next version."""
    version = table.next_version()
    if version > 0:
        # The range filter lets Parquet min/max statistics skip loads that cannot contain these lines.
        min_line_id, max_line_id = rows.agg(F.min("line_id"), F.max("line_id")).first()
        existing = table.history().filter(
            F.col("line_id").between(min_line_id, max_line_id)
        )
        rows = rows.join(existing.select("line_id"), "line_id", "anti")
    table.commit(version, rows)
