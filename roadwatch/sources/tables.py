"""Batch and streaming access to Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadwatch.schema import TABLE_SCHEMAS
from roadwatch.sources import files


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.join_path(tables_dir, f"{name}.parquet")
    )


def complete(reports: DataFrame) -> DataFrame:
    """Drop reports with any null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reports.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in reports.columns)
    )


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `position_reports` table, dropping rows with nulls."""
    return complete(read_table(spark, tables_dir, "position_reports"))


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively and reads the oldest first.

    `max_files` limits each micro-batch so that a backlog is not loaded into state all at once.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of table `name`."""
    return (
        file_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS[name])
        .parquet(input_dir)
    )


def read_reports_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream position reports from `input_dir`, dropping rows with nulls."""
    return complete(read_table_stream(spark, input_dir, "position_reports", max_files))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new Parquet table and read it back. `path` must not already exist."""
    files.raise_if_exists(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
