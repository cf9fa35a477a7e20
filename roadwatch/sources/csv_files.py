"""Read and write headerless CSV, the format of the feed and the three results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadwatch.schema import RESULT_SCHEMAS
from roadwatch.sources import files


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the rows as CSV to `path`, which must not already exist.

    By default, `path` is a directory of part files written in parallel. With `single_file` it is
    one file. Only the final write then runs in a single task, so use it for small results.
    """
    spark = rows.sparkSession
    files.raise_if_exists(spark, path)
    if not single_file:
        rows.write.csv(path)
        return
    with files.draft_of(spark, path) as staging_path:
        rows.repartition(1).write.csv(staging_path)
        (part_file,) = files.list_dir(spark, staging_path, "part-")
        files.publish(spark, files.join_path(staging_path, part_file), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted CSV by column position. Use `text_feed.validate_lines` for untrusted input."""
    return spark.read.csv(path, schema=schema, mode="FAILFAST")


def result_path(output_dir: str, name: str) -> str:
    """Return the path of the result `name` in `output_dir`."""
    return files.join_path(output_dir, f"{name}.csv")


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the three results written to `output_dir` by a batch or streaming job."""
    return read_csv(spark, result_path(output_dir, name), RESULT_SCHEMAS[name])


def read_results(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read all three results from `output_dir`, keyed by name."""
    return {name: read_result(spark, output_dir, name) for name in RESULT_SCHEMAS}
