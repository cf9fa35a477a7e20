"""Intermediate data, kept where it outlives any executor: under `spark.checkpoint.dir`."""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadwatch.sources import files


def make_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return files.make_temp_dir(spark, _get_checkpoint_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Intended for reduced data that is reused."""
    spark = df.sparkSession
    checkpoint_dir = files.qualify_path(spark, _get_checkpoint_dir(spark))
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(checkpoint_dir):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet to allow column pruning and predicate pushdown on large data."""
    path = files.join_path(make_scratch_dir(df.sparkSession), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = files.make_temp_dir(spark, Path(tempfile.gettempdir()).as_uri())
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()
