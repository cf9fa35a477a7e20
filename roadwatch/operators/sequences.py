"""Operators on consecutive reports that avoid sorting a vehicle's full history in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_buckets, floor_div, wide
from roadwatch.functions.timeline import HOUR_S, elapsed_seconds

# A report's payload columns, excluding the vehicle ID and timestamps.
READING_COLUMNS = ("spd", "xway", "lane", "dir", "seg", "pos")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report received per vehicle and second, breaking ties by smallest reading."""
    earliest = F.min(F.struct("received_s", *READING_COLUMNS)).alias("report")
    return (
        reports.groupBy("vid", "time_s")
        .agg(earliest)
        .select("time_s", "vid", "report.*")
    )


def with_next_row(
    df: DataFrame, max_gap_s: int, then_by: Sequence[str] = (), block_s: int = HOUR_S
) -> DataFrame:
    """Add the vehicle's next row as struct `next`, and the gap to it in seconds as `step_s`.

    Both are null if no row follows within `max_gap_s`. Rows with the same `vid`, `time_s` and
    `then_by` must be exact duplicates and are treated as consecutive. Rows are partitioned by
    vehicle and time block, with each block overlapping the start of the next, so partition size
    depends on the block length rather than traffic volume.
    """
    block_window = Window.partitionBy("vid", "block").orderBy("time_s", *then_by)
    step_s = elapsed_seconds("time_s", "next.time_s")
    return (
        df.withColumn(
            "block", explode_buckets(wide("time_s") - max_gap_s, "time_s", block_s)
        )
        .withColumn("next", F.lead(F.struct(*df.columns)).over(block_window))
        .filter(F.col("block") == floor_div("time_s", block_s))
        .withColumn("next", F.when(step_s <= max_gap_s, F.col("next")))
        .withColumn("step_s", step_s.cast("int"))
        .drop("block")
    )


def carriageway_steps(
    reports: DataFrame, max_gap_s: int, columns: Sequence[str]
) -> DataFrame:
    """Return each vehicle's pairs of consecutive reports on the same highway and direction."""
    deduplicated = deduplicate_reports(reports).select(
        "vid", "time_s", "xway", "dir", *columns
    )
    return with_next_row(deduplicated, max_gap_s).filter(
        "xway = next.xway AND dir = next.dir"
    )


def find_equal_value_runs(
    df: DataFrame, value_col: str, min_length: int, extra_cols: Sequence[str]
) -> DataFrame:
    """Find runs of at least `min_length` (2 or more) consecutive rows with the same `value_col`.

    Rows must be unique by `vid` and `time_s`; time gaps do not break a run. Each run has
    `first_s`, `last_s`, `length`, the value, and the `extra_cols` of its first row.

    Runs are first found within each hour. Only each hour's first and last rows and its runs of two
    or more are then merged across hours.
    """
    hour_window = Window.partitionBy("vid", "block").orderBy("time_s")
    equals_previous = F.lag(value_col).over(hour_window) == F.col(value_col)
    equals_next = F.lead(value_col).over(hour_window) == F.col(value_col)
    partial_runs = (
        df.withColumn("block", floor_div("time_s", HOUR_S))
        .withColumns({"as_before": equals_previous, "as_after": equals_next})
        .filter("as_before IS NOT FALSE OR as_after IS NOT FALSE")
        .withColumn("piece", F.count_if(~F.col("as_before")).over(hour_window))
        .groupBy("vid", "block", "piece", value_col)
        .agg(
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
            F.count("*").alias("length"),
            *[F.min_by(name, "time_s").alias(name) for name in extra_cols],
        )
    )
    vehicle_window = Window.partitionBy("vid").orderBy("first_s")
    is_run_start = (F.col("piece") > 0) | (
        F.lag(value_col).over(vehicle_window) != F.col(value_col)
    )
    return (
        partial_runs.withColumn("run", F.count_if(is_run_start).over(vehicle_window))
        .groupBy("vid", "run", value_col)
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.sum("length").alias("length"),
            *[F.min_by(name, "first_s").alias(name) for name in extra_cols],
        )
        .filter(F.col("length") >= min_length)
    )
