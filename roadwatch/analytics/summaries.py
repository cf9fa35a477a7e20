"""Compact summaries of large groups: sketches, percentiles and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.road import is_cruising
from roadwatch.functions.timeline import hour_no
from roadwatch.operators.ranks import histogram, percentile
from roadwatch.schema import CARRIAGEWAY_KEYS, SEGMENT_KEYS, SPEED_FINE_SCHEMA

# 2^14 registers: 8 kB per sketch and a standard error under 1%.
SKETCH_PRECISION = 14


def build_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Count reports and build a HyperLogLog sketch of vehicle IDs per highway and hour."""
    return reports.groupBy("xway", hour_no().alias("hour_no")).agg(
        F.count("*").alias("n_reports"),
        F.hll_sketch_agg("vid", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts per highway and hour, per highway, per hour and overall."""
    aggregates = [
        F.zeroifnull(F.sum("n_reports")).alias("n_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("n_vehicles"),
    ]
    groups = sketches.groupingSets(
        [["xway", "hour_no"], ["xway"], ["hour_no"]], "xway", "hour_no"
    )
    return groups.agg(*aggregates).unionByName(
        sketches.agg(*aggregates), allowMissingColumns=True
    )


def compute_speed_percentiles(
    reports: DataFrame, percents: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute cruising speed percentiles for each segment.

    Speeds have only 100 distinct values, so an exact histogram is smaller than a quantile sketch.
    """
    percentile_columns = [
        percentile(percent).alias(f"p{percent}_spd") for percent in percents
    ]
    return (
        histogram(reports.filter(is_cruising()), SEGMENT_KEYS, F.col("spd"))
        .groupBy(*SEGMENT_KEYS)
        .agg(F.sum("n").alias("n_reports"), *percentile_columns)
    )


def find_frequent_speeders(fines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find vehicles that account for at least `min_share` of a highway's speed fines.

    Uses a fixed-size frequent-items sketch instead of exact per-vehicle counts. The sketch is sized
    for an error under 10% of `min_share`, and the cutoff is 75% of `min_share` to avoid false
    negatives. Vehicles slightly below `min_share` may therefore also be returned.
    """
    heavy_hitters = F.call_function(
        "approx_top_k",
        F.col("vid"),
        F.lit(int(2 / min_share)),
        F.lit(int(30 / min_share)),
    )
    return (
        fines.groupBy("xway")
        .agg(heavy_hitters.alias("leaders"), F.count("*").alias("highway_fines"))
        .select("xway", F.inline("leaders").alias("vid", "est_fines"), "highway_fines")
        .filter(F.col("est_fines") >= 0.75 * min_share * F.col("highway_fines"))
    )


def sample_fines_for_audit(
    fines: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a uniform sample of `sample_size` distinct speed fines from each carriageway.

    Selects the fines with the lowest seeded hashes, so the result is independent of row order and
    partitioning, and each task only emits its local top `sample_size` rows per carriageway.
    """
    distinct_fines = fines.distinct()
    row_hash = F.xxhash64(F.lit(seed), *SPEED_FINE_SCHEMA.names)
    sample_window = Window.partitionBy(*CARRIAGEWAY_KEYS).orderBy(
        row_hash, *SPEED_FINE_SCHEMA.names
    )
    fine_counts = distinct_fines.groupBy(*CARRIAGEWAY_KEYS).agg(
        F.count("*").alias("n_fines")
    )
    return (
        distinct_fines.withColumn("draw_no", F.row_number().over(sample_window))
        .filter(F.col("draw_no") <= sample_size)
        .join(fine_counts, list(CARRIAGEWAY_KEYS))
        .select(*CARRIAGEWAY_KEYS, "draw_no", "n_fines", "time_s", "vid", "seg", "spd")
    )
