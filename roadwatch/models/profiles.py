"""Aggregate driving behaviour features per vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import wide
from roadwatch.functions.road import is_cruising, is_speeding

PROFILE_FEATURES = ("mean_spd", "sd_spd", "speeding_share", "mean_lane")

MIN_REPORTS = 20


def build_driving_profiles(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute profile features and any `extra_aggs` for vehicles with enough cruising reports."""
    return (
        reports.filter(is_cruising())
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_reports"),
            F.avg("spd").alias("mean_spd"),
            exact_stddev(F.col("spd")).alias("sd_spd"),
            F.avg(wide(is_speeding())).alias("speeding_share"),
            F.avg("lane").alias("mean_lane"),
            *extra_aggs,
        )
        .filter(F.col("n_reports") >= MIN_REPORTS)
        .drop("n_reports")
    )


def exact_stddev(value: Column) -> Column:
    """Compute the population standard deviation of a column of small integers.

    Uses integer sums, so unlike `stddev_pop` the result does not depend on row order.
    """
    aggs = F.count(value), F.sum(value), F.sum(value * value)
    n, total, sum_squares = (agg.cast("decimal(18,0)") for agg in aggs)
    return F.try_divide(F.sqrt(n * sum_squares - total * total), n)
