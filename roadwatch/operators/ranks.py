"""Exact ranks and percentiles computed from histograms, so only distinct values are sorted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.joins import broadcast_if_small


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the count `n`, cumulative count `up_to` and per-key `total` for each key and `value`."""
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(cumulative_window),
                "total": F.sum("n").over(total_window),
            }
        )
    )


def percentile(percent: int) -> Column:
    """Aggregate a histogram to its nearest-rank percentile, at rank ceil(percent * total / 100)."""
    return _min_value_where(F.col("up_to") * 100 >= F.col("total") * percent)


def median() -> Column:
    """Aggregate a histogram to its median, averaging the two middle values for an even count."""
    return (percentile(50) + _min_value_where(F.col("up_to") * 2 > F.col("total"))) / 2


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add `rank_no`: 1 plus the number of rows with a greater `count_col`.

    The distinct counts are ranked in a single task. Their cardinality is low, since k distinct
    counts sum to at least k(k-1)/2: a total of one trillion allows fewer than 1.5 million.
    """
    rank_no = F.col("total") - F.col("up_to") + 1
    ranks = histogram(df, [], F.col(count_col)).select(
        F.col("value").alias(count_col), rank_no.alias("rank_no")
    )
    return df.join(broadcast_if_small(ranks), count_col)


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
