"""Multiset operations on DataFrames, where duplicate rows are tracked by count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEAT_CHUNK = 100_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum `delta` over otherwise identical rows and drop those that net to zero."""
    columns = [name for name in changes.columns if name != "delta"]
    return (
        changes.groupBy(*columns)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose count changed, with `delta` as new count minus old count."""
    return net_changes(
        union_by_name(
            old.withColumn("delta", F.lit(-1)), new.withColumn("delta", F.lit(1))
        )
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in chunks to avoid building huge arrays."""
    remaining_count = F.explode(F.sequence(count_col, F.lit(1), F.lit(-REPEAT_CHUNK)))
    index_in_chunk = F.explode(
        F.sequence(F.lit(1), F.least("still_owed", F.lit(REPEAT_CHUNK)))
    )
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("still_owed", remaining_count)
        .withColumn("in_chunk", index_in_chunk)
        .drop("still_owed", "in_chunk")
    )
