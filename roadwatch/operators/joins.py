"""Range and as-of joins, implemented as equi-joins on buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from roadwatch.functions.numbers import (
    Operand,
    explode_buckets,
    explode_literals,
    floor_div,
    wide,
)
from roadwatch.operators.multisets import union_by_name
from roadwatch.sources.scratch import checkpoint

BROADCAST_LIMIT_KEY = "spark.roadwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

AS_OF_BLOCK_S = 2000

# Size budget for one 64-bit Bloom filter word stored as a row of a broadcast table.
BLOOM_WORD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its estimated size is within the limit.

    Without the hint, Spark only detects that a derived table is small after shuffling the other
    side of the join. Larger tables are returned without a hint and use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    checkpointed = checkpoint(df)
    return (
        F.broadcast(checkpointed) if _is_broadcastable(checkpointed) else checkpointed
    )


def with_may_match(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `may_match`, which is false only if the row's join keys are absent from `lookup`.

    The integer keys of `lookup` are hashed into a fixed-size Bloom filter that fits the broadcast
    limit, so `df` is not shuffled. More keys only increase the false positive rate.
    """
    n_words = _broadcast_limit(df) // BLOOM_WORD_BYTES
    integer_keys = [
        wide(key)
        for key in keys
        if all(
            isinstance(side.schema[key].dataType, IntegralType) for side in (df, lookup)
        )
    ]
    if n_words < 1 or not integer_keys:
        return df.withColumn("may_match", F.lit(True))
    key_hash = F.xxhash64(*integer_keys)
    word_index = F.pmod(key_hash, F.lit(n_words))
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", wide(1), F.shiftrightunsigned(key_hash, shift).cast("int") % 64
        )
        for shift in (46, 52, 58)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    return (
        df.join(
            F.broadcast(checkpoint(bloom_filter)),
            word_index == F.col("filter_word"),
            "left",
        )
        .withColumn("may_match", F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("filter_word", "filter_bits")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or semi join, broadcasting a small `lookup` or else Bloom-filtering `df` first."""
    checkpointed = checkpoint(lookup)
    if _is_broadcastable(checkpointed):
        return df.join(F.broadcast(checkpointed), list(keys), how)
    candidates = (
        with_may_match(df, checkpointed, keys).filter("may_match").drop("may_match")
    )
    return candidates.join(checkpointed, list(keys), how)


def split_for_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into join candidates and unmatched rows that can skip the join with `lookup`.

    `lookup` should already be materialised. If it is small enough to broadcast, all rows are
    candidates. Otherwise `df` is scanned twice, so only possible matches are shuffled and sorted.
    """
    if _is_broadcastable(lookup):
        return df, df.limit(0)
    flagged = with_may_match(df, lookup, keys)
    candidates = flagged.filter("may_match")
    unmatched = flagged.filter("NOT may_match")
    return candidates.drop("may_match"), unmatched.drop("may_match")


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: Operand,
    between: tuple[Operand, Operand],
    bucket: int,
) -> DataFrame:
    """Inner join points to ranges on `keys` where `at` is within the inclusive `between` bounds.

    Ranges are exploded into buckets of width `bucket`, which should be close to the typical range
    length. Each point is compared only with ranges in its bucket, and hot keys are spread across
    their buckets.
    """
    low, high = map(wide, between)
    bucketed_ranges = ranges.filter(low <= high).withColumn(
        "bucket", explode_buckets(low, high, bucket)
    )
    return (
        lookup_join(
            points.withColumn("bucket", floor_div(at, bucket)),
            bucketed_ranges,
            [*keys, "bucket"],
        )
        .filter(wide(at).between(low, high))
        .drop("bucket")
    )


def reports_near(
    reports: DataFrame,
    periods: DataFrame,
    between: tuple[Operand, Operand],
    bucket_s: int,
    keys: Sequence[str] = ("vid",),
) -> DataFrame:
    """Return the reports that fall within a period with matching keys.

    Matching is by time bucket, so reports up to `bucket_s` outside a period may be included.
    """
    period_buckets = periods.select(
        *keys, explode_buckets(*between, bucket_s).alias("bucket")
    ).distinct()
    bucketed_reports = reports.withColumn("bucket", floor_div("time_s", bucket_s))
    return lookup_join(
        bucketed_reports, period_buckets, [*keys, "bucket"], "left_semi"
    ).drop("bucket")


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    tiebreak: str,
) -> DataFrame:
    """Left join each event to the history record in effect at its timestamp `at`.

    The match is the key's latest record by (`since`, `tiebreak`) at or before the event. History
    columns are null if there is no match.

    History is aggregated to one row per key and time block, holding the record in effect at the
    block's start and the changes within it, at most one per second. Each event joins to a single
    such row and binary-searches it, so events are never grouped or duplicated.
    """
    value_cols = [
        name for name in history.columns if name not in (*keys, since, tiebreak)
    ]
    bucketed_events = events.withColumn("block", floor_div(at, AS_OF_BLOCK_S))
    records = (
        history.groupBy(*keys, since)
        .agg(F.max(F.struct(since, tiebreak, *value_cols)).alias("record"))
        .select(*keys, floor_div(since, AS_OF_BLOCK_S).alias("block"), "record")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        union_by_name(records, bucketed_events.select(*keys, "block").distinct())
        .groupBy(*keys, "block")
        .agg(
            F.sort_array(F.collect_list("record")).alias("changes"),
            F.bool_or(F.col("record").isNull()).alias("has_events"),
        )
        .withColumn("opening", F.max(F.array_max("changes")).over(preceding_window))
        .filter("has_events AND (opening IS NOT NULL OR size(changes) > 0)")
    )
    joined = bucketed_events.join(
        broadcast_if_small(timeline), [*keys, "block"], "left"
    )
    # The generator stops downstream filters from inlining the binary search, whose expression
    # would double in size at each step.
    effective_record = explode_literals(
        F.coalesce(F.get("changes", "place"), "opening")
    )
    return (
        _binary_search(joined, "changes", since, at)
        .withColumn("in_force", effective_record)
        .select(*events.columns, "in_force.*")
    )


def _binary_search(
    df: DataFrame, array_col: str, field: str, target_col: str
) -> DataFrame:
    """Add `place`: the index of a block's last sorted record with `field` <= `target_col`, or -1."""
    df = df.withColumn("place", F.lit(-1))
    for exponent in reversed(range(AS_OF_BLOCK_S.bit_length())):
        probe_index = f"place + {2**exponent}"
        condition = f"get({array_col}, {probe_index}).{field} <= {target_col}"
        df = df.withColumn("place", F.expr(f"IF({condition}, {probe_index}, place)"))
    return df


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= _broadcast_limit(
        df
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    size = F.lit(8 * (1 + len(df.columns)))
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            size += 4 * wide(
                F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
            )
    return size
