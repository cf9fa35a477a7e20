"""Best-fit decreasing bin packing of token sequences, with large items paired first.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired by
greedy matching: the longest piece is paired with the longest one that still fits. Smaller pieces
are then placed in decreasing order of length, each in the smallest free space that can hold it.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned from the
length histogram, and the plan size depends only on the capacity. Each piece is assigned a slot by
its rank among pieces of the same length. No space is wasted at partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.frames import left_join_columns, stored, unique_column_name
from roadwatch.llm.tokenization import tokenize_pieces
from roadwatch.operators.joins import broadcast_if_small

SEQUENCE_CAPACITY = 2048

# Number of shards per length when ranking. Avoids skew, as full-length pieces are very common.
RANK_SHARDS = 1024


class SlotAllocation(NamedTuple):
    """Slots for `count` equal-length pieces from `first_rank`, `each` per consecutive sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents with `tokenize_pieces` and pack with `pack_pieces`, keeping token ids."""
    return pack_pieces(tokenize_pieces(docs, capacity, tokenizer_path), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously. Ties on length are broken by `doc_id` and
    `piece`, so the result is independent of partitioning. Duplicate rows each get their own slot.
    Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = stored(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SHARDS)).alias("shard")
    metadata = pieces.select(
        F.col(row_id_col).alias("row"), "doc_id", "piece", "length", shard
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(metadata.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = [allocation._asdict() for allocation in plan_packing(histogram, capacity)]
    schema = pa.schema([(name, pa.int64()) for name in SlotAllocation._fields])
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))

    assignments = (
        _rank_within_length(metadata)
        .join(F.broadcast(plan), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < count")
        .selectExpr(
            "row",
            "first_sequence + place DIV each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )
    return left_join_columns(
        pieces, broadcast_if_small(assignments), {"row": F.col(row_id_col)}
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Compute slot allocations from a histogram of piece lengths.

    Sequences with the same layout are processed together as a run. Each length splits at most two
    runs, and filling a run at least halves its free space, so there are O(capacity log capacity)
    allocations.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    for length in reversed(large_lengths):
        while plan.left[length]:
            candidates = reversed(
                large_lengths[
                    : bisect_right(large_lengths, min(length, capacity - length))
                ]
            )
            available = (
                other for other in candidates if plan.left[other] > (other == length)
            )
            plan.match(length, next(available, None))
    for length in sorted(histogram.keys() - large_lengths, reverse=True):
        while plan.left[length]:
            plan.fill_tightest(length)
    return plan.slots


class _PackingPlan:
    """Mutable packing state. `runs` holds sorted (free space, first sequence, sequence count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.left = dict(histogram)
        self.capacity = capacity
        self.slots: list[SlotAllocation] = []
        self.runs: list[tuple[int, int, int]] = []
        self.n_sequences = 0

    def match(self, length: int, paired_length: int | None) -> None:
        """Open one sequence per available pair of the two lengths, or per piece if unpaired."""
        lengths = [length] if paired_length is None else [length, paired_length]
        n_sequences = min(self.left[size] // lengths.count(size) for size in lengths)
        first_sequence = self._open(n_sequences)
        free_space = self.capacity
        for size in lengths:
            free_space = self._put(size, 1, free_space, first_sequence, n_sequences)
        insort(self.runs, (free_space, first_sequence, n_sequences))

    def fill_tightest(self, length: int) -> None:
        """Fill the best-fit run in bulk, since a sequence stays the best fit while pieces fit."""
        run_index = bisect_left(self.runs, (length,))
        if run_index < len(self.runs):
            free_space, first_sequence, n_sequences = self.runs.pop(run_index)
        else:
            n_sequences = -(-self.left[length] // (self.capacity // length))
            free_space = self.capacity
            first_sequence = self._open(n_sequences)
        per_sequence = min(free_space // length, self.left[length])
        n_used = min(n_sequences, self.left[length] // per_sequence)
        insort(
            self.runs,
            (
                self._put(length, per_sequence, free_space, first_sequence, n_used),
                first_sequence,
                n_used,
            ),
        )
        if n_used < n_sequences:
            insort(
                self.runs, (free_space, first_sequence + n_used, n_sequences - n_used)
            )

    def _open(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def _put(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_sequence: int,
        n_sequences: int,
    ) -> int:
        rank = self.histogram[length] - self.left[length]
        self.slots.append(
            SlotAllocation(
                length,
                rank,
                per_sequence * n_sequences,
                first_sequence,
                per_sequence,
                self.capacity - free_space,
            )
        )
        self.left[length] -= per_sequence * n_sequences
        return free_space - per_sequence * length


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's `rank` within its length, sharded to avoid a single-task sort per length."""
    length_window = Window.partitionBy("length").orderBy("shard")
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "doc_id", "piece", "row"
    )
    shard_counts = pieces.groupBy("length", "shard").count()
    shard_offset = (F.sum("count").over(length_window) - F.col("count")).alias("before")
    return (
        pieces.withColumn("rank", F.row_number().over(shard_window) - 1)
        .join(shard_counts.select("length", "shard", shard_offset), ["length", "shard"])
        .withColumn("rank", F.col("before") + F.col("rank"))
    )
