"""Near-duplicate vector detection using a subspace pigeonhole join.

Unit vectors with cosine similarity at least t lie within squared distance 2 - 2t. A rotation
preserves that distance and spreads it evenly across dimensions. The rotated coordinates are split
into blocks, each with a distance budget proportional to its width. A similar pair must be within
budget in at least one block, so a range join per block finds every such pair. Candidates are then
verified exactly.

Each range join is partitioned by a grid that gets finer as the table grows. A vector is assigned to
one home cell and replicated to the higher-numbered cells within its range. Oversized cells are
split into tiles. A pair is counted only in the first block where it matches, so tasks can return
counts and spanning forests instead of pairs.

A finer grid increases replication. Tiles are therefore joined in passes, each releasing its shuffle
files before the next starts, which keeps disk usage proportional to the table size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from roadwatch.llm.components import label_components, union_find
from roadwatch.llm.frames import Columns, map_batches, stored
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.operators.multisets import union_by_name

CELL_ROWS = 8192
TILE_VALUES = 2**21
MIN_GRID_LEVELS = 2
DISTANCES_PER_BATCH = 2**19
VECTORS_PER_BATCH = 1024

# Target shuffle size per pass: a multiple of the table's coordinate count, with a fixed minimum.
REPLICATION_PER_PASS = 1.5
MIN_PASS_VALUES = 2**23

# Added to each block's distance budget so that rounding error cannot drop a pair at the threshold.
EPSILON = 1e-9

CELL_KEY = ["dims", "block", "cell"]
TILE_KEY = [*CELL_KEY, "low_shard", "high_shard"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_dims: int = 8,
    cell_rows: int = CELL_ROWS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. There
    are no false negatives. `n_links` counts a row's links, `component_id` is the minimum id in its
    connected component, and `kept` is true if that is the row's own id. Repeated rows are linked
    like any other duplicates. Vectors that are null, empty or zero, or that contain a null or
    non-finite value, have no links. Vectors of different lengths are never linked. Other columns
    are ignored.

    The grid targets `cell_rows` vectors per cell, and a task holds at most about `tile_values`
    coordinates. Neither setting affects the result.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = F.coalesce(is_finite & F.exists(values, lambda x: x != 0), F.lit(False))
    distinct_vectors = stored(
        vectors.filter(is_valid)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    levels = max(
        MIN_GRID_LEVELS, ceil(log2(max(distinct_vectors.count(), 1) / cell_rows))
    )
    join = _SubspaceJoin(min_cosine, block_dims, levels)
    edges_per_pass = (
        tiles.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: join.link(tile), "node long, other long, n_links long"
        )
        for tiles in _passes(
            distinct_vectors.select("node", "copies", "embedding"), join, tile_values
        )
    )
    edges = union_by_name(*map(stored, edges_per_pass))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = label_components(
        distinct_vectors.select("node", "least_id"), edges.filter("node != other")
    )
    labeled_vectors = distinct_vectors.join(components, "node").join(
        degrees, "node", "left"
    )
    n_links = F.zeroifnull("n_links") + F.col("copies") - 1
    return (
        vectors.filter(is_valid)
        .select("vec_id", "embedding")
        .join(labeled_vectors, "embedding")
        .select("vec_id", n_links.alias("n_links"), "component_id")
        .union(vectors.filter(~is_valid).select("vec_id", F.lit(0), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _passes(
    vectors: DataFrame, join: "_SubspaceJoin", tile_values: int
) -> Iterator[DataFrame]:
    """Yield each pass's vectors with their tile keys. Every tile belongs to exactly one pass.

    In an oversized cell, home vectors and replicas (visitors) are sharded separately. Each pair of
    shards forms a tile, unless both contain replicas.
    """
    counts_schema = "dims int, block int, cell long, n_home long, n_visiting long"
    home_values, replica_values = (
        F.sum(F.col(name) * F.col("dims")) for name in ("n_home", "n_visiting")
    )
    home_shards = F.greatest(F.ceil(2 * home_values / tile_values), F.lit(1))
    cell_stats = stored(
        map_batches(vectors.select("embedding"), join.count_cells, counts_schema)
        .groupBy(*CELL_KEY)
        .agg(
            home_values.alias("at_home"),
            replica_values.alias("visiting"),
            home_shards.alias("home_shards"),
            F.ceil(2 * replica_values / tile_values).alias("visitor_shards"),
            (home_values + replica_values > tile_values).alias("crowded"),
        )
    )
    tiled_size_sql = "at_home * (home_shards + visitor_shards) + visiting * home_shards"
    n_values, n_shuffled = cell_stats.selectExpr(
        "zeroifnull(sum(at_home) FILTER (WHERE block = 0))",
        f"zeroifnull(sum(IF(crowded, {tiled_size_sql}, at_home + visiting)))",
    ).first()
    n_passes = max(
        1, ceil(n_shuffled / max(REPLICATION_PER_PASS * n_values, MIN_PASS_VALUES))
    )
    oversized_cells = broadcast_if_small(
        cell_stats.filter("crowded").select(*CELL_KEY, "home_shards", "visitor_shards")
    )

    schema = (
        f"{vectors.schema.toNullable().toDDL()}, dims int, block int, cells array<long>"
    )
    shard = F.when(
        F.col("at_home"), F.pmod(F.xxhash64("node"), "home_shards")
    ).otherwise(F.col("home_shards") + F.pmod(F.xxhash64("node"), "visitor_shards"))
    n_partner_shards = F.expr(
        "coalesce(home_shards + IF(at_home, visitor_shards, 0), 1)"
    )
    # Assign blocks to passes in order, so each pass computes cells for only a subset of blocks.
    slot = F.col("block").cast("long") * n_passes + F.pmod(
        F.xxhash64(*TILE_KEY), F.lit(n_passes)
    )
    assigned_pass = F.floor(slot / F.ceil(F.col("dims") / join.block_dims))
    for pass_index in range(n_passes):
        assign_cells = partial(join.list_cells, number=pass_index, n_passes=n_passes)
        yield (
            map_batches(vectors, assign_cells, schema)
            .withColumn("home", F.array_min("cells"))
            .withColumn("cell", F.explode("cells"))
            .withColumn("at_home", F.col("cell") == F.col("home"))
            .join(oversized_cells, CELL_KEY, "left")
            .withColumn("shard", F.zeroifnull(shard))
            .withColumn(
                "partner", F.explode(F.sequence(F.lit(0), n_partner_shards - 1))
            )
            .withColumn("low_shard", F.least("shard", "partner"))
            .withColumn("high_shard", F.greatest("shard", "partner"))
            .filter(assigned_pass == pass_index)
            .select(*vectors.columns, *TILE_KEY, "at_home", "shard", "partner")
        )


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side logic for the subspace join. Each block's grid has 2^levels cells."""

    min_cosine: float
    block_dims: int
    levels: int

    def count_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, dims, block, (_, cell, is_home) in self._placements(batches):
            cells, cell_indices = np.unique(cell, return_inverse=True)
            yield {
                "dims": np.full(len(cells), dims),
                "block": np.full(len(cells), block),
                "cell": cells,
                "n_home": np.bincount(cell_indices[is_home], minlength=len(cells)),
                "n_visiting": np.bincount(cell_indices[~is_home], minlength=len(cells)),
            }

    def list_cells(
        self, batches: Iterator[pa.RecordBatch], number: int, n_passes: int
    ) -> Iterator[Columns]:
        """Yield each vector with its `cells` for every block in pass `number`.

        The lowest-numbered cell is the vector's home cell.
        """
        for vectors, dims, block, (rows, cell, _) in self._placements(
            batches, number, n_passes
        ):
            yield {
                **dict(zip(vectors.column_names, vectors.columns)),
                "dims": np.full(len(vectors), dims),
                "block": np.full(len(vectors), block),
                "cells": lists(
                    lengths_to_offsets(np.bincount(rows, minlength=len(vectors))), cell
                ),
            }

    def link(self, tile: pa.Table) -> pa.Table:
        """Return link counts and a spanning forest for the vectors linked within this tile."""
        tile = tile.sort_by([("at_home", "descending")])
        node, copies, shard, partner = (
            tile[name].to_numpy() for name in ("node", "copies", "shard", "partner")
        )
        values = _to_scaled_matrix(tile["embedding"].combine_chunks())
        norms = np.linalg.norm(values, axis=1)
        *prior_blocks, (block_points, budget) = self._blocks(values)[
            : tile["block"][0].as_py() + 1
        ]
        n_home = int(tile["at_home"].to_numpy().sum())

        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for left, right, is_linked in _range_join(block_points, n_home, budget):
            is_linked &= partner[left, None] == shard[right]
            for points, prior_budget in prior_blocks:
                is_linked &= (
                    _augment_for_distances(points[left])[0]
                    @ _augment_for_distances(points[right])[1].T
                    > prior_budget
                )
            cosines = (
                values[left] @ values[right].T / np.outer(norms[left], norms[right])
            )
            is_linked &= cosines >= self.min_cosine
            n_links[left] += is_linked @ copies[right]
            n_links[right] += copies[left] @ is_linked
            rows, columns = np.nonzero(is_linked & (roots[left, None] != roots[right]))
            roots = union_find(roots, left[rows], right[columns])
        is_linked = n_links > 0
        return pa.table(
            {
                "node": node[is_linked],
                "other": node[roots[is_linked]],
                "n_links": n_links[is_linked],
            }
        )

    def _blocks(self, values: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's rotated unit-vector coordinates and squared distance budget."""
        dims = values.shape[1]
        rotated = _rotate(values / np.linalg.norm(values, axis=1, keepdims=True))
        return [
            (points, (2 - 2 * self.min_cosine) * points.shape[1] / dims + EPSILON)
            for points in np.array_split(rotated, ceil(dims / self.block_dims), axis=1)
        ]

    def _placements(
        self, batches: Iterator[pa.RecordBatch], number: int = 0, n_passes: int = 1
    ) -> Iterator[tuple]:
        """Yield (vectors, dims, block, cell assignments) for every block in pass `number`.

        Vectors are rebatched so that all vectors in a batch have the same length.
        """
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dims in np.unique(lengths):
                same_length = batch.filter(lengths == dims)
                for start in range(0, len(same_length), VECTORS_PER_BATCH):
                    vectors = same_length.slice(start, VECTORS_PER_BATCH)
                    blocks = self._blocks(_to_scaled_matrix(vectors["embedding"]))
                    first_block = number * len(blocks) // n_passes
                    for block in range(
                        first_block, ceil((number + 1) * len(blocks) / n_passes)
                    ):
                        yield vectors, dims, block, self._cells(
                            *blocks[block], spread=dims**-0.5
                        )

    def _cells(
        self, points: np.ndarray, budget: float, spread: float
    ) -> tuple[np.ndarray, ...]:
        """Assign each point to its home cell and the higher-numbered cells within `budget`.

        Returns parallel arrays of row indices, cell ids and home-cell flags. Each axis is binned
        at the quantiles of a random unit vector's coordinate, whose standard deviation is `spread`.
        """
        rows = np.arange(len(points))
        sq_dist = np.zeros(len(points))
        cell, home_cell = np.zeros((2, len(points)), np.int64)
        for axis, coords in enumerate(points.T):
            n_bins = 2 ** len(range(axis, self.levels, points.shape[1]))
            splits = NormalDist(0, spread).quantiles(n_bins)
            home_cell = home_cell * n_bins + np.searchsorted(splits, coords)
            first, last = np.searchsorted(
                splits, coords[rows] + [[-(budget**0.5)], [budget**0.5]]
            )
            parents = offsets_to_parent_indices(lengths_to_offsets(last - first + 1))
            bins = concat_ranges(first, last - first + 1)
            rows = rows[parents]
            cell = cell[parents] * n_bins + bins
            bin_edges = np.array([-np.inf, *splits, np.inf])
            sq_dist = (
                sq_dist[parents]
                + (
                    coords[rows]
                    - coords[rows].clip(bin_edges[bins], bin_edges[bins + 1])
                )
                ** 2
            )
            in_range = (sq_dist <= budget) & (cell >= home_cell[rows])
            rows = rows[in_range]
            cell = cell[in_range]
            sq_dist = sq_dist[in_range]
        return rows, cell, cell == home_cell[rows]


def _range_join(
    points: np.ndarray, n_home: int, budget: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join each of the first `n_home` points to all later points within squared distance `budget`.

    Yields row indices, column indices and a mask of matching pairs. Unmatched points are omitted.
    """
    left, right = _augment_for_distances(points)
    batch_size = max(1, DISTANCES_PER_BATCH // len(points))
    for start in range(0, n_home, batch_size):
        in_range = (
            left[start : min(start + batch_size, n_home)] @ right[start:].T <= budget
        )
        in_range[:, : len(in_range)] &= ~np.tri(len(in_range), dtype=bool)
        rows = np.flatnonzero(in_range.any(axis=1))
        columns = np.flatnonzero(in_range.any(axis=0))
        if len(rows):
            yield start + rows, start + columns, in_range[np.ix_(rows, columns)]


def _augment_for_distances(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices (left, right) such that `left @ right.T` gives pairwise squared distances."""
    sq_norms = (points * points).sum(axis=1, keepdims=True)
    ones = np.ones((len(points), 1))
    return np.hstack([-2 * points, sq_norms, ones]), np.hstack([points, ones, sq_norms])


def _rotate(values: np.ndarray) -> np.ndarray:
    """Apply a deterministic, matrix-free orthogonal transform.

    Runs two rounds of random sign flips, each followed by a Hartley transform.
    """
    for signs in np.random.default_rng(0).choice([-1.0, 1.0], (2, values.shape[1])):
        spectrum = np.fft.fft(values * signs, norm="ortho")
        values = spectrum.real - spectrum.imag
    return values


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two so that squaring its values cannot overflow.
    """
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
