"""Split the reports of vehicles that share one id into per-vehicle tracks.

Two reports from the same vehicle, each extrapolated at its own speed to their midpoint in time,
end up within metres of each other. A range join on reachable positions finds all candidate
successors of a report without a cross join. Each unit reports at its own fixed interval, so a link
ranks highest if the previous or next link has the same time step. Among those links the earliest
successor is chosen, which prevents a high-frequency unit from splitting into interleaved tracks.

A track ends when its vehicle changes carriageway, its position freezes, or it sends no reports for
over two minutes. Two vehicles that drive side by side with exactly alternating reports cannot be
distinguished.

Link selection depends only on the surrounding few minutes, so reports are shuffled once into
overlapping time tiles and links are selected locally, without being shuffled. The number of links
is quadratic in traffic volume, so each tile processes them in batches and keeps only the best per
point. Skewed ids whose points alone would not fit in a tile use a join-based implementation, which
produces the same links but distributes the work by road position.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.detection.results import union_results, run_detections
from roadwatch.functions.numbers import (
    explode_buckets,
    explode_literals,
    floor_div,
    wide,
)
from roadwatch.functions.road import (
    directional_position,
    is_plausible_speed,
    distance_travelled,
)
from roadwatch.functions.timeline import elapsed_seconds
from roadwatch.operators.graphs import find_roots
from roadwatch.operators.joins import broadcast_if_small, range_join
from roadwatch.operators.multisets import union_by_name
from roadwatch.rules import EASTBOUND, MPH_PER_METRE_PER_SECOND, TOP_SPEED_MPH, Rules
from roadwatch.schema import CARRIAGEWAY_KEYS, build_schema
from roadwatch.sources.scratch import checkpoint_to_parquet

# A track stays on one carriageway. Speed distinguishes vehicles when one overtakes another.
SOURCE_KEY = ("vid", *CARRIAGEWAY_KEYS)
POINT_KEY = (*SOURCE_KEY, "time_s", "pos", "spd")

MAX_STEP_S = 120

# Time and position bucket sizes for the range join. They do not affect the result.
BLOCK_S = 60
BUCKET_M = 2000

# Tiles overlap by three steps: a second-pass match depends on competing first-pass matches, whose
# ranks depend on one more link.
TILE_S = 1800
OVERLAP_S = 3 * MAX_STEP_S

# With more points than this in `MAX_STEP_S`, a tile's points would not fit into a task's memory.
DENSE_POINTS_THRESHOLD = 20_000

# Approximate number of point pairs compared per batch in a tile. It does not affect the result.
BATCH_PAIRS = 500_000

# Allowed position error per second between two reports, at steady speed and under hard braking,
# plus a fixed tolerance for rounding to whole metres.
STEADY_TOLERANCE_M_PER_S = 1.5
TOLERANCE_M_PER_S = 12
ROUNDING_TOLERANCE_M = 2

# Link cost of a 1 mph speed change, in equivalent metres of position error.
SPEED_CHANGE_PENALTY_M_PER_MPH = 3


def split_tracks(reports: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Return the reports whose `vid` is in `shared_ids`, with a per-vehicle `track_id`.

    The id is a hash of the track's first point, and `track_start_s` is that point's time.
    """
    shared_reports = checkpoint_to_parquet(
        reports.join(broadcast_if_small(shared_ids.select("vid")), "vid", "left_semi")
    )
    dense_keys = broadcast_if_small(
        shared_reports.groupBy(*SOURCE_KEY, floor_div("time_s", MAX_STEP_S))
        .count()
        .filter(F.col("count") > DENSE_POINTS_THRESHOLD)
        .select(*SOURCE_KEY)
        .distinct()
    )
    points = shared_reports.select(*POINT_KEY)
    tracklets = _build_tracklets_by_tile(
        points.dropna().join(dense_keys, list(SOURCE_KEY), "left_anti")
    )
    if not dense_keys.isEmpty():
        dense_points = points.dropna().join(dense_keys, list(SOURCE_KEY), "left_semi")
        tracklets = union_by_name(tracklets, _build_tracklets_by_join(dense_points))
    null_points = points.filter(
        " OR ".join(f"{name} IS NULL" for name in POINT_KEY)
    ).distinct()
    singleton_cols = [F.struct(*POINT_KEY).alias(name) for name in ("node", "head")]
    roots = _find_track_roots(
        checkpoint_to_parquet(
            union_by_name(tracklets, null_points.select(*singleton_cols))
        )
    )
    return shared_reports.join(roots, F.struct(*POINT_KEY) == F.col("node")).select(
        *reports.columns,
        F.xxhash64("root").alias("track_id"),
        F.col("root.time_s").alias("track_start_s"),
    )


def tracks_to_reports(tracks: DataFrame) -> DataFrame:
    """Convert tracks to reports for the detection rules, using `track_id` as the `vid`."""
    return tracks.withColumn("vid", F.col("track_id")).drop("track_id", "track_start_s")


def compute_track_detections(tracks: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the fines and alerts for each track, with its `track_id` and original `vid`."""
    tracks = checkpoint_to_parquet(tracks)
    detections = union_results(run_detections(tracks_to_reports(tracks), rules))
    return (
        detections.withColumnRenamed("vid", "track_id")
        .join(tracks.select("track_id", "vid").distinct(), "track_id")
        .select(*detections.columns, "track_id")
    )


def _find_track_roots(tracklets: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the first point of its track.

    Each node references the `head` of its tracklet, and each head references its `parent` in the
    preceding tracklet.
    """
    heads = tracklets.filter("node = head").select(
        "node", F.col("parent").alias("tail")
    )
    tails = tracklets.selectExpr("node AS tail", "head AS parent")
    roots = find_roots(heads.join(tails, "tail", "left")).selectExpr(
        "node AS head", "root"
    )
    return tracklets.join(roots, "head").select("node", "root")


def _build_tracklets_by_tile(points: DataFrame) -> DataFrame:
    """Link points into tracklets (partial tracks) that each span at most one tile."""
    point_schema = points.select(*POINT_KEY).schema.toNullable()
    tiles = explode_buckets(
        wide("time_s") - OVERLAP_S, wide("time_s") + OVERLAP_S, TILE_S
    )
    return (
        points.withColumn("tile", tiles)
        .groupBy(*SOURCE_KEY, "tile")
        .applyInArrow(
            _link_tile,
            build_schema(node=point_schema, head=point_schema, parent=point_schema),
        )
    )


def _build_tracklets_by_join(points: DataFrame) -> DataFrame:
    """Build single-point tracklets, using joins to link each one to its parent."""
    points = checkpoint_to_parquet(
        points.distinct().select(F.struct(*POINT_KEY).alias("node"))
    )
    candidates = checkpoint_to_parquet(_rank_links(_find_candidate_links(points)))
    first_pass = checkpoint_to_parquet(_select_mutual_best_links(candidates))
    # Run a second pass for points left unmatched by the first.
    unmatched = candidates.join(first_pass, "parent", "left_anti").join(
        first_pass, "node", "left_anti"
    )
    links = first_pass.unionByName(_select_mutual_best_links(unmatched))
    return points.join(links, "node", "left").withColumn("head", F.col("node"))


def _link_tile(tile: pa.Table) -> pa.Table:
    """Return `node`, `head` and `parent` for a tile's distinct points, excluding the overlap."""
    readings = np.column_stack(
        [tile[name].to_numpy() for name in ("time_s", "pos", "spd")]
    )
    readings, row_indices = np.unique(
        readings.astype(np.int64), axis=0, return_index=True
    )
    time_s, pos, spd = readings.T
    directional_pos = pos if tile["dir"][0].as_py() == EASTBOUND else -pos
    predecessors = _find_predecessors(time_s, directional_pos, spd)

    in_tile = time_s // TILE_S == tile["tile"][0].as_py()
    parent_in_tile = (predecessors >= 0) & in_tile[predecessors]
    head = np.where(parent_in_tile, predecessors, np.arange(len(row_indices)))
    while (head[head] != head).any():
        head = head[head]
    points = tile.select(list(POINT_KEY)).take(row_indices).to_struct_array()
    parents = points.take(
        pa.array(predecessors, mask=parent_in_tile | (predecessors < 0))
    )
    return pa.table(
        {"node": points, "head": points.take(head), "parent": parents}
    ).filter(in_tile)


def _find_predecessors(
    time_s: np.ndarray, pos: np.ndarray, spd: np.ndarray
) -> np.ndarray:
    """Return the index of each point's predecessor, or -1 if it has none.

    Points must be sorted. Links are ranked as in `_rank_links`.
    """
    indices = np.arange(len(time_s))

    def iter_candidate_links(
        parents: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        # Search implausible speeds separately so that outliers do not widen every search range.
        plausible = (spd[nodes] >= 0) & (spd[nodes] <= TOP_SPEED_MPH)
        for node_group in (nodes[plausible], nodes[~plausible]):
            for parent, node in _iter_reachable_pair_batches(
                time_s, pos, spd, parents, node_group
            ):
                step_s = time_s[node] - time_s[parent]
                expected_m = (
                    (spd[parent] + spd[node]) / 2 / MPH_PER_METRE_PER_SECOND * step_s
                )
                error_m = np.abs(pos[node] - pos[parent] - expected_m)
                in_window = (step_s >= 1) & (step_s <= MAX_STEP_S)
                valid = np.flatnonzero(
                    in_window
                    & (error_m <= ROUNDING_TOLERANCE_M + TOLERANCE_M_PER_S * step_s)
                )
                steady = (
                    error_m <= ROUNDING_TOLERANCE_M + STEADY_TOLERANCE_M_PER_S * step_s
                )
                yield tuple(
                    values[valid] for values in (parent, node, step_s, error_m, steady)
                )

    # Record the time steps of each point's incoming (0) and outgoing (1) links.
    has_step = np.zeros((2, len(indices), MAX_STEP_S + 1), bool)
    shortest_s = np.full((2, len(indices)), MAX_STEP_S + 1)
    for parent, node, step_s, _, steady in iter_candidate_links(indices, indices):
        for side, endpoint in enumerate((node, parent)):
            has_step[side, endpoint, step_s] = True
            np.minimum.at(shortest_s[side], endpoint[steady], step_s[steady])

    def iter_ranked_links(
        parents: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for parent, node, step_s, error_m, steady in iter_candidate_links(
            parents, nodes
        ):
            is_shortest = (shortest_s[0, parent] == step_s) | (
                shortest_s[1, node] == step_s
            )
            tier = np.where(
                has_step[0, parent, step_s] | has_step[1, node, step_s], 1, 2
            )
            cost = (
                error_m
                + SPEED_CHANGE_PENALTY_M_PER_MPH * np.abs(spd[parent] - spd[node])
                + step_s
            )
            yield parent, node, np.where(
                steady & is_shortest, step_s, MAX_STEP_S + tier
            ), cost, step_s

    predecessors = np.full(len(indices), -1)
    has_next = np.zeros(len(indices), bool)
    for _ in ("first choice", "second choice"):
        unmatched = iter_ranked_links(indices[~has_next], indices[predecessors < 0])
        parent, node = _select_mutual_best_from_batches(unmatched)
        predecessors[node], has_next[parent] = parent, True
    return predecessors


def _iter_reachable_pair_batches(
    time_s: np.ndarray,
    pos: np.ndarray,
    spd: np.ndarray,
    parents: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of reachable (parent, node) index pairs for a subset of a tile's points.

    NumPy counterpart of `_find_reachable_pairs`, with bounds that cover every speed in `nodes`.
    """
    if not len(parents) or not len(nodes):
        return

    def encode_sort_key(block: np.ndarray, metres: np.ndarray) -> np.ndarray:
        """Build a single integer key that sorts by time block and then by position."""
        return block * 2**34 + np.clip(metres, -(2**32), 2**32).astype(np.int64)

    sort_keys = encode_sort_key(time_s[nodes] // BLOCK_S, pos[nodes])
    order = np.argsort(sort_keys)
    sort_keys, nodes = sort_keys[order], nodes[order]

    block_offsets = np.arange(MAX_STEP_S // BLOCK_S + 2)
    blocks = (time_s[parents, None] + 1) // BLOCK_S + block_offsets
    in_window = blocks * BLOCK_S <= time_s[parents, None] + MAX_STEP_S
    parent = np.repeat(parents, in_window.sum(axis=1))
    block = blocks[in_window]
    start_s = block * BLOCK_S - time_s[parent]
    steps_s = np.stack(
        [np.maximum(start_s, 1), np.minimum(start_s + BLOCK_S - 1, MAX_STEP_S)]
    )
    min_speed = (
        spd[parent] + spd[nodes].min()
    ) / 2 / MPH_PER_METRE_PER_SECOND - TOLERANCE_M_PER_S
    max_speed = (
        spd[parent] + spd[nodes].max()
    ) / 2 / MPH_PER_METRE_PER_SECOND + TOLERANCE_M_PER_S
    low = pos[parent] + np.floor(
        (min_speed * steps_s).min(axis=0) - ROUNDING_TOLERANCE_M
    )
    high = pos[parent] + np.ceil(
        (max_speed * steps_s).max(axis=0) + ROUNDING_TOLERANCE_M
    )
    end = np.searchsorted(sort_keys, encode_sort_key(block, high), "right")
    counts = end - np.searchsorted(sort_keys, encode_sort_key(block, low))

    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // BATCH_PAIRS)) + 1
    for batch in map(slice, [0, *boundaries], [*boundaries, None]):
        sizes = counts[batch]
        indices = np.arange(sizes.sum()) + np.repeat(
            end[batch] - np.cumsum(sizes), sizes
        )
        yield np.repeat(parent[batch], sizes), nodes[indices]


def _select_mutual_best_from_batches(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> list[np.ndarray]:
    """Select links as `_select_mutual_best_links` does, from `(parent, node, *rank)` batches."""
    best_links, is_mutual = [np.empty(0, np.int64)] * 2, np.empty(0, bool)
    for batch in batches:
        links = (
            [np.concatenate(parts) for parts in zip(best_links, batch)]
            if len(is_mutual)
            else batch
        )
        parent, node, *rank = links
        parent_best = _is_group_min(parent, *rank, node)
        node_best = _is_group_min(node, *rank, parent)
        best = np.flatnonzero(parent_best | node_best)
        best_links, is_mutual = [values[best] for values in links], (
            parent_best & node_best
        )[best]
    return [endpoint[is_mutual] for endpoint in best_links[:2]]


def _is_group_min(group: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that rank first in their group by `keys`, without sorting."""
    candidates = np.arange(len(group))
    n_groups = group.max(initial=0) + 1
    for key in keys:
        groups = group[candidates]
        values = key[candidates]
        group_min = np.empty(n_groups, key.dtype)
        group_min[groups] = values
        np.minimum.at(group_min, groups, values)
        candidates = candidates[values == group_min[groups]]
    return np.bincount(candidates, minlength=len(group)) > 0


def _find_candidate_links(points: DataFrame) -> DataFrame:
    """Find all pairs of an earlier `parent` and a later `node` that one vehicle could have sent."""
    points = points.select("node", "node.*")
    return (
        _find_reachable_pairs(points.filter(is_plausible_speed()))
        .unionByName(_find_implausible_speed_pairs(points))
        .withColumn("step_s", elapsed_seconds("parent.time_s", "node.time_s"))
        .withColumn(
            "miss_m",
            F.abs(
                distance_travelled("parent.pos", "node.pos") - _expected_distance_m()
            ),
        )
        .filter(
            F.col("step_s").between(1, MAX_STEP_S)
            & _is_within_tolerance(TOLERANCE_M_PER_S)
        )
        .drop("dir")
    )


def _find_reachable_pairs(points: DataFrame) -> DataFrame:
    """Range join each `parent` to every `node` it can reach in each upcoming time block.

    The range covers any plausible node speed, plus the full position tolerance.
    """
    start_s = elapsed_seconds("time_s", F.col("block") * BLOCK_S)
    first_s = F.greatest(start_s, F.lit(1))
    last_s = F.least(start_s + BLOCK_S - 1, F.lit(MAX_STEP_S))
    min_speed = F.col("spd") / 2 / MPH_PER_METRE_PER_SECOND - TOLERANCE_M_PER_S
    max_speed = (
        wide("spd") + TOP_SPEED_MPH
    ) / 2 / MPH_PER_METRE_PER_SECOND + TOLERANCE_M_PER_S
    low = directional_position("pos") + F.floor(
        F.least(min_speed * first_s, min_speed * last_s) - ROUNDING_TOLERANCE_M
    )
    high = directional_position("pos") + F.ceil(
        max_speed * last_s + ROUNDING_TOLERANCE_M
    )
    blocks = explode_buckets(wide("time_s") + 1, wide("time_s") + MAX_STEP_S, BLOCK_S)
    join_keys = (*SOURCE_KEY, "block")
    ranges = points.withColumn("block", blocks).select(
        *join_keys, F.col("node").alias("parent"), low.alias("low"), high.alias("high")
    )
    bucketed = points.withColumn("block", floor_div("time_s", BLOCK_S))
    pairs = range_join(
        bucketed,
        ranges,
        join_keys,
        directional_position("pos"),
        ("low", "high"),
        BUCKET_M,
    )
    return pairs.select("dir", "parent", "node")


def _find_implausible_speed_pairs(points: DataFrame) -> DataFrame:
    """Pair points that have an implausible speed by time only, as they can reach any position."""
    outliers = points.filter(~is_plausible_speed()).select(
        *SOURCE_KEY, F.col("node").alias("odd")
    )
    time_range = (wide("odd.time_s") - MAX_STEP_S, wide("odd.time_s") + MAX_STEP_S)
    endpoints = F.sort_array(F.array("node", "odd"))
    return (
        range_join(points, outliers, SOURCE_KEY, "time_s", time_range, MAX_STEP_S)
        # Avoid duplicate pairs when both speeds are implausible.
        .filter(is_plausible_speed() | (F.col("odd.time_s") < F.col("time_s"))).select(
            "dir", endpoints[0].alias("parent"), endpoints[1].alias("node")
        )
    )


def _expected_distance_m() -> Column:
    mean_mph = (wide("parent.spd") + F.col("node.spd")) / 2
    return mean_mph / MPH_PER_METRE_PER_SECOND * F.col("step_s")


def _is_within_tolerance(metres_per_second: float) -> Column:
    return F.col("miss_m") <= ROUNDING_TOLERANCE_M + metres_per_second * F.col("step_s")


def _rank_links(links: DataFrame) -> DataFrame:
    """Assign each link a `rank`; lower is better.

    Tier 0 holds steady links whose step equals the shortest steady step directly before or after
    them, ordered by step. Tier 1 holds other links adjacent to a link with the same step, and
    tier 2 holds the rest. Tiers 1 and 2 are ordered by cost.
    """
    steady = _is_within_tolerance(STEADY_TOLERANCE_M_PER_S)
    incoming = F.col("incoming")
    point_window = Window.partitionBy(
        F.when(incoming, F.col("node")).otherwise(F.col("parent"))
    )

    def collect_adjacent_steps(condition: Column | bool) -> Column:
        """Collect the steps of links matching `condition` on the opposite side of the point."""
        incoming_steps, outgoing_steps = (
            F.collect_set(F.when(side & condition, F.col("step_s"))).over(point_window)
            for side in (incoming, ~incoming)
        )
        return F.when(incoming, outgoing_steps).otherwise(incoming_steps)

    tier = (
        F.when(
            steady & (F.array_min(collect_adjacent_steps(steady)) == F.col("step_s")), 0
        )
        .when(F.array_contains(collect_adjacent_steps(True), F.col("step_s")), 1)
        .otherwise(2)
    )
    speed_penalty = SPEED_CHANGE_PENALTY_M_PER_MPH * F.abs(
        wide("parent.spd") - F.col("node.spd")
    )
    rank = F.struct(
        "tier", F.when(F.col("tier") == 0, F.col("step_s")), "cost", "step_s"
    )
    return (
        links.withColumn("incoming", explode_literals(True, False))
        .withColumns(
            {"tier": tier, "cost": F.col("miss_m") + speed_penalty + F.col("step_s")}
        )
        .groupBy("parent", "node")
        .agg(F.min(rank).alias("rank"))
    )


def _select_mutual_best_links(links: DataFrame) -> DataFrame:
    """Return the links that rank best for both their `parent` and their `node`."""

    def select_best(key_col: str, match_col: str) -> DataFrame:
        return links.groupBy(key_col).agg(
            F.min(F.struct("rank", match_col))[match_col].alias(match_col)
        )

    return select_best("parent", "node").join(
        select_best("node", "parent"), ["parent", "node"]
    )
