"""Graph operators: connected components on a grid and root finding in a forest."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import wide
from roadwatch.schema import LONG, build_schema
from roadwatch.sources.scratch import checkpoint

TILE_GROWTH = 32


def join_adjacent_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join rows at `x`, `y` to the `other` rows at adjacent `x2`, `y2`, including diagonals.

    Each pair appears once. The number of rows per point should be bounded.
    """
    forward_neighbours = [
        F.struct((wide("x") + dx).alias("x2"), (wide("y") + dy).alias("y2"))
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    other_cells = cells.select(
        *keys,
        wide("x").alias("x2"),
        wide("y").alias("y2"),
        F.struct("*").alias("other"),
    )
    return cells.select("*", F.inline(F.array(*forward_neighbours))).join(
        other_cells, [*keys, "x2", "y2"]
    )


def label_components(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], tile: tuple[int, int]
) -> DataFrame:
    """Add `component` to nodes at integer `x`, `y`: the minimum point in their connected component.

    An edge connects nearby points `x`, `y` and `x2`, `y2` with the same key. Components are first
    computed within tiles of the given size. Only those spanning tiles are merged recursively using
    tiles 32 times as wide, so any chain takes a few passes and no task loads a whole component.
    """
    default_label = F.struct(wide("x").alias("x"), wide("y").alias("y"))
    labelled = nodes.join(
        _connected_components(edges, keys, tile), [*keys, "x", "y"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", default_label))


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for a forest of `node` and `parent` (null for roots).

    Uses pointer jumping: each iteration doubles the distance covered, so depth d takes log2(d)
    iterations. Nodes whose root is resolved are not joined again.
    """
    is_root = F.col("parent").isNull()
    pointers = checkpoint(
        parent_links.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            F.when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("done"),
        )
    )
    while not (unresolved := pointers.filter("NOT done")).isEmpty():
        ancestors = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("above"),
        )
        depth = F.col("depth") + F.col("above.depth")
        updated = unresolved.join(ancestors, "root").select(
            "node", "above.root", depth.alias("depth"), "above.done"
        )
        pointers = checkpoint(
            pointers.filter("done").unionByName(updated).hint("rebalance")
        )
    return pointers.drop("done")


def _connected_components(
    edges: DataFrame, keys: Sequence[str], tile: tuple[int, int]
) -> DataFrame:
    """Return the keys, `x`, `y` and `component` of every point that has an edge."""
    width, height = tile
    # Truncate rather than floor, so tiles on either side of 0 merge as the tile size grows.
    tiled_edges = edges.withColumns(
        {"tile_x": wide(F.col("x") / width), "tile_y": wide(F.col("y") / height)}
    )
    schema = build_schema(
        edges.select(*keys).schema, x=LONG, y=LONG, root_x=LONG, root_y=LONG
    )
    root = F.struct(F.col("root_x").alias("x"), F.col("root_y").alias("y"))
    points = checkpoint(
        tiled_edges.groupBy(*keys, "tile_x", "tile_y")
        .applyInArrow(lambda tile_edges: _label_tile(tile_edges, keys), schema)
        .groupBy(*keys, "x", "y")
        .agg(F.collect_set(root).alias("roots"))
        .withColumn("component", F.array_min("roots"))
    )
    boundary_points = points.filter(F.size("roots") > 1)
    if boundary_points.isEmpty():
        return points.drop("roots")
    cross_tile_edges = (
        boundary_points.select(
            *keys, "component.*", F.inline("roots").alias("x2", "y2")
        )
        .filter("x != x2 OR y != y2")
        .distinct()
    )
    points_by_root = points.select(
        *keys, F.struct("x", "y").alias("point"), "component.*"
    )
    merged = label_components(
        points_by_root,
        cross_tile_edges,
        keys,
        (width * TILE_GROWTH, height * TILE_GROWTH),
    )
    return merged.select(*keys, "point.*", "component")


def _label_tile(edges: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Label each edge endpoint with the minimum point connected to it by this tile's edges."""
    endpoints = np.column_stack(
        [edges[name].to_numpy() for name in ("x", "y", "x2", "y2")]
    )
    points, index = np.unique(
        endpoints.reshape(-1, 2).astype("int64"), axis=0, return_inverse=True
    )
    left, right = index.reshape(-1, 2).T
    root = np.arange(len(points))
    while (root[left] != root[right]).any():
        min_root, max_root = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root[root] != root).any():
            root = root[root]
    labels = dict(zip(("x", "y", "root_x", "root_y"), (*points.T, *points[root].T)))
    return pa.table(
        {**{key: pa.repeat(edges[key][0], len(points)) for key in keys}, **labels}
    )
