"""Connected components of an arbitrary graph, such as the links between near-duplicates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import Columns, map_batches, stored
from roadwatch.sources.scratch import checkpoint

LINKS_AT_ONCE = 500_000

# Stars converge while the node order is fixed, but long chains need a reseeded order to shrink.
PASSES_PER_ORDER = 3


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to distinct nodes: the minimum `least_id` in their connected component.

    Nodes are 64-bit integers in the `node` column, and each edge connects `node` to `other`.
    """
    with_roots = stored(nodes.join(_find_roots(edges), "node", "left"))
    min_ids = (
        with_roots.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("least_id").alias("least"))
    )
    return (
        with_roots.withColumn("root", F.coalesce("root", "node"))
        # Materialize first: Spark cannot split a skewed join if the other side is an aggregation.
        .join(stored(min_ids), "root", "left").select(
            *nodes.columns, F.coalesce("least", "least_id").alias("component_id")
        )
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return the smallest member of every element's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_roots(edges: DataFrame, pass_index: int = 0) -> DataFrame:
    """Map each `node` that has an edge to a `root` shared by its whole component.

    Each task contracts its edges to stars. A node in several stars connects their centres, which
    gives a smaller graph for the next pass. The centre is the node with the smallest hash, so the
    number of passes is logarithmic in a chain's length. Regardless of its degree, a node
    contributes one shuffled row per task and batch of edges.
    """

    def hash_node(node):
        return F.xxhash64(node, F.lit(pass_index // PASSES_PER_ORDER))

    hashed_edges = edges.select(
        "node", "other", hash_node("node").alias("a"), hash_node("other").alias("b")
    )
    stars = map_batches(
        hashed_edges,
        partial(_contract_batches, at_once=LINKS_AT_ONCE),
        "node long, root long",
    )
    min_hash_root = F.array_min(
        F.transform("roots", lambda root: F.struct(hash_node(root), root.alias("id")))
    )
    nodes = checkpoint(
        stars.groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .withColumn("root", min_hash_root.id)
    )
    shared_nodes = nodes.filter(F.size("roots") > 1)
    if not shared_nodes.count():
        return nodes.drop("roots")
    root_edges = shared_nodes.select(
        F.col("root").alias("node"), F.explode("roots").alias("other")
    )
    final_roots = _find_roots(
        root_edges.filter("node != other").distinct(), pass_index + 1
    ).toDF("root", "top")
    return nodes.join(final_roots, "root", "left").select(
        "node", F.coalesce("top", "root").alias("root")
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[Columns]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> Columns:
    src, dst, src_hash, dst_hash = (column.to_numpy() for column in edges.columns)
    _, first_indices, local_ids = np.unique(
        np.concatenate([src_hash, dst_hash]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([src, dst])[first_indices]
    roots = union_find(
        np.arange(len(nodes)), local_ids[: len(src)], local_ids[len(src) :]
    )
    return {"node": nodes, "root": nodes[roots]}
