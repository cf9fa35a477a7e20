"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Trie nodes are traversed in pairs. A pair accumulates one error for each bit where its paths
differ, and is pruned once it exceeds the error budget for its depth.

The budget grows with depth. Split the bits into k + 1 cyclic blocks. If two fingerprints differ in
at most k bits, there is a starting block from which the first j blocks contain fewer than j errors
for every j (the cycle lemma). Searching one trie per starting block under that budget therefore
finds every link, and prunes much earlier than a single trie that allows all k errors at its root.

Spark traverses the upper levels of the tries, with one row per fingerprint and active node pair
containing it. A pair is expanded until it fits in one task, so large clusters of near-duplicates
are split rather than truncated. Each task then traverses its remaining subtrees locally.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.numbers import explode_literals
from roadwatch.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from roadwatch.llm.components import union_find
from roadwatch.llm.frames import Columns, find_group_starts, map_groups, stored
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.operators.multisets import union_by_name

PAIR_ROWS = 200_000
BITS_PER_DESCENT = 4
BATCH_ROWS = 20_000
PAIRS_PER_BATCH = 20_000

# Identifies a node pair by its trie rotation, depth, XOR of the two prefixes, and smaller prefix.
NODE_PAIR_KEY = ["rotation", "depth", "flips", "prefix"]


def find_hamming_links(
    nodes: DataFrame, max_distance: int, max_pair_rows: int = PAIR_ROWS
) -> DataFrame:
    """Return (`node`, `other`) edges linking the distinct fingerprints in the `node` column.

    The edges have the same connected components as all pairs within `max_distance` bits, but each
    task returns only a spanning forest. No task receives a node pair with more than
    `max_pair_rows` fingerprints.
    """
    if not 0 <= max_distance < 64 or max_pair_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and pair_rows at least 2")
    rotations = _block_starts(max_distance)
    depth = 64 // len(rotations)
    rows = nodes.select(
        "node", explode_literals(*rotations).alias("rotation")
    ).selectExpr(
        "rotation",
        "shiftleft(node, rotation) | shiftrightunsigned(node, 64 - rotation) AS key",
        "0L AS flips",
    )
    bounded_dfs = []
    while True:
        rows = _with_depth_and_prefix(rows, depth)
        sizes = rows.groupBy(*NODE_PAIR_KEY).count()
        hot_keys = broadcast_if_small(
            sizes.filter(F.col("count") > max_pair_rows).drop("count")
        )
        if hot_keys.isEmpty():
            break
        bounded_dfs.append(rows.join(hot_keys, NODE_PAIR_KEY, "left_anti"))
        n_bits = min(BITS_PER_DESCENT, 64 - depth)
        depth += n_bits
        rows = stored(
            _descend(rows.join(hot_keys, NODE_PAIR_KEY), depth, n_bits, max_distance)
        )
    traverse = partial(_link_subtrees, max_distance=max_distance)
    return map_groups(
        union_by_name(rows, *bounded_dfs),
        NODE_PAIR_KEY,
        traverse,
        "node long, other long",
        BATCH_ROWS,
    )


def _block_starts(max_distance: int) -> list[int]:
    return [64 * block // (max_distance + 1) for block in range(max_distance + 1)]


def _error_budget(rotation: int, depth: int, max_distance: int) -> int:
    """Return the errors allowed in the leading `depth` bits: one per block entered after the first."""
    return sum(
        0 < (start - rotation) % 64 < depth for start in _block_starts(max_distance)
    )


def _with_depth_and_prefix(rows: DataFrame, depth: int) -> DataFrame:
    prefix, other_prefix = (
        F.shiftrightunsigned(F.expr(expr), 64 - depth)
        for expr in ("key", "key ^ flips")
    )
    return rows.withColumns(
        {"depth": F.lit(depth), "prefix": F.least(prefix, other_prefix)}
    )


def _descend(rows: DataFrame, depth: int, n_bits: int, max_distance: int) -> DataFrame:
    """Explode each row into all within-budget node pairs `n_bits` levels down, at `depth`."""
    budgets = F.array(
        *(F.lit(_error_budget(rotation, depth, max_distance)) for rotation in range(64))
    )
    return (
        rows.withColumn("turns", explode_literals(*range(2**n_bits)))
        .withColumn("flips", F.expr(f"flips | shiftleft(bigint(turns), {64 - depth})"))
        .filter(F.bit_count("flips") <= budgets[F.col("rotation")])
        .select("rotation", "key", "flips")
    )


def _link_subtrees(rows: pa.Table, max_distance: int) -> Columns:
    """Return a spanning forest of the links under a batch of node pairs."""
    forests = []
    boundaries = [*find_group_starts(rows, ["rotation", "depth"]), len(rows)]
    for start, end in zip(boundaries, boundaries[1:]):
        level = rows[start:end]
        rotation, depth = level["rotation"][0].as_py(), level["depth"][0].as_py()
        keys, pairs = _build_key_ranges(level, depth)
        budgets = [
            _error_budget(rotation, n_bits, max_distance) for n_bits in range(65)
        ]
        roots = _TrieTraversal(keys, budgets).run(pairs, depth)
        nodes = ((keys >> rotation) | (keys << (-rotation % 64))).view(np.int64)
        forests.append(np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]])
    return dict(zip(("node", "other"), np.concatenate(forests, axis=1)))


def _build_key_ranges(rows: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys sorted within each node pair, and each pair's two index ranges."""
    offsets = np.append(find_group_starts(rows, NODE_PAIR_KEY), len(rows))
    keys = rows["key"].to_numpy().view(np.uint64)
    in_left_node = (keys >> (64 - depth)).view(np.int64) == rows["prefix"].to_numpy()
    starts, ends = offsets[:-1], offsets[1:]
    splits = starts + np.diff(lengths_to_offsets(in_left_node)[offsets])
    is_self_pair = rows["flips"].to_numpy()[starts] == 0
    pairs = np.stack([starts, splits, np.where(is_self_pair, starts, splits), ends])
    return (
        keys[np.lexsort((keys, ~in_left_node, offsets_to_parent_indices(offsets)))],
        pairs,
    )


class _TrieTraversal:
    """In-memory traversal of the subtrees below a set of node pairs.

    A node is an index range into the sorted keys. A node pair is a column of five integers: the
    start and end of both ranges, and the accumulated error count.
    """

    def __init__(self, keys: np.ndarray, budgets: list[int]):
        self.keys, self.budgets = keys, budgets
        self.roots = np.arange(len(keys))
        self.runs = np.arange(len(keys))
        self.zeros_before: dict[int, np.ndarray] = {}

    def run(self, ranges: np.ndarray, depth: int) -> np.ndarray:
        """Return each key's union-find root, using batched depth-first search to bound memory."""
        stack = [
            (depth, np.vstack([ranges, np.zeros_like(ranges[0])]).astype(np.int32))
        ]
        while stack:
            depth, pairs = stack.pop()
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])]
            if pairs.shape[1] > PAIRS_PER_BATCH:
                stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            elif (pairs := self._undecided(pairs)).size:
                stack.append((depth + 1, self._children(pairs, depth)))
        return self.roots

    def _undecided(self, pairs: np.ndarray) -> np.ndarray:
        """Compare one leaf from each node, merge matches, and prune pairs that can add no links.

        Pairs of single leaves and pairs already within one component are pruned. The latter
        avoids quadratic cost on dense clusters.
        """
        a_first = pairs[0]
        a_last = pairs[1] - 1
        b_first = pairs[2]
        b_last = pairs[3] - 1
        is_match = (
            np.bitwise_count(self.keys[a_first] ^ self.keys[b_last]) <= self.budgets[64]
        )
        if (
            roots := union_find(self.roots, a_first[is_match], b_last[is_match])
        ) is not self.roots:
            self.roots, self.runs = roots, lengths_to_offsets(roots[1:] != roots[:-1])
        same_component = (
            (self.runs[a_first] == self.runs[a_last])
            & (self.runs[b_first] == self.runs[b_last])
            & (roots[a_first] == roots[b_first])
        )
        return pairs[:, ~same_component & ((a_first < a_last) | (b_first < b_last))]

    def _children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        if depth not in self.zeros_before:
            is_zero = (self.keys >> (63 - depth)) & 1 == 0
            self.zeros_before[depth] = lengths_to_offsets(is_zero).astype(np.int32)
        zeros = self.zeros_before[depth]
        a_low, a_high, b_low, b_high, errors = pairs
        a_mid = a_low + zeros[a_high] - zeros[a_low]
        b_mid = b_low + zeros[b_high] - zeros[b_low]
        has_budget = errors < self.budgets[depth + 1]
        is_distinct = a_low != b_low
        return np.hstack(
            [
                np.stack([a_low, a_mid, b_low, b_mid, errors]),
                np.stack([a_mid, a_high, b_mid, b_high, errors]),
                np.stack([a_low, a_mid, b_mid, b_high, errors + 1])[:, has_budget],
                np.stack([a_mid, a_high, b_low, b_mid, errors + 1])[
                    :, has_budget & is_distinct
                ],
            ]
        )
