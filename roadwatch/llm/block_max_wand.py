"""Block-max WAND retrieval of all inverted index entries that reach a score threshold.

Implements Ding and Suel's algorithm (2011) on blocks of consecutive entries, with the live-block
filter of Dimopoulos, Nepomnyachiy and Suel (2013). The threshold is fixed, so block upper bounds
are precomputed for a whole batch of queries, and cursors skip blocks that cannot reach it.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd

from roadwatch.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_ENTRIES = 4
BOUNDS_PER_BATCH = 2**20

# Terms that occur in at least this fraction of the blocks store their block maxima as a dense row.
DENSITY_THRESHOLD = 1 / 16


class InvertedIndex:
    """Posting lists with max weights. A score sums the weights of a query's distinct terms."""

    def __init__(
        self, term_hashes: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ):
        """Index postings given as parallel arrays of term hash, entry id and positive weight."""
        vocabulary, terms = np.unique(term_hashes, return_inverse=True)
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        self.vocabulary = pd.Index(vocabulary)
        self.starts = lengths_to_offsets(np.bincount(terms))
        self.maxima = np.maximum.reduceat(self.weights, self.starts[:-1])

        blocks = self.entries // BLOCK_ENTRIES
        self.n_blocks = int(blocks.max()) + 1
        run_starts = np.flatnonzero(np.diff(terms * self.n_blocks + blocks, prepend=-1))
        self.blocks, self.block_maxima = blocks[run_starts], np.maximum.reduceat(
            self.weights, run_starts
        )
        self.block_starts = lengths_to_offsets(np.bincount(terms[run_starts]))

        is_dense = np.diff(self.block_starts) >= DENSITY_THRESHOLD * self.n_blocks
        self.dense_rows = np.where(is_dense, is_dense.cumsum() - 1, -1)
        self.dense = np.zeros((is_dense.sum(), self.n_blocks), np.float32)
        row = self.dense_rows[terms[run_starts]]
        self.dense[row[row >= 0], self.blocks[row >= 0]] = self.block_maxima[row >= 0]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that reaches `threshold`, which must be positive.

        `queries` and `terms` are parallel arrays of query ids and `vocabulary` indices. They do
        not need to be sorted.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        queries, terms = pairs >> 32, pairs & (2**32 - 1)
        offsets = lengths_to_offsets(np.bincount(queries))
        batch_size = max(1, BOUNDS_PER_BATCH // max(self.dense.shape))
        for start in range(0, len(offsets) - 1, batch_size):
            n_queries = min(batch_size, len(offsets) - 1 - start)
            batch = slice(offsets[start], offsets[start + n_queries])
            # The margin allows for float32 rounding error in the upper bounds.
            is_live = (
                self._block_bounds(queries[batch] - start, terms[batch], n_queries)
                >= 0.9999 * threshold
            )
            for query in np.flatnonzero(is_live.any(axis=1)).tolist():
                query_terms = terms[offsets[start + query] : offsets[start + query + 1]]
                for hit in self._wand(
                    query_terms, np.flatnonzero(is_live[query]).tolist(), threshold
                ):
                    yield start + query, *hit

    def _block_bounds(
        self, queries: np.ndarray, terms: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Return a score upper bound per query and block: the sum of the terms' block maxima."""
        row = self.dense_rows[terms]
        is_sparse = row < 0
        term_indicators = np.zeros((n_queries, len(self.dense)), np.float32)
        term_indicators[queries[~is_sparse], row[~is_sparse]] = 1
        starts = self.block_starts[terms[is_sparse]]
        counts = self.block_starts[terms[is_sparse] + 1] - starts
        positions = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(queries[is_sparse], counts) * self.n_blocks
            + self.blocks[positions]
        )
        sparse_bounds = np.bincount(
            flat_indices, self.block_maxima[positions], n_queries * self.n_blocks
        )
        return term_indicators @ self.dense + sparse_bounds.reshape(n_queries, -1)

    def _wand(
        self, terms: np.ndarray, live_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries = memoryview(self.entries)
        weights = memoryview(self.weights)
        starts = self.starts[terms]
        ends = self.starts[terms + 1]
        columns = (self.entries[starts], starts, ends, self.maxima[terms])
        cursors = list(zip(*(column.tolist() for column in columns)))
        target = 0
        while (block := bisect_left(live_blocks, target // BLOCK_ENTRIES)) < len(
            live_blocks
        ):
            target = max(target, live_blocks[block] * BLOCK_ENTRIES)
            cursors = sorted(
                (entries[new_pos], new_pos, end, max_weight)
                for entry, pos, end, max_weight in cursors
                if (
                    new_pos := (
                        pos
                        if entry >= target
                        else bisect_left(entries, target, pos, end)
                    )
                )
                < end
            )
            # Entries before the pivot appear in too few posting lists to reach the threshold.
            upper_bound = 0.0
            for pivot, _, _, max_weight in cursors:
                if (upper_bound := upper_bound + max_weight) >= threshold:
                    break
            else:
                return
            if pivot == target:
                score = sum(
                    weights[pos] for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= threshold:
                    yield pivot, score
            target = max(pivot, target + 1)
