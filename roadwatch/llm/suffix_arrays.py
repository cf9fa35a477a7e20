"""In-memory suffix arrays and longest previous factor (LPF) arrays for a single task's data."""

import numpy as np

# Minimum XOR of two big-endian words whose first differing byte is the 1st to 8th from the end.
BYTE_THRESHOLDS = np.array([256**n for n in range(8)], np.uint64)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the ascending `starts`.

    Suffixes are compared on their first `depth` bytes and must be at least that long. The sort is
    stable. Each pass reads the next eight bytes of only those suffixes that are still tied.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=1)
    suffixes = starts.copy()
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    active = np.arange(len(starts))
    tied = active > 0
    for offset in range(0, depth, 8):
        if not len(active):
            break
        excess_bits = 8 * max(offset + 8 - depth, 0)
        keys = (
            words[suffixes[active] + offset].astype(np.uint64)
            >> excess_bits
            << excess_bits
        )
        if (inversions := tied[1:] & (keys[1:] < keys[:-1])).any():
            group_ids = np.cumsum(~tied)
            unsorted = np.flatnonzero(
                np.isin(group_ids, group_ids[1:][inversions], kind="table")
            )
            order = unsorted[np.lexsort((keys[unsorted], group_ids[unsorted]))]
            keys[unsorted], suffixes[active[unsorted]] = (
                keys[order],
                suffixes[active[order]],
            )
        split_idx = 1 + np.flatnonzero(tied[1:] & (keys[1:] != keys[:-1]))
        tail_lengths = np.searchsorted(
            BYTE_THRESHOLDS, keys[split_idx] ^ keys[split_idx - 1], side="right"
        )
        lcp[active[split_idx]] = offset + 8 - tail_lengths
        tied[split_idx] = False
        unresolved = tied | np.append(tied[1:], False)
        active = active[unresolved]
        tied = tied[unresolved]
    return suffixes, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix order.

    The best match is with the previous or next smaller position in the suffix array (Crochemore and
    Ilie, 2008). Matches shorter than `min_length` bytes are reported as 0. Pass negated positions
    to get the longest match at a later position instead.
    """
    reversed_lcp = np.append(lcp[:1], lcp[:0:-1])
    return np.maximum(
        _match_with_previous_smaller(positions, lcp, min_length),
        _match_with_previous_smaller(positions[::-1], reversed_lcp, min_length)[::-1],
    )


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position.

    Uses pointer jumping: each suffix follows its candidate's pointer and tracks the minimum LCP.
    """
    candidates = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[candidates[active]] > positions[active]]):
        skipped = candidates[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        candidates[active] = candidates[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
