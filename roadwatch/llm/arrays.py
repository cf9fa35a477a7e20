"""NumPy helpers for ragged arrays, used by tasks to vectorize work over a batch of texts."""

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all (start, length) pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and their offsets. Expects no nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        terms = np.cumprod(np.full(len(symbols), HASH_BASE, np.uint64))
        terms *= symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._to_origin = np.full(len(symbols) + 1, HASH_BASE_INVERSE, np.uint64)
        self._to_origin[0] = 1
        np.cumprod(self._to_origin, out=self._to_origin)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._to_origin[starts]).view(
            np.int64
        )

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width, indexed by start position."""
        return self.of(slice(None, -width), slice(width, None))
