"""Whitespace and alphanumeric word tokenization for batches of UTF-8 texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadwatch.llm.arrays import SpanHasher, lengths_to_offsets

# Maps each Basic Multilingual Plane code point to its lowercase form, or 0 if not alphanumeric.
CASE_FOLD_TABLE = np.array(
    [ord(char.lower()[0]) if char.isalnum() else 0 for char in map(chr, range(2**16))],
    np.uint16,
)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace; return binary tokens and per-text offsets."""
    # Copy the input because Arrow's `ascii_lower` mishandles sliced arrays.
    as_strings = (
        pa.concat_arrays([texts]).cast(pa.large_binary()).view(pa.large_string())
    )
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(as_strings))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and per-text offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


class Terms:
    """The alphanumeric tokens in a batch of texts, identified by case-insensitive hashes.

    `starts` and `ends` are each term's bounds in `codes`. `offsets` holds the index of each text's
    first term, and `text_offsets` the index of its first code point.
    """

    def __init__(self, texts: list[str]):
        self.codes, self.text_offsets = to_code_points(texts)
        case_folded = CASE_FOLD_TABLE.take(self.codes, mode="clip")
        boundaries = np.flatnonzero(np.diff(case_folded > 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self._spans = SpanHasher(case_folded)
        self.hashes = self._spans.of(self.starts, self.ends)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of terms longer than `length` and hashes of their `length` prefix."""
        term_idx = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[term_idx]
        return term_idx, ~self._spans.of(starts, starts + length)
