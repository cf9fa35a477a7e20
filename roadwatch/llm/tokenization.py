"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from roadwatch.llm.frames import Columns, map_batches, iter_text_slices, text_bytes
from roadwatch.llm.words import decode_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The two regex engines may disagree on characters outside stable Unicode ranges and very long runs.
FALLBACK_TEXT_PATTERN = r"[^\t\n\r -~\x{A1}-\x{52F}\x{2010}-\x{2027}]|\s{100}|\S{500}"

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to every document, so a null or empty text has one token. Only documents
    longer than `capacity` are split: the first piece holds the remainder and the rest are full.
    `ids` is packed as little-endian uint32. Each input row is treated as a separate document
    regardless of its id, and other columns are ignored.

    `tokenizer_path` points to a `tokenizers` file and defaults to `byte_bpe_50k.json` in
    `$TOKENIZER_DIR`. It is read on the driver and serialized with the tasks.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as file:
        tokenize = partial(
            _tokenize_batches, definition=file.read(), capacity=capacity, end_id=end_id
        )
    return map_batches(
        docs.select("doc_id", text_bytes().alias("text")), tokenize, PIECE_SCHEMA
    )


class Encoder:
    """Encodes texts to the same ids as `tokenizers`, without adding special tokens.

    For a plain byte-level BPE, `tiktoken` applies the same merges five times as fast. It is loaded
    with the same vocabulary and used as a fast path wherever the two libraries must agree.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.added = [token["content"] for token in config["added_tokens"]]
        self.merger = _build_tiktoken_encoding(config)
        self._tokenizer = None

    @property
    def tokenizer(self) -> Tokenizer:
        """The fallback tokenizer, loaded lazily because it is large and most tasks don't use it."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        fallback_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), FALLBACK_TEXT_PATTERN
        )
        for text, needs_fallback in zip(texts, fallback_mask.to_pylist()):
            if (
                self.merger is None
                or needs_fallback
                or any(token in text for token in self.added)
            ):
                yield np.array(
                    self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
                )
            else:
                yield self.merger.encode_to_numpy(text, disallowed_special=())


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build an equivalent `tiktoken` encoding from a tokenizer config.

    Returns None unless the tokenizer is a plain byte-level BPE whose ids follow its merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # Byte-level vocabularies keep printable Latin-1 bytes as is and map the rest to U+0100 onwards.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable_bytes), 256)
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"].get(token)
        for token in [*map(chr, [*printable_bytes, *unicode_to_byte]), *merged_tokens]
    }
    if None in ranks.values():
        return None
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoder, eos = None, np.array([end_id], np.uint32)
    for batch in batches:
        encoder = encoder or Encoder(definition)
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            encoded = list(encoder.encode(decode_texts(texts)))
            token_ids = np.concatenate(
                [part for ids in encoded for part in (ids, eos)]
            ).astype("<u4")
            token_counts = np.array([len(ids) + 1 for ids in encoded])
            n_pieces = -(-token_counts // capacity)
            text_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            piece_idx = concat_ranges(0, n_pieces)
            ends = (
                token_counts[text_idx] - (n_pieces[text_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * 4),
                pa.py_buffer(token_ids),
            ]
            yield {
                "doc_id": batch["doc_id"].take(row_offset + text_idx),
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(text_idx), buffers),
            }
            row_offset += len(texts)
