"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from roadwatch.llm.components import label_components
from roadwatch.llm.frames import Columns, stored, unique_column_name, with_text_columns
from roadwatch.llm.hamming_trie import find_hamming_links
from roadwatch.llm.words import split_on_whitespace
from roadwatch.operators.joins import broadcast_if_small

SEED = 42
SHINGLES_PER_BATCH = 100_000

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, 64-bit `fingerprint` and `component_id` per row, ignoring other columns.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 hashes of the text's shingles, including duplicates. A text with
    fewer than `shingle_words` words is a single shingle. Null or blank text has fingerprint 0 and
    is matched like any other. Fingerprints are connected if their Hamming distance is at most
    `max_distance`. `component_id` is the minimum `doc_id` in the connected component, and is null
    only if all ids in that component are null.

    Fingerprints are deduplicated first, so any number of copies adds only one entry to the search.
    """
    fingerprints = stored(
        _with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    nodes = stored(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    # Materialise the edges to separate two Python steps, which would each need a worker per core.
    edges = stored(find_hamming_links(nodes.select("node"), max_distance))
    components = label_components(nodes, edges)
    return fingerprints.join(components, F.col("fingerprint") == F.col("node")).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the minimum `doc_id` per near-duplicate group, preserving all columns.

    Rows with a null id cannot be distinguished and are all kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    memberships = stored(
        group_near_duplicates(
            docs.filter("doc_id IS NOT NULL"), shingle_words, max_distance
        )
        .groupBy("doc_id", "component_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.when(is_representative, F.col("fingerprint"))).alias("kept"),
        )
    )
    id_counts = memberships.groupBy("doc_id").agg(
        F.sum("rows").alias("n"), F.count("kept").alias("wins")
    )
    duplicate_ids = broadcast_if_small(
        id_counts.filter("n > 1 OR wins = 0").select("doc_id")
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])

    # Use fingerprints to disambiguate rows that share a representative's id.
    ambiguous_ids = id_counts.filter("n > 1 AND wins > 0").select("doc_id")
    if ambiguous_ids.isEmpty():
        return unique_docs
    row_col = unique_column_name(docs, "whole")
    candidates = docs.select("doc_id", "text", F.struct("*").alias(row_col))
    representatives = memberships.select("doc_id", F.col("kept").alias("fingerprint"))
    return unique_docs.union(
        _with_fingerprints(
            candidates.join(ambiguous_ids, "doc_id", "left_semi"), shingle_words
        )
        .join(representatives, ["doc_id", "fingerprint"], "left_semi")
        .groupBy("doc_id", "fingerprint")
        .agg(F.min_by(row_col, F.coalesce("text", F.lit(""))).alias(row_col))
        .select(f"{row_col}.*")
    )


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return with_text_columns(
        docs, partial(_compute_simhash, width=shingle_words), "fingerprint long"
    )


def _compute_simhash(texts: pa.Array, width: int) -> Columns:
    words, offsets = split_on_whitespace(texts)
    # Append a space to every word so that each shingle is a slice of a single buffer.
    buffer, word_starts = flatten_bytes(pc.binary_join_element_wise(words, b"", b" "))
    buffer, n_words = buffer.tobytes(), np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_indices = offsets_to_parent_indices(lengths_to_offsets(n_shingles))
    first_word = concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_word]
    ends = word_starts[np.minimum(first_word + width, offsets[text_indices + 1])] - 1

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                text_indices[batch] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += (
                byte_counts.reshape(-1, 256).astype(float) @ BYTE_TO_BITS
            )
    bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }
