"""Exact substring deduplication using longest previous factor (LPF) arrays.

A window is a substring of `min_bytes` bytes within one document. It duplicates an earlier window if
its LPF is at least that long; the mirrored array shows whether it has a later duplicate.

The corpus suffix array is built in independent buckets. Windows are bucketed by their anchor, or
minimizer: the minimum hash of their fixed-length substrings. Identical windows share an anchor and
adjacent windows usually do, so a run of windows is shuffled as one segment. Three steps keep the
buckets small:

* An anchor that occurs only once cannot have duplicates, so its bytes are never shuffled.
* Segments are deduplicated by length and two 64-bit hashes; only the first occurrence is sorted.
* Segments of a skewed anchor are split recursively with longer anchors, up to the full window.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import SpanHasher, flatten_bytes, concat_ranges
from roadwatch.llm.frames import (
    SLICE_BYTES,
    Columns,
    left_join_columns,
    evaluate_once,
    map_batches,
    map_groups,
    stored,
    text_bytes,
)
from roadwatch.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.operators.multisets import union_by_name

MIN_BYTES = 200
SEGMENTS_PER_BUCKET = 8192
SEGMENTS_PER_BATCH = 512

# Each recursive split divides the number of candidate anchor substrings per window by this factor.
NARROWING = 12

# Document key: the id plus a text hash that distinguishes rows sharing an id.
DOC_KEY = ["doc", "version"]
SEGMENT_KEY = ["anchor", "digest", "length"]
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    max_bucket_size: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Add `removed_spans` (maximal ranges of duplicated UTF-8 bytes) and `kept_bytes`.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs earlier,
    ordered by `doc_id` and then position. If `keep_first` is false, every occurrence is removed.
    Matches may overlap or occur within one document, but never cross document boundaries, and all
    are evaluated against the original input. The output is binary because a span boundary may fall
    inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Null ids sort last. Rows with the same id
    and text are duplicates of each other, and neither counts as earlier. `max_bucket_size` limits
    how many segments of one anchor a task sorts; it does not affect the result.
    """
    if min_bytes < 1 or max_bucket_size < 1:
        raise ValueError("min_bytes and bucket_segments must be positive")
    join_keys = {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "version": F.hash(text_bytes()),
    }
    texts = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        F.lit(0).alias("base"),
        text_bytes().alias("bytes"),
    ).filter(F.length("bytes") >= min_bytes)
    duplicates = _find_duplicate_spans(
        texts, min_bytes, max(1, 2 * min_bytes // 3), max_bucket_size
    )
    spans = stored(
        _merge_spans(duplicates.filter("is_later") if keep_first else duplicates)
    )
    return (
        left_join_columns(docs, spans, join_keys)
        .withColumn(
            "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_SCHEMA))
        )
        .withColumn("kept_bytes", _remove_spans(text_bytes(), F.col("removed_spans")))
    )


def _find_duplicate_spans(
    texts: DataFrame, width: int, choices: int, max_bucket_size: int
) -> DataFrame:
    """Return the document spans (`start`, `end`) in which every window occurs more than once.

    `is_later` flags spans whose windows also occur earlier. Each input row holds a document's
    `bytes` starting at offset `base`. `choices` is the number of candidate anchors per window.
    """
    segments = stored(
        map_batches(
            texts.select(*DOC_KEY, "base", "bytes"),
            partial(_split_into_segments, width=width, choices=choices),
            "doc long, version int, base int, start int, length int, "
            "anchor long, digest long, recurs boolean",
        )
    )
    occurrences = F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("n")
    # Materialize first: Spark only splits skewed join partitions if neither side is an aggregate.
    repeated_anchors = stored(
        segments.groupBy("anchor").agg(occurrences).filter("n > 1").drop("n")
    )
    candidates = stored(
        segments.drop("recurs").join(repeated_anchors, "anchor", "left_semi")
    )
    position = F.struct(*DOC_KEY, "start", "base")
    distinct_segments = stored(
        candidates.groupBy(*SEGMENT_KEY).agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
    )
    exact_duplicates = candidates.join(
        distinct_segments.filter("copies > 1"), SEGMENT_KEY
    ).select(
        *DOC_KEY,
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        (position != F.col("first")).alias("is_later"),
    )

    first_occurrences = stored(
        _fetch_segment_bytes(
            distinct_segments.select("anchor", "length", "first.*"), texts
        )
    )
    bucket_sizes = distinct_segments.groupBy("anchor").count()
    skewed_anchors = broadcast_if_small(
        bucket_sizes.filter(F.col("count") > max_bucket_size).select("anchor")
    )
    span_dfs = [exact_duplicates]
    if choices > 1 and not skewed_anchors.isEmpty():
        skewed_segments = stored(
            first_occurrences.join(skewed_anchors, "anchor", "left_semi")
        )
        span_dfs.append(
            _find_duplicate_spans(
                skewed_segments, width, max(1, choices // NARROWING), max_bucket_size
            )
        )
        first_occurrences = first_occurrences.join(
            skewed_anchors, "anchor", "left_anti"
        )
    schema = "doc long, version int, start int, end int, is_later boolean"
    find_ranges = partial(_find_repeated_ranges, width=width)
    return union_by_name(
        *span_dfs,
        map_groups(
            first_occurrences, ["anchor"], find_ranges, schema, SEGMENTS_PER_BATCH
        ),
    )


def _fetch_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each segment's `bytes`, returning the schema of `texts` plus an `anchor` column."""
    segments_by_text = segments.groupBy(*DOC_KEY, "base").agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("wanted")
    )

    def extract_segment(segment: Column) -> Column:
        data = F.substring(
            "bytes", segment["start"] - F.col("base") + 1, segment["length"]
        )
        return F.struct(segment["anchor"], segment["start"], data)

    dedup_window = Window.partitionBy(*DOC_KEY, "base").orderBy(
        F.length("bytes").desc()
    )
    return (
        texts.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(segments_by_text, [*DOC_KEY, "base"])
        .select(
            *DOC_KEY,
            F.inline(F.transform("wanted", extract_segment)).alias(
                "anchor", "base", "bytes"
            ),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Spark concatenates strings bytewise, even invalid UTF-8."""

    def slice_between_spans(value: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(value))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(value, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(evaluate_once(data, slice_between_spans), "").cast("binary")


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int, choices: int
) -> Iterator[Columns]:
    """Split texts into segments of up to `choices` consecutive windows that share an anchor.

    `recurs` flags segments in which the anchor occurs more than once.
    """
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        doc, version, base = (batch[name].to_numpy() for name in (*DOC_KEY, "base"))
        last_window = offsets[1:] - width
        boundaries = np.sort(np.concatenate([offsets, last_window + 1]))
        for low, high in pairwise(_slab_boundaries(offsets, width)):
            chunk = data[low : high + width - 1]
            hashes = SpanHasher(chunk).of_windows(width - choices + 1)
            anchors = _sliding_minimum(hashes, choices)
            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [low, low + len(is_run_start)]))
                ]
                - low
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            n_segments = -(-np.diff(run_starts, append=len(is_run_start)) // choices)
            starts = (
                np.repeat(run_starts, n_segments)
                + concat_ranges(0, n_segments) * choices
            )
            lengths = np.diff(starts, append=len(is_run_start)) + width - 1

            # An anchor recurs if it is still the minimum after its substring leaves the window.
            recurrences = np.flatnonzero(
                (hashes[: len(is_run_start) - 1] == anchors[:-1]) & ~is_run_start[1:]
            )
            recurs = np.zeros(len(starts), bool)
            recurs[np.searchsorted(starts, recurrences, side="right") - 1] = True

            text_idx = np.searchsorted(offsets, low + starts, side="right") - 1
            in_bounds = low + starts <= last_window[text_idx]
            starts, lengths, text_idx, raw = (
                starts[in_bounds],
                lengths[in_bounds],
                text_idx[in_bounds],
                chunk.tobytes(),
            )
            spans = zip(starts.tolist(), (starts + lengths).tolist())
            digests = [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in spans]
            yield {
                "doc": doc[text_idx],
                "version": version[text_idx],
                "base": base[text_idx],
                "start": base[text_idx] + low + starts - offsets[text_idx],
                "length": lengths,
                "anchor": anchors[starts],
                "digest": np.array(digests, np.uint64).view(np.int64),
                "recurs": recurs[in_bounds],
            }


def _slab_boundaries(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the offsets at which to split a batch's windows into chunks.

    Identical texts are split the same way regardless of their position in the batch.
    """
    end = offsets[-1] - width + 1
    text_splits = offsets[
        np.searchsorted(offsets, np.arange(0, end, SLICE_BYTES), side="right") - 1
    ]
    n_inner_splits = (np.diff(offsets) - width) // SLICE_BYTES
    inner_splits = (
        np.repeat(offsets[:-1], n_inner_splits)
        + concat_ranges(1, n_inner_splits) * SLICE_BYTES
    )
    return np.unique(np.concatenate([text_splits, inner_splits, [end]]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeated_ranges(segments: pa.Table, width: int) -> Columns:
    """Find the duplicated byte ranges in `segments`, which must consist of complete buckets."""
    segments = segments.sort_by([(name, "ascending") for name in (*DOC_KEY, "base")])
    data, offsets = flatten_bytes(segments["bytes"].combine_chunks())
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    suffixes, lcp = sort_suffixes(data, window_starts, width)

    # Status per window: 0 = unique, 1 = first of several occurrences, 2 = later duplicate.
    status = np.zeros(len(data), np.int8)
    status[suffixes[longest_previous_factors(-suffixes, lcp, width) >= width]] = 1
    status[suffixes[longest_previous_factors(suffixes, lcp, width) >= width]] = 2
    boundaries = np.union1d(np.flatnonzero(np.diff(status)) + 1, offsets)
    is_duplicate = status[boundaries[:-1]] > 0
    first_window = boundaries[:-1][is_duplicate]
    last_window = boundaries[1:][is_duplicate] - 1
    segment_idx = np.searchsorted(offsets, first_window, side="right") - 1
    shift = segments["base"].to_numpy()[segment_idx] - offsets[segment_idx]
    return {
        **{name: segments[name].to_numpy()[segment_idx] for name in DOC_KEY},
        "start": first_window + shift,
        "end": last_window + shift + width,
        "is_later": status[first_window] == 2,
    }
