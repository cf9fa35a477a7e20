"""Detection and masking of personally identifiable information (PII).

Regexes detect the standard formats. A character-level BiLSTM-CRF, trained on labelled spans,
detects what they miss: obfuscated addresses, national phone numbers, credentials and any other
kind present in its training data.

The tagger processes every character in overlapping windows. If adjacent windows disagree near
their boundary, the whole run of conflicting windows is re-decoded as one sequence, using each
character's emission scores from the window that covers most of its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from roadwatch.llm.fitting import Adam
from roadwatch.llm.frames import (
    Columns,
    bounded_sample,
    stored,
    unique_column_name,
    with_text_columns,
)
from roadwatch.llm.lstm_crf import LstmCrfTagger
from roadwatch.llm.pii_examples import SPANS_SCHEMA
from roadwatch.llm.pii_patterns import Span, is_plausible, pattern_spans
from roadwatch.llm.words import to_code_points, decode_texts

# Each window predicts tags for its core and uses a margin on either side as context.
CORE, MARGIN = 216, 20
TEXT_PADDING = 4
INFERENCE_BATCH_SIZE = 384
SLICE_BYTES = 2**20

MAX_TRAINING_EXAMPLES = 20_000
TRAINING_STEPS = 600
TRAINING_WINDOW = 64
TRAINING_BATCH_SIZE = 48

# The vocabulary has one id per ASCII character (all digits share one) and three non-ASCII classes.
PAD_CHAR_ID = ord("\n")
CHAR_VOCAB_SIZE = 131
CHAR_IDS = np.array(
    [
        (
            ord("0")
            if char.isdigit()
            else min(ord(char), 128 + char.isalpha() + char.isupper())
        )
        for char in map(chr, range(2**16))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class PiiModel:
    """A tagger and the PII kinds that its tags map to, starting at tag 1."""

    tagger: LstmCrfTagger
    kinds: tuple[str, ...]


def train_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    steps: int = TRAINING_STEPS,
    units: int = 8,
) -> PiiModel:
    """Train the tagger on at most `max_examples` passages with `text` and labelled `spans`.

    `pii_examples.bootstrap_examples` generates such passages from an unlabelled corpus. Rows with
    nulls are ignored. If there are no spans, the model tags nothing and only the regexes apply.
    """
    valid_examples = stored(examples.select("text", "spans").dropna())
    return fit_pii_model(
        bounded_sample(valid_examples, max_examples, "text").collect(), steps, units
    )


def fit_pii_model(
    examples: list[tuple[str, list[Span]]], steps: int, units: int
) -> PiiModel:
    """Fit by stochastic gradient descent on windows around the examples' midpoints and spans."""
    rng = np.random.default_rng(0)
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    tagger = LstmCrfTagger.untrained(CHAR_VOCAB_SIZE, len(kinds) + 1, units, rng)
    if not kinds:
        return PiiModel(tagger, kinds)

    code_points, offsets = to_code_points([text for text, _ in examples])
    char_ids = CHAR_IDS.take(code_points, mode="clip")
    tags = np.zeros(len(code_points), np.intp)
    centres = []
    for (text, spans), offset in zip(examples, offsets):
        for kind, start, end in spans:
            tags[offset + start : offset + min(end, len(text))] = 1 + kinds.index(kind)
            centres.append(offset + (start + end) // 2)
        if not spans or len(text) > 3 * TRAINING_WINDOW:
            first_centre = len(text) // 2 % (2 * TRAINING_WINDOW)
            centres += range(
                offset + first_centre, offset + len(text), 2 * TRAINING_WINDOW
            )

    optimiser = Adam(tagger.weights)
    centres = np.array(centres)
    window_offsets = np.arange(TRAINING_WINDOW)[:, None] - TRAINING_WINDOW // 2
    for step in range(steps):
        window_indices = window_offsets + rng.choice(centres, TRAINING_BATCH_SIZE)
        window_indices += rng.integers(-8, 9, TRAINING_BATCH_SIZE)
        gradients = tagger.gradients(
            *(array.take(window_indices, mode="wrap") for array in (char_ids, tags))
        )
        grad_norm = (
            sum(float((grad * grad).sum()) for grad in gradients.values()) ** 0.5
        )
        normalised = {
            name: grad / max(grad_norm, 1e-6) for name, grad in gradients.items()
        }
        optimiser.step(
            normalised, rate=0.04 * min(1, (step + 1) / 10, 2 * (1 - step / steps))
        )
    return PiiModel(tagger, kinds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `pattern_spans` and `spans`: arrays of `kind`, `start` and `end` in code points.

    `spans` contains all regex spans, plus tagger spans that do not overlap them and pass the
    plausibility check. Both arrays are sorted by start. Null or empty text has no spans. Each row's
    result is independent of the other rows.
    """
    schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return with_text_columns(
        docs, partial(_detect_spans, model=model), schema, slice_bytes=SLICE_BYTES
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`. Other columns are unchanged.

    Overlapping spans are merged and take the first span's kind. Null texts stay null. Only modified
    texts are returned from the Python workers, and each is built once regardless of its span count.
    """
    masked_col = unique_column_name(docs, "masked")
    masked = with_text_columns(
        docs,
        lambda texts: {masked_col: _mask_batch(texts, model)},
        f"{masked_col} string",
        slice_bytes=SLICE_BYTES,
    )
    return masked.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def tag_characters(
    tagger: LstmCrfTagger, char_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Predict a tag for each character of the concatenated texts."""
    lengths = np.diff(offsets)
    n_windows = -(-lengths // CORE)
    first_window = lengths_to_offsets(n_windows)
    text_indices = offsets_to_parent_indices(first_window)

    # Pad each text to a whole number of cores, and prepend one margin of padding.
    positions = concat_ranges(first_window[:-1] * CORE, lengths)
    padded = np.full(
        len(text_indices) * CORE + len(offsets) * MARGIN, PAD_CHAR_ID, np.uint8
    )
    padded[positions + (offsets_to_parent_indices(offsets) + 1) * MARGIN] = char_ids
    windows = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)
    windows = windows[np.arange(len(text_indices)) * CORE + text_indices * MARGIN]

    batches = np.array_split(windows, -(-len(windows) // INFERENCE_BATCH_SIZE))
    emissions = np.concatenate(
        [tagger.emissions(batch.T.copy()) for batch in batches], axis=2
    )
    tags = tagger.decode(emissions)
    core_tags = tags[MARGIN:-MARGIN].T.copy()

    boundary = np.arange(MARGIN - TEXT_PADDING, MARGIN + TEXT_PADDING)
    has_conflict = (tags[CORE + boundary, :-1] != tags[boundary, 1:]).any(axis=0) & (
        text_indices[:-1] == text_indices[1:]
    )
    run_bounds = np.flatnonzero(np.diff(has_conflict, prepend=False, append=False))
    for first, last in zip(run_bounds[0::2], run_bounds[1::2]):
        core_emissions = emissions[MARGIN:-MARGIN, :, first : last + 1].transpose(
            2, 0, 1
        )
        run_emissions = np.vstack(
            [
                emissions[:MARGIN, :, first],
                *core_emissions,
                emissions[-MARGIN:, :, last],
            ]
        )
        run_tags = tagger.decode(run_emissions[:, :, None])
        core_tags[first : last + 1] = run_tags[MARGIN:-MARGIN].reshape(-1, CORE)
    return core_tags.ravel()[positions]


def _detect_spans(texts: pa.Array, model: PiiModel) -> Columns:
    decoded_texts = decode_texts(texts)
    regex_spans = [pattern_spans(text) for text in decoded_texts]
    all_spans = [list(spans) for spans in regex_spans]
    if model.kinds:
        for text_index, span in _iter_tagged_spans(decoded_texts, regex_spans, model):
            all_spans[text_index].append(span)
    return {
        "pattern_spans": regex_spans,
        "spans": [sorted(spans, key=lambda s: s.start) for spans in all_spans],
    }


def _iter_tagged_spans(
    texts: list[str], regex_spans: list[list[Span]], model: PiiModel
) -> Iterator[tuple[int, Span]]:
    code_points, offsets = to_code_points(texts)
    tags = tag_characters(
        model.tagger, CHAR_IDS.take(code_points, mode="clip"), offsets
    )
    tags[offsets[1:] - 1] = 0
    covered = np.zeros(len(code_points), bool)
    for offset, spans in zip(offsets, regex_spans):
        for _, start, end in spans:
            covered[offset + start : offset + end] = True

    run_bounds = np.flatnonzero(np.diff(tags, prepend=np.int8(0))).tolist()
    for run_start, run_end, text_index in zip(
        run_bounds, run_bounds[1:], np.searchsorted(offsets, run_bounds, "right") - 1
    ):
        if tags[run_start] and not covered[run_start:run_end].any():
            text = texts[text_index]
            offset = int(offsets[text_index])
            kind = model.kinds[tags[run_start] - 1]
            start, end = _snap_to_word_boundaries(
                text, run_start - offset, run_end - offset
            )
            span_covered = covered[offset + start : offset + end]
            if (
                start < end
                and not span_covered.any()
                and is_plausible(kind, text[start:end])
            ):
                span_covered[:] = True
                yield text_index, Span(kind, start, end)


def _snap_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim whitespace from the range, then extend each end by up to `MARGIN` to a word boundary."""
    value = text[start:end]
    start, end = end - len(value.lstrip()), start + len(value.rstrip())
    min_start = max(start - MARGIN, 0)
    max_end = min(end + MARGIN, len(text))
    while min_start < start < end and text[start - 1 : start + 1].isalnum():
        start -= 1
    while start < end < max_end and text[end - 1 : end + 1].isalnum():
        end += 1
    return start, end


def _mask_batch(texts: pa.Array, model: PiiModel) -> list[str | None]:
    texts_with_spans = zip(decode_texts(texts), _detect_spans(texts, model)["spans"])
    return [
        _mask_spans(text, spans) if spans else None for text, spans in texts_with_spans
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
