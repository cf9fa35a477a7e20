"""Tests for tokenization and sequence packing."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from roadwatch.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")
    )


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_packing(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [n for n in large_lengths if bin_loads[-1] + n <= capacity]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_sequential_reference(lengths):
    bin_loads = Counter()
    for slots in plan_packing(Counter(lengths), 24):
        for slot_index in range(slots.count):
            sequence_id = slots.first_sequence + slot_index // slots.each
            assert (
                bin_loads[sequence_id]
                == slots.first_offset + slot_index % slots.each * slots.length
            )
            bin_loads[sequence_id] += slots.length
    assert sorted(bin_loads.values()) == reference_packing(lengths, 24)


def test_fast_encoder_matches_reference_token_ids(encoder):
    chars = map(chr, [*range(0x540), *range(0x2000, 0x2030), 0x4E2D, 0x1F600])
    texts = [f"a{c}b {c}{c}1 {c} '{c}s  {c}\n\n" for c in chars]
    texts += [
        random_text(1, 2000),
        "it's <|endoftext|> we'll",
        " " * 5000 + "x",
        "aaab" * 120,
        "-" * 499,
    ]
    assert encoder.merger is not None
    assert [token_ids.tolist() for token_ids in encoder.encode(texts)] == [
        reference_token_ids(encoder, t) for t in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark, encoder, either_join):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(random_text(n, n % 40) for n in range(300)),
    ]
    texts.append(random_text("long", 50_000))
    packed_df = pack_documents(
        with_conflicting_columns(make_documents(spark, texts), "ids", "length"),
        capacity=64,
    )
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    tokens_by_doc = defaultdict(list)
    pieces = packed_df.orderBy("piece").collect()
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.length == 64 or not piece.piece
        )
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        n: [*reference_token_ids(encoder, text), 0] for n, text in enumerate(texts)
    }
    sequence_lengths = sorted(len(sequence.ids) // 4 for sequence in sequences.values())
    assert sequence_lengths == reference_packing([piece.length for piece in pieces], 64)


def test_pieces_with_duplicate_or_null_ids_get_distinct_slots(spark):
    pieces = make_df(spark, [(1, 0, 5)] * 3 + [(None, None, 5)], PIECE_SCHEMA)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "row", "rank", "offset"), capacity=10
    )
    expected = [
        (sequence_id, offset, "mine") for sequence_id in (0, 1) for offset in (0, 5)
    ]
    assert to_multiset(packed_df.select("sequence_id", "offset", "row")) == to_multiset(
        expected
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(1, 0, 11)], PIECE_SCHEMA), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0
