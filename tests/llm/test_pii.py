"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.llm import pii
from roadwatch.llm.lstm_crf import LstmCrfTagger
from roadwatch.llm.pii_examples import bootstrap_examples
from roadwatch.llm.pii_patterns import pattern_spans
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
    )
    return (
        kind == "email"
        or (kind == "ip" and max(map(int, value.split("."))) <= 255)
        or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
        or (kind == "phone" and 10 <= len(digits) <= 15)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(random_text(n).capitalize() for n in range(800))]
    )
    return pii.train_pii_model(bootstrap_examples(docs))


@pytest.fixture
def tagger():
    tagger = LstmCrfTagger.untrained(6, 3, 4, np.random.default_rng(0))
    tagger.weights["transition"] += np.random.default_rng(1).normal(0, 0.5, (3, 3))
    return tagger


def path_scores(tagger, emissions):
    steps = range(len(emissions))
    transitions = tagger.weights["transition"]
    paths = product(range(3), repeat=len(steps))
    return {
        p: float(emissions[steps, p].sum() + transitions[p[:-1], p[1:]].sum())
        for p in paths
    }


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*"@.- +(é", "a", "b.c", "0", "1.2", "256", "00000", "4242 "])
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    text = "".join(parts)
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_long_character_runs_are_scanned_in_linear_time():
    assert pattern_spans("a" * 10**6 + "@ " + "9" * 10**6 + ".1.1.1") == []


def test_backpropagation(tagger):
    char_ids = np.array([[1], [4], [2], [2], [5]])
    tags = (0, 1, 1, 2, 0)

    def compute_loss():
        scores = path_scores(tagger, tagger.emissions(char_ids)[:, :, 0])
        return np.logaddexp.reduce(list(scores.values())) - scores[tags]

    gradients = tagger.gradients(char_ids, np.array(tags)[:, None])
    assert_gradients_match(tagger.weights, gradients, compute_loss, step=2e-3)


def test_decoding_finds_highest_scoring_path(tagger):
    emissions = np.random.default_rng(2).normal([[1.0], [0], [0]], 1.5, (5, 3, 200))
    for batch_index, tags in enumerate(tagger.decode(emissions).T):
        scores = path_scores(tagger, emissions[:, :, batch_index])
        assert tuple(tags) == max(scores, key=scores.get)


def test_conflicting_windows_are_decoded_jointly(tagger):
    # Character ID 1 strongly signals a span start; ID 2 scores too low to start or end a span.
    scores = np.full((pii.CHAR_VOCAB_SIZE, 3), [9, 0, -99], np.float32)
    scores[1:3] = [[0, 99, -99], [0.01, 0, -99]]
    tagger.weights["transition"] = np.where(np.eye(3), 0, -8).astype(np.float32)
    tagger.emissions = lambda char_ids: scores[char_ids].transpose(0, 2, 1)
    char_ids = np.repeat([0, 1, 2, 1, 0], [pii.CORE - 50, 1, 60, 1, 99])
    tags = pii.tag_characters(tagger, char_ids, np.array([0, len(char_ids)]))
    assert tags.tolist() == (char_ids > 0).tolist()


@pytest.mark.parametrize(
    "kind, lead, value",
    [
        ("email", "", "mira [at] velor [dot] org"),
        ("phone", "", "(555) 010-4477"),
        ("ip", "", "2001:db8:85a3:1f00:8a2e:370:7334:1b2c"),
        ("secret", "password=", "4be1c09d77aa3f52"),
    ],
)
def test_tagger_detects_formats_missed_by_patterns_across_window_offsets(
    spark, model, kind, lead, value
):
    texts = [
        f"{random_text(-n, 80)[:n]} {lead}{value} {random_text(n, 9)}"
        for n in range(150, 250)
    ]
    rows = pii.find_pii(make_documents(spark, texts), model).collect()
    detections = [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans] for row in rows
    ]
    assert detections.count([(kind, value)]) >= 90
    assert not any(row.pattern_spans for row in rows)


def test_masking_preserves_non_pii_text_and_columns(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        random_text("long", 100_000),
        "In 1998, version 2.0 cost $1,250.00 (12%).",
    ]
    expected_by_text = {
        "\U0001f600 to jo@example.com, 192.0.2.7": "\U0001f600 to [EMAIL], [IP]",
        "4242 4242 4242 4242 or +1 (555) 010-9999": "[CARD] or [PHONE]",
        "root@192.0.2.7 stays one": "[EMAIL] stays one",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*clean_texts, *expected_by_text]),
        "spans",
        "whole",
        "masked",
    )
    masked_df = pii.mask_pii(docs, model)
    assert masked_df.columns == docs.columns
    assert [row.text for _, row in sorted(collect_by_id(masked_df).items())] == [
        *clean_texts,
        *expected_by_text.values(),
    ]


def test_long_email_list_is_masked_in_linear_time(spark, model):
    text = "".join(f"für user{n}@example.com\n" for n in range(100_000))
    masked_text = pii.mask_pii(make_documents(spark, [text]), model).first().text
    assert masked_text.splitlines() == ["für [EMAIL]"] * 100_000


def test_patterns_apply_without_training_examples(spark):
    model = pii.train_pii_model(bootstrap_examples(make_documents(spark, [])))
    assert pii.find_pii(make_documents(spark, []), model).count() == 0
    docs = make_documents(spark, ["a@b.example"] * 3, [1, 1, None])
    assert to_multiset(pii.mask_pii(docs, model)) == to_multiset(
        (n, "[EMAIL]") for n in (1, 1, None)
    )
