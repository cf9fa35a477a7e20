"""Tests for the GRU language model and document scoring."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from roadwatch.llm.arrays import lengths_to_offsets
from roadwatch.llm.gru import EOS_ID, GruNetwork
from roadwatch.llm.language_model import score_documents, train_language_model
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match


@pytest.fixture
def network():
    network = GruNetwork.from_frequencies(
        np.arange(1.0, 10), np.array([0, 1, 4, 8, 9]), units=5
    )
    rng = np.random.default_rng(1)
    for weights in network.weights.values():
        weights += rng.normal(0, 0.4, weights.shape).astype(np.float32)
    return network


def compute_log_likelihoods(network, *sequences):
    return network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_backpropagation_matches_finite_differences(network):
    token_ids = np.array([3, 5, 8, 1, EOS_ID, 2, 7, 7, 4, EOS_ID])
    window = (
        np.roll(token_ids, 1)[:, None],
        token_ids[:, None],
        np.ones((10, 1), bool),
    )
    gradients, _ = network.gradients(*window, np.zeros((5, 1), np.float32))
    assert_gradients_match(
        network.weights,
        gradients,
        lambda: -compute_log_likelihoods(network, token_ids).sum(),
        step=1e-2,
    )


def test_next_token_probabilities_sum_to_one(network):
    scores = compute_log_likelihoods(
        network, *([3, 5, next_id] for next_id in range(9))
    )
    assert np.exp(scores[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_hidden_state_persists_across_windows_and_resets_between_sequences(network):
    rng = np.random.default_rng(2)
    sequences = [np.append(rng.integers(1, 9, n), EOS_ID) for n in [300, *range(300)]]
    batch_scores = np.split(
        compute_log_likelihoods(network, *sequences),
        lengths_to_offsets(list(map(len, sequences)))[1:-1],
    )
    for n in (0, 7, 150):
        assert batch_scores[n] == pytest.approx(
            compute_log_likelihoods(network, sequences[n]), abs=1e-4
        )


@pytest.mark.parametrize("head_tokens", [30, 10**6])
def test_counts_and_base_scores_are_exact(spark, head_tokens):
    train_texts = [*(random_text(n).title() for n in range(60)), *EDGE_CASE_TEXTS[:4]]
    texts = [
        *train_texts,
        *EDGE_CASE_TEXTS,
        random_text("unseen"),
        random_text("long", 20_000),
    ]
    model = train_language_model(
        make_documents(spark, train_texts), frequent_tokens=20, head_tokens=head_tokens
    )
    actual = collect_by_id(
        score_documents(
            with_conflicting_columns(make_documents(spark, texts), "row", "score"),
            model,
        )
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.n_tokens == counts.total()
    for n, text in enumerate(texts):
        token_counts = [counts[token] for token in tokens(text)]
        assert (actual[n].n_tokens, actual[n].n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert actual[n].base_score == pytest.approx(
            sum(log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert -np.inf < actual[n].score < 0


def test_model_learns_word_order(spark):
    rng = Random(3)
    sequences = [[f"w{(start + n) % 30}" for n in range(200)] for start in range(1500)]
    texts = [" ".join([str(n), *sequence]) for n, sequence in enumerate(sequences)]
    model = train_language_model(make_documents(spark, texts))
    eval_words = sequences[7][:50]
    docs = make_documents(
        spark, [" ".join(eval_words), " ".join(rng.sample(eval_words, 50))]
    )
    ordered, shuffled = sorted(score_documents(docs, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).count() == 0
    scored_df = score_documents(
        make_documents(spark, ["a b", "a b", None], [1, 1, None]), model
    )
    assert to_multiset(
        scored_df.selectExpr("doc_id", "n_tokens", "n_known", "round(base_score, 9)")
    ) == to_multiset([(1, 3, 0, 0), (1, 3, 0, 0), (None, 1, 0, 0)])
