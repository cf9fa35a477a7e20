"""Toxicity scoring based on clauses matched by the abuse grammar.

A match's weight is its word's lexicon weight times a context factor from the grammar. Match weights
are summed per clause, and a text's score is the logistic function of the sum over its clauses. The
grammar is fixed. Its lexicon is seeded with a few common insults and extended with words and stems
learned from labelled documents in any language.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm import abuse_grammar as grammar
from roadwatch.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sigmoid,
)
from roadwatch.llm.fitting import Adam
from roadwatch.llm.frames import (
    Columns,
    bounded_sample,
    map_batches,
    iter_text_slices,
    stored,
    text_bytes,
    with_text_columns,
)
from roadwatch.llm.words import Terms, decode_texts

DEFAULT_THRESHOLD = 0.3
MAX_TRAINING_DOCS = 20_000

# The log-odds of a text with no matches, and the weight of each seed word. A single seed word
# exceeds the threshold only when it targets a person.
BIAS = -4.0
SEED_WEIGHT = 2.5

STEM_LENGTHS = (4, 5, 6, 7, 8)

# Limits on the clause pattern cache: entry count and pattern length. Misses are recomputed.
MAX_CACHED_PATTERNS = 20_000
MAX_CACHED_SYMBOLS = 200

LEXICON_SIZE = 8192
MIN_TOXIC_DOCS = 2
MIN_LIFT = 0.25
L1_PENALTY = 0.6
FIT_STEPS = 600

SCORE_SCHEMA = (
    "score double, toxic_clauses array<struct<start: int, end: int, weight: double>>"
)


def score_toxicity(docs: DataFrame, lexicon: pd.Series | None = None) -> DataFrame:
    """Add `score` from 0 to 1, and `toxic_clauses` with their code point ranges and weights.

    The score depends only on the row's full text. A null or empty text has no clauses and scores
    0.018. Long clauses are never truncated. The seed lexicon is used unless a `lexicon` from
    `learn_lexicon` is provided.
    """
    scorer = _ToxicityScorer(seed_lexicon() if lexicon is None else lexicon)
    return with_text_columns(docs, scorer.score, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    lexicon: pd.Series | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("whole")), lexicon)
    return scored.where(F.col("score") < threshold).select("whole.*")


def seed_lexicon() -> pd.Series:
    """Return weights for the grammar's built-in insult and violence words, indexed by word hash."""
    words = Terms(
        [
            grammar.WORDS_BY_CATEGORY[grammar.INSULT],
            grammar.WORDS_BY_CATEGORY[grammar.VIOLENCE],
        ]
    )
    return pd.Series(SEED_WEIGHT, np.unique(words.hashes))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> pd.Series:
    """Learn word and stem weights from at most `max_docs` labelled documents.

    `labels` has `doc_id` and `toxic`; rows where `toxic` is not 0 or 1 are ignored. Identical texts
    are deduplicated and count as toxic if any of their labels is. Spark selects the words and stems
    associated with toxic documents. A sparse logistic regression on their matches then drops
    redundant features, such as harmless words from a toxic text with many near-duplicates. Returns
    the seed lexicon if there are no labels.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", "toxic"
    )
    examples = stored(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(bounded_sample(valid_labels, max_docs)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    seeds = seed_lexicon()
    prior = seeds.reindex(seeds.index.union(_select_features(examples)), fill_value=0.0)
    schema = "entries array<int>, factors array<float>"
    training_data = (
        with_text_columns(examples, _ToxicityScorer(prior).evidence, schema)
        .drop("text")
        .toArrow()
    )
    weights = pd.Series(_fit_weights(training_data, prior.to_numpy()), prior.index)
    return weights[weights > 0]


def _extract_features(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term indices, feature hashes) for whole words, then for each stem length."""
    yield np.arange(len(terms.hashes)), terms.hashes
    yield from map(terms.stems, STEM_LENGTHS)


def _select_features(examples: DataFrame) -> pd.Index:
    """Select the words and stems associated with toxic documents, ranked by support and lift.

    A feature's lift is (toxic rate of its documents - base rate) / (1 - base rate).
    """
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    counts = map_batches(examples, _count_features, "feature long, n long, toxic long")
    top_features = (
        counts.groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "lift",
            F.try_divide(F.col("toxic") / F.col("n") - base_rate, F.lit(1 - base_rate)),
        )
        .where(f"toxic >= {MIN_TOXIC_DOCS} AND lift >= {MIN_LIFT}")
        .orderBy(F.expr("toxic * lift * lift").desc(), "feature")
        .limit(LEXICON_SIZE)
    )
    return pd.Index([row.feature for row in top_features.collect()], dtype=np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document frequencies per feature, overall and for toxic documents."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(batch["toxic"].to_numpy() == label), 2**20
            ):
                terms = Terms(decode_texts(texts))
                term_idx, features = map(np.concatenate, zip(*_extract_features(terms)))
                occurrences = pd.DataFrame(
                    {
                        "text": offsets_to_parent_indices(terms.offsets)[term_idx],
                        "feature": features,
                    }
                )
                counts = occurrences.drop_duplicates()["feature"].value_counts(
                    sort=False
                )
                yield {"feature": counts.index, "n": counts, "toxic": counts * label}


def _fit_weights(training_data: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit non-negative weights that minimize log loss plus their L1 distance from the prior."""
    entries, factors = (
        training_data[name].combine_chunks() for name in ("entries", "factors")
    )
    example_idx = offsets_to_parent_indices(
        lengths_to_offsets(entries.value_lengths().to_numpy())
    )
    entry_idx = entries.flatten().to_numpy()
    values = factors.flatten().to_numpy()
    labels = training_data["toxic"].to_numpy()
    weights = prior.copy()
    optimizer = Adam({"weights": weights})
    for step in range(FIT_STEPS):
        logits = BIAS + np.bincount(
            example_idx, weights[entry_idx] * values, len(labels)
        )
        loss_grad = np.bincount(
            entry_idx, (sigmoid(logits) - labels)[example_idx] * values, len(weights)
        )
        l1_grad = L1_PENALTY * np.where(prior > 0, np.sign(weights - prior), 1)
        optimizer.step(
            {"weights": loss_grad + l1_grad}, rate=0.1 * (1 - step / FIT_STEPS)
        )
        weights.clip(0, out=weights)
    return weights.round(2)


class _ToxicityScorer:
    """Applies the grammar to batches of texts, using a lexicon to identify insults."""

    def __init__(self, lexicon: pd.Series):
        self.lexicon = lexicon
        self.matcher = grammar.build_clause_matcher()
        words = Terms(list(grammar.WORDS_BY_CATEGORY.values()))
        classes = pd.Series(
            np.repeat(list(grammar.WORDS_BY_CATEGORY), np.diff(words.offsets)),
            words.hashes,
        )
        self.word_classes = classes[~classes.index.duplicated()]
        self.sign_classes = np.full(2**14, grammar.NOTHING, np.uint8)
        for symbol, chars in grammar.PUNCTUATION_BY_CATEGORY.items():
            self.sign_classes[list(map(ord, chars))] = symbol
        self.known_patterns: dict[bytes, np.ndarray] = {}

    def score(self, texts: pa.Array) -> Columns:
        matches = self._matches(texts)
        matches["weight"] = (
            self.lexicon.to_numpy()[matches["entry"]] * matches["factor"]
        )
        clauses = matches.groupby(["text", "start", "end"], as_index=False)[
            "weight"
        ].sum()
        fields = ["start", "end", "weight"]
        return {
            "score": sigmoid(
                BIAS + np.bincount(clauses["text"], clauses["weight"], len(texts))
            ),
            "toxic_clauses": lists(
                np.searchsorted(clauses["text"], np.arange(len(texts) + 1)),
                pa.StructArray.from_arrays(
                    [clauses[field] for field in fields], fields
                ),
            ),
        }

    def evidence(self, texts: pa.Array) -> Columns:
        """Return sparse features per text: the matched lexicon entries and their summed factors."""
        sums = (
            self._matches(texts)
            .groupby(["text", "entry"], as_index=False)["factor"]
            .sum()
        )
        group_by_text = partial(
            lists, np.searchsorted(sums["text"], np.arange(len(texts) + 1))
        )
        return {
            "entries": group_by_text(sums["entry"]),
            "factors": group_by_text(sums["factor"]),
        }

    def _matches(self, texts: pa.Array) -> pd.DataFrame:
        """Return the text index, clause range and factor of each (word, lexicon entry) match."""
        terms = Terms(decode_texts(texts))
        term_idx, entry_idx = self._look_up(terms)
        positions, symbols = self._symbols(terms, term_idx)
        match_idx = np.searchsorted(positions, terms.starts[term_idx])

        boundaries = np.concatenate(
            [[-1], np.flatnonzero(symbols == grammar.CLAUSE_END)]
        )
        clause_idx = np.searchsorted(boundaries, match_idx)
        clause_starts = boundaries[clause_idx - 1] + 1
        clause_ends = boundaries[clause_idx]
        factors = np.zeros(len(symbols))
        for start, end in set(zip(clause_starts.tolist(), clause_ends.tolist())):
            factors[start:end] = self._weigh(symbols[start:end])

        text_idx = np.searchsorted(terms.offsets, term_idx, side="right") - 1
        start, end = (
            positions[[clause_starts, clause_ends]] - terms.text_offsets[text_idx]
        )
        return pd.DataFrame(
            {
                "text": text_idx,
                "start": start,
                "end": end,
                "entry": entry_idx,
                "factor": factors[match_idx],
            }
        )

    def _look_up(self, terms: Terms) -> np.ndarray:
        """Return the indices of the matching terms and of their lexicon entries."""
        matches = []
        for term_idx, hashes in _extract_features(terms):
            entry_idx = self.lexicon.index.get_indexer(hashes)
            matches.append(
                [term_idx[in_lexicon := entry_idx >= 0], entry_idx[in_lexicon]]
            )
        return np.hstack(matches)

    def _symbols(
        self, terms: Terms, matched_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and grammar classes of all words and punctuation.

        Terms in `matched_idx` with class `OTHER` are reclassified as `INSULT`.
        """
        word_idx = self.word_classes.index.get_indexer(terms.hashes)
        classes = np.append(self.word_classes, grammar.OTHER)[word_idx]
        classes[matched_idx[classes[matched_idx] == grammar.OTHER]] = grammar.INSULT
        class_by_position = self.sign_classes.take(terms.codes, mode="clip")
        class_by_position[terms.starts] = classes
        positions = np.flatnonzero(class_by_position != grammar.NOTHING)
        return positions, class_by_position[positions]

    def _weigh(self, clause: np.ndarray) -> np.ndarray:
        """Return the context factor for each symbol in a clause, cached by clause pattern.

        The grammar treats consecutive `OTHER` words as one, so most clauses share a few patterns.
        """
        is_other = clause == grammar.OTHER
        keep_mask = np.concatenate([[True], ~(is_other[1:] & is_other[:-1])])
        pattern = clause[keep_mask].tobytes()
        if len(pattern) > MAX_CACHED_SYMBOLS:
            return self.matcher.weights(pattern)[keep_mask.cumsum() - 1]
        if pattern not in self.known_patterns:
            if len(self.known_patterns) >= MAX_CACHED_PATTERNS:
                self.known_patterns.clear()
            self.known_patterns[pattern] = self.matcher.weights(pattern)
        return self.known_patterns[pattern][keep_mask.cumsum() - 1]
