"""Score whole documents with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an EOS token. The
most frequent tokens each have their own network symbol. Every other token is hashed by its leading
bytes into one of a few rare symbols, and shares that symbol's probability in proportion to its
smoothed corpus count. The model is therefore a distribution over all training tokens plus one
unknown token, like the unigram model it is initialised from, so the two scores are comparable.

Every training token is counted and trained on. The counts remain in a table of unbounded size.
Only a bounded set of top tokens is shipped to the tasks; the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import flatten_bytes, lists, lengths_to_offsets
from roadwatch.llm.fitting import Adam
from roadwatch.llm.frames import (
    Columns,
    map_batches,
    iter_text_slices,
    stored,
    text_bytes,
    with_text_columns,
)
from roadwatch.llm.gru import EOS_ID, GruNetwork
from roadwatch.llm.words import split_on_whitespace

SMOOTHING = 0.5
N_RARE_SYMBOLS = 12
HEAD_TOKENS = 250_000
SLICE_BYTES = 8 * 2**20

# (Cumulative fraction of documents, learning rate) per stage. Weights are averaged across tasks
# after each stage. Averaging early keeps the hidden units aligned between replicas.
TRAINING_SCHEDULE = ((0.05, 0.03), (0.3, 0.01), (1.0, 0.004))


@dataclass(frozen=True)
class Vocabulary:
    """The top `tokens` and their `counts`. The first `n_frequent` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    n_frequent: int

    def symbols(
        self, words: pa.Array, ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Encode words with the given ranks as symbol ids, appending EOS after each text."""
        is_frequent = (ranks >= 0) & (ranks < self.n_frequent)
        symbols = 1 + np.where(
            is_frequent, ranks, self.n_frequent + _bucket_rare_words(words)
        )
        return np.insert(symbols.astype(np.int32), offsets[1:], EOS_ID)

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in `tokens`, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self.tokens).fill_null(-1).to_numpy()

    def frequent_only(self) -> "Vocabulary":
        indices = np.arange(self.n_frequent)
        return Vocabulary(
            self.tokens.take(indices), self.counts[indices], self.n_frequent
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its smoothed symbol counts (`masses`) and a `token`/`count` table."""

    network: GruNetwork
    vocabulary: Vocabulary
    masses: np.ndarray
    counts: DataFrame
    n_texts: int
    n_tokens: int


def train_language_model(
    docs: DataFrame,
    units: int = 12,
    frequent_tokens: int = 1024,
    n_classes: int = 20,
    head_tokens: int = HEAD_TOKENS,
) -> LanguageModel:
    """Count all tokens in the corpus and train the network for one epoch.

    In each stage, every task trains a replica of the network on its partition of the stage's
    texts, and Spark averages the weights. The weights therefore depend slightly on partitioning;
    the counts do not. Rows are not deduplicated. Empty input gives an empty vocabulary.
    """
    texts = docs.select(text_bytes().alias("text"))
    counts = stored(
        map_batches(texts, _count_words, "token binary, kind int, count long")
        .groupBy("token", "kind")
        .agg(F.sum("count").alias("count"))
    )
    top_df = _get_top_tokens(counts, frequent_tokens, head_tokens)
    tokens, buckets, top_counts = (
        column.combine_chunks() for column in top_df.toArrow().columns
    )
    n_frequent = min(frequent_tokens, len(tokens))
    n_texts = texts.count()
    vocabulary = Vocabulary(tokens, top_counts.to_numpy(), n_frequent)

    frequent_masses = vocabulary.counts[:n_frequent] + SMOOTHING
    rare_masses = np.full(N_RARE_SYMBOLS, SMOOTHING / N_RARE_SYMBOLS)
    rare_masses -= np.bincount(buckets[:n_frequent], frequent_masses, N_RARE_SYMBOLS)
    n_tokens = n_texts
    for bucket, total, n_distinct in (
        counts.groupBy("kind").agg(F.sum("count"), F.count("*")).collect()
    ):
        rare_masses[bucket] += total + SMOOTHING * n_distinct
        n_tokens += total
    masses = np.concatenate([[n_texts + SMOOTHING], frequent_masses, rare_masses])

    network = GruNetwork.from_frequencies(
        masses, _compute_class_starts(frequent_masses, n_classes), units
    )
    scaled_hash = F.pmod(F.xxhash64("text"), F.lit(2**20)) / 2**20
    lower = 0.0
    for upper, rate in TRAINING_SCHEDULE:
        stage_texts = texts.filter(
            F.floor((scaled_hash - lower) / (upper - lower)) == 0
        )
        network = _train_stage(stage_texts, network, vocabulary.frequent_only(), rate)
        lower = upper
    return LanguageModel(network, vocabulary, masses, counts, n_texts, n_tokens)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text, with the hidden state carried from its first
    token to EOS. `base_score` is the log10 probability under a unigram model with add-0.5 smoothing.
    `n_known` counts the tokens seen in training. Null or blank text consists of EOS alone. Each
    row is scored independently, regardless of its id, and other columns are ignored.
    """
    scored = with_text_columns(
        docs.select("doc_id", "text"),
        partial(
            _score,
            network=model.network,
            vocabulary=model.vocabulary,
            masses=model.masses,
        ),
        "n_tokens long, log_counts double, log_rates double, uncounted array<binary>",
        slice_bytes=SLICE_BYTES,
    )
    scored = stored(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    tail_token_stats = (
        scored.select("row", F.explode("uncounted").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("more_counts"),
            F.count_if(F.isnull("count")).alias("n_unknown"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("more_counts")
    # With an empty training set, EOS is also unknown and has no probability mass of its own.
    unknown_eos = int(model.n_texts == 0)
    total_mass = model.masses.sum() - SMOOTHING * unknown_eos
    return scored.join(tail_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("n_unknown") - unknown_eos).alias("n_known"),
        (log_counts - F.col("n_tokens") * log10(total_mass)).alias("base_score"),
        (log_counts + F.col("log_rates")).alias("score"),
    )


def _get_top_tokens(counts: DataFrame, min_tokens: int, max_tokens: int) -> DataFrame:
    """Return the top `min_tokens` tokens in order, plus whole groups of ties up to `max_tokens`.

    The count histogram, which has under sqrt(2 * tokens) rows, gives the minimum count to filter
    on. Without that filter, every task would send its local top tokens to the final merge task.
    """
    n, min_count = 0, 0
    for count, n_tied in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        n_added = n_tied if n + n_tied <= max_tokens else min(n_tied, min_tokens - n)
        if n_added <= 0:
            break
        n, min_count = n + n_added, count
    return (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(n)
    )


def _compute_class_starts(frequencies: np.ndarray, n_classes: int) -> np.ndarray:
    """Return class offsets balanced by sqrt frequency. EOS and rare symbols get a class each."""
    weights = np.sqrt(frequencies)
    class_ids = (
        (np.cumsum(weights) - weights) * n_classes // max(weights.sum(), 1)
    ).astype(int)
    sizes = np.unique(class_ids, return_counts=True)[1]
    return lengths_to_offsets([1, *sizes, *[1] * N_RARE_SYMBOLS])


def _bucket_rare_words(words: pa.Array) -> np.ndarray:
    """Hash each word into a bucket by its first two bytes, a proxy for its language and role."""
    data, offsets = flatten_bytes(words)
    second_byte_idx = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    return (
        data[offsets[:-1]].astype(np.int32) * 5 + data[second_byte_idx]
    ) % N_RARE_SYMBOLS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words = [
            split_on_whitespace(texts)[0] for texts in iter_text_slices(batch["text"])
        ]
        tokens, counts = pc.value_counts(pa.chunked_array(words, pa.binary())).flatten()
        yield {"token": tokens, "kind": _bucket_rare_words(tokens), "count": counts}


def _train_stage(
    texts: DataFrame, network: GruNetwork, vocabulary: Vocabulary, rate: float
) -> GruNetwork:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        weights = {name: values.copy() for name, values in network.weights.items()}
        replica = GruNetwork(weights, network.class_starts)
        optimiser = Adam(weights)
        n_tokens = 0
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                words, offsets = split_on_whitespace(text_slice)
                symbols = vocabulary.symbols(words, vocabulary.ranks(words), offsets)
                replica.learn(symbols, optimiser, rate)
                n_tokens += len(symbols)
        if n_tokens:
            flat = np.concatenate([values.ravel() for values in weights.values()])
            yield {
                "place": np.arange(len(flat)),
                "value": flat,
                "n": np.full(len(flat), n_tokens),
            }

    mean_weights = (
        map_batches(texts, train_replica, "place int, value double, n long")
        .groupBy("place")
        .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
        .toArrow()
    )
    if not len(mean_weights):
        return network
    flat = mean_weights.sort_by("place")["mean"].to_numpy().astype(np.float32)
    parts = np.split(
        flat, np.cumsum([values.size for values in network.weights.values()])
    )
    reshaped = [
        part.reshape(values.shape)
        for values, part in zip(network.weights.values(), parts)
    ]
    return GruNetwork(dict(zip(network.weights, reshaped)), network.class_starts)


def _score(
    texts: pa.Array, network: GruNetwork, vocabulary: Vocabulary, masses: np.ndarray
) -> Columns:
    """Compute per-text score terms, using P(token) = smoothed count * P(symbol) / symbol mass."""
    words, offsets = split_on_whitespace(texts)
    ranks = vocabulary.ranks(words)
    ids = vocabulary.symbols(words, ranks, offsets)
    id_offsets = offsets + np.arange(len(offsets))
    log_rates = (
        network.log_likelihoods(ids, id_offsets) / log(10) - np.log10(masses)[ids]
    )
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)[ranks]
    log_counts = np.insert(log_counts, offsets[1:], log10(masses[EOS_ID]))
    return {
        "n_tokens": np.diff(id_offsets),
        "log_counts": np.add.reduceat(log_counts, id_offsets[:-1]),
        "log_rates": np.add.reduceat(log_rates, id_offsets[:-1]),
        "uncounted": lists(
            lengths_to_offsets(ranks < 0)[offsets], words.filter(ranks < 0)
        ),
    }
