"""Benchmark decontamination: find the training documents that contain test items.

Test items are indexed with BM25. Each document is run as a query, and the candidate items it
retrieves are verified by n-gram overlap, separately for the question and the answer. Words are runs
of letters and digits, so matching ignores case, spacing and punctuation.

Each item is an index entry, as is its question or answer if long enough to count as a leak on its
own. An entry's threshold is a lower bound on the score of any leak of it, so retrieval has no false
negatives. Queries include only words within an n-gram of some item, since no other word can be part
of a leak. This prevents long documents from retrieving items through vocabulary overlap alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import SpanHasher, lists, lengths_to_offsets
from roadwatch.llm.block_max_wand import InvertedIndex
from roadwatch.llm.frames import (
    Columns,
    left_join_columns,
    stored,
    text_bytes,
    unique_column_name,
    with_text_columns,
)
from roadwatch.llm.words import Terms, decode_texts
from roadwatch.operators.joins import broadcast_if_small
from roadwatch.operators.multisets import union_by_name

K1, B = 1.2, 0.75
MAX_INDEX_WORDS = 500_000

# Index entry kinds.
WHOLE, QUESTION, ANSWER = range(3)

# Tolerance so that rounding error cannot drop a leak that scores exactly at its threshold.
EPSILON = 1e-9

LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, bm25: double, question_overlap: double, "
    "answer_overlap: double, longest_run: int>>"
)

# Match the question: the text up to the last answer label or question mark, falling back to all
# sentences but the last.
QUESTION_PATTERNS = (r"(?is)^(.*(?:\banswer\s*:|\?))", r"(?s)^(.*[.!])\s+\S")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains an item.

    An item's word overlaps if it is part of an n-gram of `ngram` words that appears anywhere in the
    document. The item has leaked if the overlap covers `min_overlap` of all its words, or
    `min_part_overlap` of a question or answer of at least 2 * `ngram` words, or `min_run`
    consecutive words. Items shorter than `ngram` words never match, as they could occur by chance.
    """

    ngram: int = 4
    min_overlap: float = 0.6
    min_part_overlap: float = 0.8
    min_run: int = 13


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add a `leaks` column of the items in each text, sorted by `item_id`, with match metrics.

    Items have an integer `item_id`, a `question` and an `answer`. A null question or answer is
    treated as empty, and duplicate rows count once. `leaks` is empty if the text is null or empty,
    or if there are no items. A leak's `bm25` is the text's highest normalized score over the item's
    index entries.

    The index is shipped with the tasks in shards of about `index_words` words, based on the actual
    word count. BM25 statistics cover all items, so sharding does not affect the result. Each shard
    scans the corpus once. All but the last materialize only their matches, which are joined back on
    a digest of the text. The corpus is therefore never copied, and is shuffled only if the matches
    are too large to broadcast.
    """
    items = _tokenize_items(items).where(F.size("words") >= rule.ngram)
    postings = stored(_with_thresholds(_compute_bm25_weights(items, rule), rule))
    n_shards = max(
        1, ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / index_words)
    )

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
        detector = _LeakDetector(
            items.where(in_shard).toArrow(), postings.where(in_shard).toArrow(), rule
        )
        return with_text_columns(df, detector.leaks, f"leaks {LEAKS_SCHEMA}")

    digest = F.sha2(text_bytes(), 256)
    prior_leaks_col = unique_column_name(docs, "earlier")
    shard_matches = [
        stored(
            search_shard(docs.select("text"), shard)
            .where(F.size("leaks") > 0)
            .groupBy(digest.alias("digest"))
            .agg(F.first("leaks").alias("leaks"))
        )
        for shard in range(n_shards - 1)
    ]
    docs, leaks = search_shard(docs, n_shards - 1), F.col("leaks")
    if shard_matches:
        merged_leaks = F.flatten(F.collect_list("leaks")).alias(prior_leaks_col)
        leaks_by_digest = broadcast_if_small(
            union_by_name(*shard_matches).groupBy("digest").agg(merged_leaks)
        )
        docs = left_join_columns(docs, leaks_by_digest, {"digest": digest})
        leaks = F.coalesce(F.concat(prior_leaks_col, leaks), leaks)
    return docs.withColumn("leaks", F.sort_array(leaks)).drop(prior_leaks_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows that have no leaks, with their columns unchanged."""
    with_leaks = find_leaks(
        docs.select("text", F.struct("*").alias("whole")), items, rule
    )
    return with_leaks.where(F.size("leaks") == 0).select("whole.*")


def split_items(items: DataFrame) -> DataFrame:
    """Add `question` and `answer` columns by splitting each item's `text`.

    The answer is the text after the last "Answer:" or question mark, falling back to the last
    sentence. A single sentence becomes a question with an empty answer.
    """
    candidates = (
        F.nullif(F.regexp_extract("text", pattern, 1), F.lit(""))
        for pattern in QUESTION_PATTERNS
    )
    with_question = items.withColumn("question", F.coalesce(*candidates, "text"))
    return with_question.withColumn(
        "answer", F.substr("text", F.length("question") + 1)
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate items and return each with a surrogate key, word hashes and question length."""
    items = items.select("item_id", "question", "answer").distinct()
    for text_col in ("question", "answer"):
        items = with_text_columns(
            items, _hash_words, "words array<long>", text=text_col
        )
        items = items.withColumn(text_col, F.col("words"))
    return stored(
        items.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            F.concat("question", "answer").alias("words"),
            F.size("question").alias("n_question"),
        )
    )


def _hash_words(texts: pa.Array) -> Columns:
    terms = Terms(decode_texts(texts))
    return {"words": lists(terms.offsets, terms.hashes)}


def _compute_bm25_weights(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the `term` and `bm25` weight at each position (`place`) of each index entry.

    Entries are keyed by `item` and `kind`.
    """
    question = F.slice("words", 1, F.col("n_question"))
    answer = F.slice("words", F.col("n_question") + 1, F.size("words"))
    entries = (
        items.select(
            "item",
            F.posexplode(F.array("words", question, answer)).alias("kind", "part"),
        )
        .withColumn("length", F.size("part"))
        .where((F.col("kind") == WHOLE) | (F.col("length") >= 2 * rule.ngram))
    )
    n_entries, mean_length = entries.agg(F.count("*"), F.avg("length")).first()
    term_freqs = (
        entries.select("*", F.posexplode("part").alias("place", "term"))
        .groupBy("item", "kind", "length", "term")
        .agg(F.count("*").alias("tf"), F.collect_list("place").alias("places"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    return (
        term_freqs.join(doc_freqs, "term")
        .withColumn("bm25", idf * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm))
        .withColumn("place", F.explode("places"))
        .drop("places")
    )


def _with_thresholds(term_weights: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each entry's `threshold` and per-`term` `weight`, normalized so weights sum to 1.

    A term's weight is split evenly across its occurrences, so any subset of an entry's words scores
    at least the sum of their occurrence weights. A leak's score is therefore bounded below by the
    lowest-weight words that meet the minimum overlap or the lowest-weight run of the minimum
    length, whichever is smaller.
    """
    entry_window = Window.partitionBy("item", "kind")
    occurrence_weight = F.col("bm25") / F.col("tf")
    min_overlap = F.when(F.col("kind") == WHOLE, rule.min_overlap).otherwise(
        rule.min_part_overlap
    )
    min_words = F.greatest(F.ceil(min_overlap * F.col("length") - EPSILON), F.lit(1))
    run_length = max(rule.min_run, rule.ngram)
    run_weight = F.sum(occurrence_weight).over(
        entry_window.orderBy("place").rowsBetween(0, run_length - 1)
    )
    min_score = F.least(
        F.sum("light").over(entry_window), F.min("run").over(entry_window)
    )
    return (
        term_weights.withColumn(
            "rank",
            F.row_number().over(entry_window.orderBy(occurrence_weight, "place")),
        )
        .withColumn("light", F.when(F.col("rank") <= min_words, occurrence_weight))
        .withColumn(
            "run", F.when(F.col("place") + run_length <= F.col("length"), run_weight)
        )
        .withColumns(
            {"least": min_score, "total": F.sum(occurrence_weight).over(entry_window)}
        )
        .selectExpr(
            "item",
            "kind",
            "term",
            "bm25 / total AS weight",
            "least / total AS threshold",
        )
        .dropDuplicates(["item", "kind", "term"])
    )


class _LeakDetector:
    """Retrieves and verifies candidate items from one index shard for batches of texts."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        self.rule, self.index = rule, None
        if len(postings):
            self.items = items.sort_by("item").combine_chunks()
            postings = postings.sort_by([("item", "ascending"), ("term", "ascending")])
            item, self.kinds, self.terms, self.weights, threshold = (
                postings[name].to_numpy()
                for name in ("item", "kind", "term", "weight", "threshold")
            )
            item = np.searchsorted(self.items["item"].to_numpy(), item)
            entry_keys, entry_ids = np.unique(
                item << 32 | self.kinds, return_inverse=True
            )
            self.item_of_entry = entry_keys >> 32
            self.first_posting = lengths_to_offsets(np.bincount(item))
            # Divide weights by their entry's threshold so all entries share a score cutoff of 1.
            self.index = InvertedIndex(self.terms, entry_ids, self.weights / threshold)
            words = self.items["words"].combine_chunks().flatten().to_numpy()
            self.known_ngrams = pd.Index(np.unique(self._ngram_hashes(words)))

    def leaks(self, texts: pa.Array) -> Columns:
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        if self.index:
            terms = Terms(decode_texts(texts))
            for text_index, candidates in self._retrieve(terms).items():
                words = terms.hashes[
                    terms.offsets[text_index] : terms.offsets[text_index + 1]
                ]
                text_ngrams = set(self._ngrams(words))
                vocabulary = set(words.tolist())
                for item in candidates:
                    if metrics := self._verify(item, text_ngrams):
                        bm25 = self._score(item, vocabulary)
                        leaks[text_index].append(
                            (self.items["item_id"][item].as_py(), bm25, *metrics)
                        )
        return {"leaks": leaks}

    def _retrieve(self, terms: Terms) -> dict[int, set[int]]:
        """Return candidate items by text index: those with an entry whose threshold is reached."""
        is_known = self.known_ngrams.get_indexer(self._ngram_hashes(terms.hashes)) >= 0
        positions = np.unique(
            np.flatnonzero(is_known)[:, None] + np.arange(self.rule.ngram)
        )
        term_ids = self.index.vocabulary.get_indexer(terms.hashes[positions])
        text_indices = np.searchsorted(terms.offsets, positions, side="right") - 1
        candidates = {}
        for query, entry, _ in self.index.search(
            text_indices[term_ids >= 0], term_ids[term_ids >= 0], 1 - EPSILON
        ):
            candidates.setdefault(query, set()).add(int(self.item_of_entry[entry]))
        return candidates

    def _score(self, item: int, vocabulary: set[int]) -> float:
        item_slice = slice(*self.first_posting[item : item + 2])
        in_text = [term in vocabulary for term in self.terms[item_slice].tolist()]
        return round(
            float(
                np.bincount(
                    self.kinds[item_slice], self.weights[item_slice] * in_text
                ).max()
            ),
            9,
        )

    def _verify(self, item: int, text_ngrams: set[tuple]) -> tuple | None:
        """Return (question overlap, answer overlap, longest run), or None if there is no leak."""
        rule = self.rule
        item_ngrams = self._ngrams(self.items["words"][item].values.to_numpy())
        is_shared = np.array([ngram in text_ngrams for ngram in item_ngrams])
        if not is_shared.any():
            return None
        is_covered = np.convolve(is_shared, np.ones(rule.ngram)) > 0
        run_bounds = np.flatnonzero(np.diff(is_shared, prepend=False, append=False))
        longest_run = int((run_bounds[1::2] - run_bounds[0::2]).max()) + rule.ngram - 1
        parts = np.split(is_covered, [self.items["n_question"][item].as_py()])
        overlaps = [float(part.mean()) if len(part) else None for part in parts]
        part_leaked = any(
            len(part) >= 2 * rule.ngram and overlap >= rule.min_part_overlap
            for part, overlap in zip(parts, overlaps)
        )
        leaked = (
            part_leaked
            or is_covered.mean() >= rule.min_overlap
            or longest_run >= rule.min_run
        )
        return (*overlaps, longest_run) if leaked else None

    def _ngrams(self, words: np.ndarray) -> Iterator[tuple]:
        return zip(*(words[shift:].tolist() for shift in range(self.rule.ngram)))

    def _ngram_hashes(self, words: np.ndarray) -> np.ndarray:
        return SpanHasher(words.view(np.uint64)).of_windows(self.rule.ngram)
