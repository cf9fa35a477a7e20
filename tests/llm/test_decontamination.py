"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from itertools import groupby
from random import Random

import numpy as np
import pytest

from roadwatch.llm.block_max_wand import InvertedIndex
from roadwatch.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.01, 1.5, 3.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(5)
    frequency = 1 / np.arange(1, 301)
    weights = rng.random((400, 300)) * (rng.random((400, 300)) < frequency)
    query_matrix = rng.random((100, 300)) < 2 * frequency
    entries, terms = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[entries, terms])
    queries, terms = np.nonzero(query_matrix & weights.any(axis=0))
    hits = list(index.search(queries, index.vocabulary.get_indexer(terms), threshold))
    scores = query_matrix @ weights.T
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores >= threshold
    ).tolist()
    assert [score for *_, score in hits] == pytest.approx(
        scores[scores >= threshold].tolist()
    )
    assert hits


@pytest.mark.parametrize("index_words", [10**6, 1000])
def test_detects_exact_and_modified_leaks_without_false_positives(spark, index_words):
    items = [
        (n, random_text(f"q{n}", 10 + 3 * n), random_text(f"a{n}", 9))
        for n in range(30)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_words = item_texts[9].split()
    edited_words[5::12] = ["changed"] * len(edited_words[5::12])
    expected_leaks = {
        **{text: [n] for n, text in enumerate(item_texts)},
        item_texts[1].upper().replace(" ", " |\n"): [1],
        " ".join(edited_words): [9],
        items[0][1]: [0],
        items[20][2] + " " + items[20][1]: [20],
        " ".join(item_texts[29].split()[30:48]): [29],
        item_texts[3] + " " + item_texts[2]: [2, 3],
        random_text("long", 60_000) + " " + item_texts[4]: [4],
        " ".join(sorted(item_texts[5].split())): [],
        " ".join(item_texts[25].split()[:7]): [],
        "yes or no": [],
    }
    texts = [
        f"{random_text(n, n)} {text} {random_text(-n - 1, n % 3 * 40)}"
        for n, text in enumerate(expected_leaks)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), "leaks", "found", "more"
    )
    benchmark = make_df(
        spark, [*items, items[1], (40, None, None), (41, "yes or no", "")], ITEM_SCHEMA
    )
    actual = collect_by_id(find_leaks(docs, benchmark, index_words=index_words))
    leaked_ids = [[leak.item_id for leak in actual[n].leaks] for n in sorted(actual)]
    assert leaked_ids == [*expected_leaks.values(), *[[]] * len(EDGE_CASE_TEXTS)]
    assert (actual[0].leaks, actual[0].found) == ([(0, 1.0, 1.0, 1.0, 19)], "mine")
    assert actual[32].leaks[0][2:] == (1.0, 0.0, 10)


def reference_is_contaminated(question, answer, doc_words, rule):
    """Apply the contamination rule directly to lists of words, without an index."""
    item_words, n = question + answer, rule.ngram
    doc_ngrams = {tuple(doc_words[i : i + n]) for i in range(len(doc_words))}
    matches = [
        tuple(item_words[i : i + n]) in doc_ngrams
        for i in range(len(item_words) - n + 1)
    ]
    covered = [any(matches[max(i - n + 1, 0) : i + 1]) for i in range(len(item_words))]
    parts = [part for part in np.split(covered, [len(question)]) if len(part) >= 2 * n]
    return (
        np.mean(covered) >= rule.min_overlap
        or any(part.mean() >= rule.min_part_overlap for part in parts)
        or any(
            is_match and len(list(run)) + n - 1 >= rule.min_run
            for is_match, run in groupby(matches)
        )
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(ngram=3, min_overlap=0.5, min_run=30)]
)
def test_indexed_retrieval_matches_brute_force(spark, rule):
    rng = Random(3)

    def sample_words(n):
        """Sample a mix of very common, low-weight words and rare words."""
        return [f"w{rng.randrange(rng.choice([6, 10**4]))}" for _ in range(n)]

    lengths = [(40, 8), (8, 40), (30, 9), (10, 10), (70, 7), (5, 0), (0, 12)]
    items = [(sample_words(n), sample_words(m)) for n, m in 4 * lengths] + [
        (sample_words(40), ["w0", "w1"] * 4)
    ]
    texts = []
    for question, answer in items:
        item_words = question + answer
        start = rng.randrange(max(len(item_words) - 13, 1))
        scattered = [
            word
            for n in range(0, len(item_words), 6)
            for word in item_words[n : n + 4] + sample_words(80)
        ]
        excerpts = (
            question,
            answer,
            answer[:7],
            answer[:8],
            item_words[start : start + 13],
            item_words[:12],
            scattered,
        )
        texts += [
            sample_words(rng.randrange(40)) + excerpt + sample_words(5)
            for excerpt in excerpts
        ]
    docs = make_documents(spark, [" ".join(text) for text in texts])
    benchmark = make_df(
        spark, [(n, *map(" ".join, item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    actual = collect_by_id(find_leaks(docs, benchmark, rule))
    assert [[leak.item_id for leak in actual[n].leaks] for n in sorted(actual)] == [
        [
            n
            for n, item in enumerate(items)
            if reference_is_contaminated(*item, text, rule)
        ]
        for text in texts
    ]
    assert collect_by_id(find_leaks(docs, benchmark, rule, index_words=600)) == actual


def test_duplicate_documents_get_leaks_from_all_index_shards(spark, either_join):
    items = [(n, random_text(f"q{n}", 20), random_text(f"a{n}", 10)) for n in range(12)]
    leaked_text = " ".join(f"{question} {answer}" for _, question, answer in items)
    docs = make_documents(
        spark,
        [leaked_text, leaked_text, leaked_text, random_text(0), None],
        [1, 1, None, 1, 2],
    )
    docs = with_conflicting_columns(docs, "digest", "earlier", "leaks")
    result_df = find_leaks(docs, make_df(spark, items, ITEM_SCHEMA), index_words=120)
    assert result_df.columns == docs.columns
    actual = to_multiset(
        (row.doc_id, *(leak.item_id for leak in row.leaks))
        for row in result_df.collect()
    )
    assert actual == to_multiset(
        [*((doc_id, *range(12)) for doc_id in (1, 1, None)), (1,), (2,)]
    )


def test_splits_items_into_question_and_answer(spark):
    parts = [
        ("Why? Answer:", " so."),
        ("A. Is it?", " Yes"),
        ("A. B.", " C."),
        ("One.", ""),
    ]
    items = make_df(
        spark, [*(("".join(part),) for part in parts), (None,)], "text string"
    )
    assert to_multiset(split_items(items).select("question", "answer")) == to_multiset(
        [*parts, (None, None)]
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a", "a", None], [1, 1, None]), "leaks", "whole"
    )
    assert to_multiset(
        drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA))
    ) == to_multiset(docs)
    items = make_df(spark, [(None, random_text(1), None)], ITEM_SCHEMA)
    assert drop_contaminated(make_documents(spark, []), items).count() == 0
