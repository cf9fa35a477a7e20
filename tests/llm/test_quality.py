"""Tests for document quality scoring. The low-quality texts and the sites are synthetic."""

import pytest

from roadwatch.llm.quality import (
    score_quality,
    train_quality_classifier,
    with_host_and_path,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, host string, path string"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def undecided(spark):
    return train_quality_classifier(
        make_df(spark, [], DOC_SCHEMA), make_df(spark, [], LABEL_SCHEMA)
    )


def test_detects_low_quality_held_out_documents(spark):
    def make_text(n):
        clean_text = random_text(n)
        low_quality_texts = [
            clean_text.upper().replace(" ", "!! "),
            random_text(n, 3) * 20,
            clean_text.replace(" ", " | "),
        ]
        return low_quality_texts[n % 10] if n % 10 < 3 else clean_text

    docs = make_df(
        spark,
        [(n, make_text(n), f"h{n % 7}", f"p{n % 3}") for n in range(600)],
        DOC_SCHEMA,
    )
    labels = make_df(
        spark, [(n, int(n % 10 >= 3)) for n in range(400)] + [(500, None)], LABEL_SCHEMA
    )
    rows_by_id = collect_by_id(
        score_quality(docs, train_quality_classifier(docs, labels), labels)
    )
    assert (
        sum((rows_by_id[n].score >= 0.5) == (n % 10 >= 3) for n in range(400, 600))
        >= 196
    )


def test_site_priors_are_weighted_by_label_count(spark, undecided, either_join):
    labels_by_site = {
        **{(f"good{n}", path): [1] * 28 + [0] * 2 for n in range(4) for path in "ab"},
        **{(f"bad{n}", path): [1] * 3 + [0] * 27 for n in range(4) for path in "ab"},
        ("good0", "forum"): [1] * 9 + [0] * 21,
        ("good1", "new"): [],
        ("bad1", "new"): [],
        ("sparse", "a"): [1],
        ("unknown", "a"): [],
    }
    labelled_rows = [
        (*site, label)
        for site, site_labels in labels_by_site.items()
        for label in site_labels
    ]
    rows = list(
        enumerate([*((*site, None) for site in labels_by_site), *labelled_rows])
    )
    docs = make_df(
        spark, [(n, "text", host, path) for n, (host, path, _) in rows], DOC_SCHEMA
    )
    labels = make_df(spark, [(n, label) for n, (*_, label) in rows], LABEL_SCHEMA)
    rows_by_id = collect_by_id(score_quality(docs, undecided, labels))
    scores = {site: rows_by_id[n].score for n, site in enumerate(labels_by_site)}
    assert (
        scores["good1", "a"]
        > scores["sparse", "a"]
        > scores["unknown", "a"]
        > scores["bad1", "a"]
    )
    assert (
        scores["good1", "new"]
        > 0.75
        > 0.5
        > scores["good0", "forum"]
        > scores["bad1", "new"]
    )
    assert scores["unknown", "a"] == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    "texts", [[], ["alone"], [*EDGE_CASE_TEXTS, random_text("long", 100_000)]]
)
def test_edge_case_rows_get_neutral_score_without_labels(spark, undecided, texts):
    rows = [
        (n // 2 or None, text, [None, "h"][n % 2], None) for n, text in enumerate(texts)
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            make_df(spark, rows, DOC_SCHEMA), "n", "mean", "score"
        ),
        undecided,
    )
    assert to_multiset(
        scored_df.selectExpr("doc_id", "round(score, 6)")
    ) == to_multiset((r[0], 0.5) for r in rows)


def test_extracts_host_and_path_from_url(spark):
    urls = ["https://A.example/en/1?x=/y/", "http://b.example/p", "? :"]
    urls_df = make_df(spark, zip(urls), "url string")
    expected = [("a.example", "en"), ("b.example", None), (None, None)]
    assert to_multiset(
        with_host_and_path(urls_df).select("host", "path")
    ) == to_multiset(expected)
