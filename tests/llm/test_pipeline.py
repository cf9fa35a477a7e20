"""Integration tests for the corpus pipeline and built-in reports, using the test tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm import queries
from roadwatch.llm.frames import stored
from tests.helpers import to_multiset
from tests.llm.corpus import make_documents, random_text, with_conflicting_columns


def test_each_stage_affects_only_targeted_rows(spark, tables):
    benchmark_text = queries.read_corpus_table(spark, tables, "benchmark").first().text
    # The insult and the email address are synthetic test data.
    rows = [
        *[(1, random_text(1, 400))] * 2,
        (2, random_text(1, 400).title().replace("Н", "н").replace("É", "é") + "\n"),
        (3, random_text(3) + ". You are a moron."),
        (4, f"{random_text(4)} {benchmark_text} {random_text(5)}"),
        (5, "Write to jo@example.com today."),
        (6, None),
        (7, ""),
        (None, random_text(8)),
    ]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    original_df = docs = with_conflicting_columns(
        docs, "score", "whole", "leaks", "spans", "fingerprint"
    )
    expected_ids_by_stage = [
        [1, 1, 2, 4, 5, 6, 7, None],
        [1, 4, 5, 6, None],
        *[[1, 5, 6, None]] * 3,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs.dtypes == original_df.dtypes
        stage_input_df = docs
        docs = stored(stage(spark, docs, tables))
        assert to_multiset(docs.select("doc_id")) == to_multiset(
            zip(expected_ids)
        ), name
    assert stage_input_df.filter("doc_id = 5").first()[1:3] == (
        "Write to [EMAIL] today.",
        23,
    )


def test_empty_input_returns_no_rows(spark, tables):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), tables).count() == 0, name


def test_pipeline_retains_most_documents_and_packs_efficiently(spark, tables):
    packed_df = corpus_pipeline.run(spark, tables)
    n_docs, n_sequences, n_tokens = packed_df.agg(
        F.countDistinct("doc_id"), F.countDistinct("sequence_id"), F.sum("length")
    ).first()
    assert (
        0.7
        < n_docs / queries.read_corpus_table(spark, tables, "documents").count()
        < 0.9
    )
    assert n_tokens / (2048 * n_sequences) > 0.99


@pytest.mark.parametrize(
    "report, verdict, truth",
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1"),
        (queries.quality_scores, "NOT kept", "quality = 0"),
    ],
)
def test_held_out_precision_and_recall(spark, data, report, verdict, truth):
    tables = str(data / "sf0.1")
    labels = queries.read_corpus_table(spark, tables, "labels")
    predictions_df = report(spark, tables).filter("held_out").join(labels, "doc_id")
    confusion_matrix = to_multiset(predictions_df.selectExpr(verdict, truth))
    assert confusion_matrix[True, True] > 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_language_model_outperforms_count_baseline_on_held_out_texts(spark, tables):
    held_out_df = queries.language_model_scores(spark, tables).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.9
    )
