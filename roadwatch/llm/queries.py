"""Predefined corpus reports. Each takes `(spark, tables)`, where `tables` is a Parquet root path.

Each report applies one operator to a whole table and summarises the output as rows of metrics and
checksums, which is enough to audit a run or compare two runs.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import packing, toxicity
from roadwatch.llm.decontamination import find_leaks, split_items
from roadwatch.llm.embeddings import find_near_duplicate_vectors
from roadwatch.llm.frames import in_fold, text_bytes
from roadwatch.llm.language_model import score_documents, train_language_model
from roadwatch.llm.pii import find_pii, train_pii_model
from roadwatch.llm.pii_examples import bootstrap_examples
from roadwatch.llm.pii_patterns import PATTERNS
from roadwatch.llm.quality import score_quality, train_quality_classifier
from roadwatch.llm.simhash import group_near_duplicates
from roadwatch.llm.substrings import remove_duplicate_substrings
from roadwatch.llm.tokenization import tokenize_pieces
from roadwatch.sources import files

# (held-out fold, number of folds) for the labels and for the language model, respectively.
LABEL_FOLD = (2, 4)
TEXT_FOLD = (1, 5)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(tables, f"{name}.parquet"))


def toxicity_lexicon(spark: SparkSession, tables: str) -> pd.Series:
    """Learn a toxicity lexicon from the labelled `documents`, excluding the held-out fold."""
    labels = read_corpus_table(spark, tables, "labels").where(~in_fold(*LABEL_FOLD))
    return toxicity.learn_lexicon(read_corpus_table(spark, tables, "documents"), labels)


def benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    return split_items(read_corpus_table(spark, tables, "benchmark"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group (Hamming distance <= 4)."""
    groups = group_near_duplicates(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity. Labels in the `held_out` quarter are not used to train."""
    docs = read_corpus_table(spark, tables, "documents")
    return toxicity.score_toxicity(docs, toxicity_lexicon(spark, tables)).select(
        "doc_id",
        in_fold(*LABEL_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_clauses").alias("n_clauses"),
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95), its group and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, tables, "embeddings"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, and its checksum."""
    pieces = tokenize_pieces(
        read_corpus_table(spark, tables, "documents"), packing.SEQUENCE_CAPACITY
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contamination flag and the count and ids of its `benchmark` items."""
    docs = read_corpus_table(spark, tables, "documents")
    return find_leaks(
        docs.select("doc_id", "text"), benchmark_items(spark, tables)
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.zeroifnull(F.array_max(f"leaks.{metric}")).alias(metric)
            for metric in ("bm25", "question_overlap", "answer_overlap")
        ),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability, training on all but the `held_out` fifth."""
    docs = read_corpus_table(spark, tables, "documents")
    model = train_language_model(docs.where(~in_fold(*TEXT_FOLD)))
    return score_documents(docs, model).select(
        "doc_id",
        in_fold(*TEXT_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics after removing all copies of duplicate 200-byte substrings."""
    docs = read_corpus_table(spark, tables, "documents")
    return remove_duplicate_substrings(docs, keep_first=False).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII: counts and a hash of its regex spans, plus all detected spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = read_corpus_table(spark, tables, "documents")
    return find_pii(docs, train_pii_model(bootstrap_examples(docs))).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter.

    The table has no URLs, so `source` is used as the host and `lang` as the path. Labels in the
    `held_out` quarter are excluded from training.
    """
    docs = read_corpus_table(spark, tables, "documents")
    labels = read_corpus_table(spark, tables, "labels").where(~in_fold(*LABEL_FOLD))
    docs_with_site = docs.withColumns({"host": F.col("source"), "path": F.col("lang")})
    return score_quality(
        docs_with_site, train_quality_classifier(docs, labels), labels
    ).select(
        "doc_id",
        (F.col("score") >= 0.5).alias("kept"),
        "score",
        "text_score",
        "host_quality",
        "path_quality",
        in_fold(*LABEL_FOLD).alias("held_out"),
    )
