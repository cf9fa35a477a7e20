"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, including any extras. Null text is treated as empty but remains null in the output, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.decontamination import drop_contaminated
from roadwatch.llm.frames import stored
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.pii import mask_pii, train_pii_model
from roadwatch.llm.pii_examples import bootstrap_examples
from roadwatch.llm.queries import benchmark_items, read_corpus_table, toxicity_lexicon
from roadwatch.llm.simhash import drop_near_duplicates
from roadwatch.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or more. Duplicates are kept or dropped together."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per SimHash cluster, plus all rows with a null ID."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark test item. Duplicates are kept or dropped together."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update `n_chars` if present. No rows are dropped."""
    masked = mask_pii(docs, train_pii_model(bootstrap_examples(docs)))
    if "n_chars" not in docs.columns:
        return masked
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token IDs, their checksum and the packed position."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
