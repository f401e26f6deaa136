"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, then tokenise.

Each stage takes a Spark session, the previous stage's output documents, and the data directory, which supplies
`labels` and `benchmark`. All stages but the last return a subset of their input rows unchanged, including any extra
columns. Null text is treated as empty, and every stage accepts an empty table. The `n_chars` column is optional;
the classifier runs without it if it is missing. In every stage, a task's memory use grows with its longest text.
"""

from pyspark.sql import DataFrame, SparkSession

from appgauge.llm.corpus import read_corpus_table
from appgauge.llm.decontamination import drop_contaminated
from appgauge.llm.exact import drop_exact_duplicates
from appgauge.llm.quality import drop_low_quality
from appgauge.llm.queries import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    tokenise_documents,
)
from appgauge.llm.simhash import drop_near_duplicates
from appgauge.workspace import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of texts connected by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`, even with some words substituted."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests for verifying the round trip back to its text."""
    return tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
