"""Jobs that run each operator on a full table in a data directory. Jobs on `documents` return one row per document.

The classifiers train on `labels`, and decontamination matches against `benchmark`. Jobs that train a model exclude
one fold of the documents from training and flag it as `held_out` for evaluation.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.llm import bpe
from appgauge.llm.corpus import in_fold, read_corpus_table
from appgauge.llm.decontamination import find_benchmark_overlaps
from appgauge.llm.exact import find_exact_duplicates
from appgauge.llm.language import identify_languages, train_language_identifier
from appgauge.llm.language_model import score_texts, train_language_model
from appgauge.llm.lines import LineRule, remove_repeated_lines
from appgauge.llm.pseudonyms import pseudonymise
from appgauge.llm.quality import (
    FactorisationMachine,
    score_quality,
    train_quality_classifier,
)
from appgauge.llm.simhash import find_near_duplicates
from appgauge.llm.substrings import remove_repeated_passages
from appgauge.llm.toxicity import score_toxicity, train_toxicity_classifier
from appgauge.llm.trie import build_prefix_trie, with_ending_digests
from appgauge.llm.whitening import whiten
from appgauge.workspace import release

MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SECRET_CONFIG_KEY = "spark.appgauge.pseudonyms.secret"
_DEMO_KEY = "a public key, for trials only"


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents `contaminated` by benchmark passages, and list the matching items and their positions."""
    overlaps = find_benchmark_overlaps(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_items"), "overlaps"
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document, and return the new text with its replacements.

    The key defaults to the session's `spark.appgauge.pseudonyms.secret`. If neither is set, the job warns and uses
    a publicly known demo key, which lets anyone restore the data.
    """
    key = key or spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    pseudonymised = pseudonymise(_read_texts(spark, data_dir), key or _DEMO_KEY)
    return pseudonymised.select(
        "doc_id", "text", F.size("replacements").alias("n_replaced"), "replacements"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenise_documents(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels of two thirds of the documents."""
    held_out = in_fold(3, 1)
    model = train_language_identifier(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_classifier(docs, _read_training_labels(spark, data_dir))
    return _to_predictions(score_toxicity(docs, model), MIN_TOXIC_SCORE)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its component, linking at Hamming distance <= 3."""
    groups = find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a language model trained on 90% of the documents."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(10, 0))
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.franchise.tokens).cast("long").alias("train_tokens")
    base_columns = ["doc_id", "held_out", "n_tokens", "n_known", train_tokens]
    scored = score_texts(docs, model)
    release(model.parcels)
    return scored.select(*base_columns, "base_score", "score", "perplexity")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(_read_texts(spark, data_dir), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, training on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    return _to_predictions(
        score_quality(docs, train_quality_model(spark, data_dir)), MIN_QUALITY_SCORE
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the last, and return line counts and a digest of the kept text."""
    deduplicated = remove_repeated_lines(
        _read_texts(spark, data_dir),
        LineRule(least_length=20, least_documents=3, keep="largest"),
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return deduplicated.select(
        "doc_id", "n_lines", n_dropped, F.sha2("kept_text", 256).alias("kept_sha256")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix of the `conversations`, with how many share it and how much text sharing saves."""
    return with_ending_digests(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 32
) -> DataFrame:
    """Project the `embeddings` onto the top principal components and scale them to unit variance."""
    return whiten(read_corpus_table(spark, data_dir, "embeddings"), components)[0]


JOBS = (
    benchmark_overlaps,
    passage_deduplication,
    pseudonymised_documents,
    token_round_trips,
    document_languages,
    toxicity_scores,
    near_copy_groups,
    document_perplexities,
    exact_copy_groups,
    quality_scores,
    line_deduplication,
    conversation_prefixes,
    whitened_embeddings,
)


def train_quality_model(spark: SparkSession, data_dir: str) -> FactorisationMachine:
    """Train the quality classifier for a data directory. Uses only `n_chars` as metadata, not language or source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_classifier(
        docs, _read_training_labels(spark, data_dir), metadata=["n_chars"]
    )


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids` and `n_tokens`, with digests of the ids and the decoded text.

    Loads the multilingual vocabulary from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{VOCABULARY_FILE}"
    tokenised = bpe.round_trip(
        docs.select("doc_id", "text"), bpe.Vocabulary.read(docs.sparkSession, path)
    )
    n_tokens = F.size("token_ids").cast("long")
    decoded_sha256 = F.sha2("decoded_text", 256)
    return tokenised.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "ids_sha256",
        decoded_sha256.alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _has_held_out_label() -> Column:
    return in_fold(5, 0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_has_held_out_label())


def _to_predictions(scored: DataFrame, min_score: float) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
