"""Shared helpers for reading corpus tables, building column expressions and sampling training data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.operators.ranking import top_n_per_group
from appgauge.sources.logs import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `conversations` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a composite key of `doc_id` and text hash that also distinguishes documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def balanced_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, rows: int
) -> DataFrame:
    """Sample at most `rows` documents with their `label`, using an equal quota per label. Rare labels may fall short.

    `labels_df` must contain `doc_id` and `label_col`. Sampling is based on a hash of the ID, so it is deterministic.
    Null labels are dropped and rows are deduplicated. Only the texts of the sampled IDs are shuffled.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).alias("label")
    ).dropna()
    rows_per_label = max(
        rows // max(valid_labels_df.select("label").distinct().count(), 1), 1
    )
    id_hash = F.xxhash64("doc_id")
    label_counts_df = (
        valid_labels_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(rows)
    )
    # Downsample each label to about twice its quota first, so that a frequent label does not cause partition skew.
    downsampled_df = valid_labels_df.join(F.broadcast(label_counts_df), "label").filter(
        (id_hash / 2.0**64 + 0.5) * F.col("count") <= 2 * rows_per_label + 30
    )
    sampled_ids_df = top_n_per_group(
        downsampled_df.select("doc_id", "label").distinct(),
        ["label"],
        [id_hash],
        rows_per_label,
    ).drop("place")
    labelled_df = (
        docs_df.drop("label")
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .dropDuplicates(["doc_id", "label", "text"])
    )
    return top_n_per_group(
        labelled_df, ["label"], [id_hash, "text"], rows_per_label
    ).drop("place")
