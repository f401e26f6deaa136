"""Exact deduplication using a 128-bit content hash, verified by byte-for-byte comparison."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.corpus import text_bytes
from appgauge.llm.prefilter import split_candidates
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize, materialize_with_count, release

KeepStrategy = Literal["smallest", "largest"]
_KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}
_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def content_hash(content: Column) -> Column:
    """Return the 128-bit hash used to group texts. Hash collisions do not affect correctness."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Rows are grouped by hash, then by content for hashes that occur more than once. Only those texts are
    shuffled, each at most once per task. Rows are joined back to their group on the hash alone, except for
    hash collisions, where the content is added to the join key.

    Null and empty texts are treated as equal. Duplicate rows are each counted and get identical results.
    A row with a null id is kept only if every id in its group is null. Other columns are ignored.
    """
    hashed = _with_hash(docs.select("doc_id", text_bytes().alias("content")))
    digest = F.sha2("content", 256).alias("text_sha256")

    def group_by_content(rows: DataFrame) -> DataFrame:
        keep_id_agg = _KEEP_ID_AGGREGATES[keep]("doc_id")
        return rows.groupBy("hash", "content").agg(
            keep_id_agg.alias("keep_id"), F.count("*").alias("group_size")
        )

    doc_hashes, row_count = materialize_with_count(
        hashed.select("doc_id", "hash", digest)
    )
    hot_keys = HotKeys.find(doc_hashes, "hash", row_count)
    candidates, _ = _split_duplicate_candidates(hashed, doc_hashes)
    groups = materialize(group_by_content(candidates).drop("content"))
    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        release(collisions)
        joined = hot_keys.join(doc_hashes, groups, "left")
    else:
        colliding = materialize(hot_keys.join(candidates, collisions.drop("count")))
        resolved = hot_keys.split(colliding).join(
            hot_keys.repeat(group_by_content(colliding)),
            [*hot_keys.join_key, "content"],
        )
        non_colliding = (
            hot_keys.join(doc_hashes, collisions, "left")
            .filter(F.isnull("count"))
            .drop("count")
        )
        joined = hot_keys.join(non_colliding, groups, "left").unionByName(
            resolved.select("*", digest).drop("lane", "content")
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    group_size = F.coalesce("group_size", F.lit(1))
    is_kept = F.col("doc_id").eqNullSafe(keep_id).alias("kept")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        group_size.alias("group_size"),
        is_kept,
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return exactly one full row per distinct text, with the id that `find_exact_duplicates` keeps."""
    hashed = _with_hash(
        docs.select(F.struct("*").alias("row"), text_bytes().alias("content"))
    )
    candidates, unique = _split_duplicate_candidates(hashed, hashed)
    order_by = [_ID_ORDER[keep]("row.doc_id"), F.xxhash64(F.col("row").cast("string"))]
    return (
        first_per_group(candidates, ["hash", "content"], order_by)
        .union(unique)
        .select("row.*")
    )


def _with_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hash", content_hash(F.col("content")))


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("hash").count().filter(F.col("count") > 1))


def _split_duplicate_candidates(
    rows: DataFrame, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates whose hash may occur more than once and rows known to be unique."""
    duplicate_hashes = _find_duplicate_hashes(hashes)
    splits = split_candidates(rows, "hash", duplicate_hashes)
    release(duplicate_hashes)
    return splits
