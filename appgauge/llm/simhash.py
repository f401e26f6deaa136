"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from appgauge.llm.corpus import document_key
from appgauge.llm.gray_index import find_spanning_edges
from appgauge.llm.prefilter import split_candidates
from appgauge.llm.tasks import add_text_columns
from appgauge.operators.graphs import connected_components
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize, materialize_with_count, release

HASH_SEED = 42
# Largest batch whose per-bit counts cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than `shingle_words` is one shingle; one without words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the `simhash` of each full text."""
    fingerprint_fn = partial(simhash, shingle_words=shingle_words)
    return add_text_columns(
        docs, "fingerprint long", lambda texts: [list(map(fingerprint_fn, texts))]
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Documents are linked if their fingerprints are within Hamming distance `distance`, and groups are the
    resulting connected components. Fingerprints are deduplicated before the search.
    Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are all returned.
    A row with a null id is assigned to a group but cannot supply its `component_id`. Other columns are ignored.
    """
    members, member_count = _assign_duplicate_groups(docs, shingle_words, distance)
    component_ids = materialize(
        members.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    )
    labelled = HotKeys.find(members, "group", member_count).join(members, component_ids)
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each `find_near_duplicates` group, once even if it is duplicated."""
    members, _ = _assign_duplicate_groups(docs, shingle_words, distance)
    canonical_keys = materialize(
        first_per_group(
            members, ["group"], [F.asc_nulls_last("key.doc_id"), "key"]
        ).select("key")
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    duplicate_keys = materialize(members.select("key").exceptAll(canonical_keys))
    candidates, non_candidates = split_candidates(keyed, "key", duplicate_keys)
    release(members, duplicate_keys)
    distinct = first_per_group(
        candidates, ["key"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return (
        distinct.join(canonical_keys, "key", "left_semi")
        .unionByName(non_candidates)
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, distance: int
) -> tuple[DataFrame, int]:
    """Return each row's `key`, `fingerprint` and `group` (its component's smallest fingerprint), plus the row count."""
    fingerprinted = add_fingerprints(
        docs.select(document_key().alias("key"), "text"), shingle_words
    )
    members, member_count = materialize_with_count(fingerprinted.drop("text"))
    vertices = materialize(members.select("fingerprint").distinct())
    edges = find_spanning_edges(vertices, distance)
    components = connected_components(
        vertices.toDF("user_id"), edges.toDF("user_id", "peer_id")
    )
    groups = materialize(
        components.select(
            F.col("user_id").alias("fingerprint"), F.col("component_id").alias("group")
        )
    )
    grouped = materialize(
        HotKeys.find(members, "fingerprint", member_count).join(members, groups)
    )
    release(members, vertices, edges, components, groups)
    return grouped, member_count
