"""Test SimHash groups against a brute-force reference that builds fingerprints bit by bit and compares all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from appgauge.llm.gray_index import choose_root_blocks, find_spanning_edges
from appgauge.llm.queries import near_copy_groups
from appgauge.llm.simhash import drop_near_duplicates, find_near_duplicates
from appgauge.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_simhash_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints, 3)
    )
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                other_id
                for other_id, other in doc_fingerprints
                if other in components[fingerprint] and other_id is not None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    expected = reference_simhash_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert values(near_copy_groups(spark, sample_dir)) == [
        (a, f"{b:016x}", c) for a, b, c in expected
    ]


def test_handles_edge_case_rows_and_skewed_near_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{generate_text(9, 2000)} ending {i % 7}") for i in range(40)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = reference_simhash_groups(rows)
    assert (
        sort_rows((a, b % 2**64, c) for a, b, c in values(find_near_duplicates(docs)))
        == expected
    )
    assert {
        group_id for doc_id, _, group_id in expected if doc_id in range(100, 140)
    } == {100}

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        values(deduplicated_df)
    ) <= set(values(docs))
    assert values(deduplicated_df, "doc_id") == sorted(
        {(group_id,) for _, _, group_id in expected}
    )


@pytest.mark.parametrize(
    ("distance", "page_size", "root_blocks"),
    [(3, 2048, None), (3, 5, None), (6, 16, None), (0, 5, None), (3, 5, 2), (3, 5, 3)],
)
def test_index_preserves_connected_components_when_trees_span_many_pages(
    spark, distance, page_size, root_blocks
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(48) for _ in range(150))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    signed = sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed], "fingerprint long"
    )
    edges_df = find_spanning_edges(fingerprints_df, distance, page_size, root_blocks)
    assert reference_connected_components(
        signed, values(edges_df)
    ) == reference_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_root_blocks_scale_with_corpus_size_to_keep_trees_near_page_size():
    assert [
        choose_root_blocks(count, 3) for count in (0, 10**8, 10**9, 10**11, 10**13)
    ] == [1, 1, 2, 2, 3]
    assert choose_root_blocks(10**13, 0) == 1


def test_dense_group_yields_far_fewer_edges_than_pairs(spark):
    edges = values(find_spanning_edges(spark.range(1024).toDF("fingerprint"), 3))
    assert len(reference_connected_components(range(1024), edges)[0]) == 1024
    assert len(edges) < len(find_pairs_within_distance(range(1024), 3)) / 8
