"""Hamming-distance similarity search over 64-bit fingerprints using a Gray-order hierarchical index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Fingerprints adjacent in Gray order share most of their bits, so each run is grouped into a node
that stores the bits set in all of its fingerprints (`ones`) and in none of them (`zeros`). Runs of nodes are grouped
into parent nodes in the same way. The number of differing bits between two nodes never decreases during descent, so
a pair of subtrees is pruned as soon as it exceeds the distance threshold.

Fingerprints within distance d agree on at least m of d + m bit blocks (Manku et al., 2007). Each fingerprint is
therefore indexed once per combination of m blocks, and each value of those blocks is the root of a separate `tree`.
Trees are split into bounded-size pages. Spark joins traverse the levels above the pages, and tasks traverse the
levels within them locally.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    run_starts,
    split_by_size,
)
from appgauge.llm.tasks import map_batches
from appgauge.workspace import materialize, materialize_with_metrics, release

PAGE_SIZE = 2048
FAN_OUT = 4
_ENTRY_BATCH_SIZE = 1 << 17
_NODE_PAIR_BATCH_SIZE = 1 << 14


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    page_size: int = PAGE_SIZE,
    root_blocks: int | None = None,
) -> DataFrame:
    """Return edges (`fingerprint`, `peer`) spanning the connected components of pairs within `distance` bits.

    Input `fingerprint` values must be distinct. Each task reduces its matches to a spanning forest, so a dense
    cluster does not emit all of its pairs. `root_blocks` only affects performance and defaults to the cheapest
    value for the number of fingerprints.
    """
    if not 0 <= distance < 32:
        raise ValueError("The distance must lie between 0 and 31 bits.")
    tree_keys = _tree_keys(
        distance,
        root_blocks or choose_root_blocks(fingerprints.count(), distance, page_size),
    )
    entries = _with_gray_rank(fingerprints.select("fingerprint")).withColumn(
        "tree", F.explode(tree_keys)
    )
    sorted_entries = entries.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    raw_pages = map_batches(
        sorted_entries.select(
            "tree", "fingerprint", F.spark_partition_id().alias("part")
        ),
        "tree long, part int, place long, ones long, zeros long, members array<long>",
        partial(_split_into_pages, page_size=page_size),
    )
    materialized, metrics = materialize_with_metrics(
        raw_pages, last_place=F.max("place")
    )
    pages = materialized.withColumn(
        "page",
        F.col("part").cast("long") * ((metrics["last_place"] or 0) + 1)
        + F.col("place"),
    )

    self_pairs = pages.filter(F.size("members") > 1).select(
        "members", F.array().cast("array<long>").alias("peers")
    )
    cross_pairs = (
        _find_candidate_page_pairs(pages, distance)
        .join(
            pages.select("tree", F.col("page").alias("left"), "members"),
            ["tree", "left"],
        )
        .join(
            pages.select(
                "tree", F.col("page").alias("right"), F.col("members").alias("peers")
            ),
            ["tree", "right"],
        )
    )
    page_pairs = self_pairs.unionByName(cross_pairs.select("members", "peers"))
    edges = materialize(
        map_batches(
            page_pairs,
            "fingerprint long, peer long",
            partial(_find_page_edges, distance=distance),
        )
    )
    release(materialized)
    return edges


def choose_root_blocks(count: int, distance: int, page_size: int = PAGE_SIZE) -> int:
    """Return the number of root blocks that minimises shuffle volume for `count` uniformly distributed fingerprints.

    More blocks replicate each fingerprint into more trees. They also make each tree smaller, which matters because
    a page may be shuffled once per page in its tree.
    """

    def estimate_shuffle_cost(root_blocks: int) -> float:
        num_blocks = distance + root_blocks
        pages_per_tree = count / 2 ** (64 * root_blocks / num_blocks) / page_size
        return math.comb(num_blocks, root_blocks) * max(pages_per_tree, 1)

    return min(range(1, 65 - distance), key=estimate_shuffle_cost)


def _with_gray_rank(rows: DataFrame) -> DataFrame:
    """Add each fingerprint's `rank` in reflected Gray code order, offset to sort correctly as a signed long."""
    rows = rows.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return rows.withColumn("rank", F.col("rank").bitwiseXOR(-(2**63)))


def _tree_keys(distance: int, root_blocks: int) -> Column:
    """Return one key per block combination: its index followed by its bits. Overflowing 64 bits merges some trees."""
    num_blocks = distance + root_blocks
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    keys = []
    for combination_idx, blocks in enumerate(
        combinations(zip(bounds, bounds[1:]), root_blocks)
    ):
        key = F.lit(combination_idx).cast("long")
        for start, end in blocks:
            bits = F.shiftrightunsigned(
                F.shiftleft("fingerprint", start), 64 - (end - start)
            )
            key = F.shiftleft(key, end - start).bitwiseOR(bits)
        keys.append(key)
    return F.array(*keys)


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[tuple]:
    """Split a sorted partition into pages at tree and slice boundaries. The `place` column is the slice index."""
    slices = (
        batch.slice(start, page_size)
        for batch in batches
        for start in range(0, len(batch), page_size)
    )
    for slice_idx, entries in enumerate(slices):
        tree_keys, fingerprints, partition_ids = (
            column.to_numpy() for column in entries.columns
        )
        starts = run_starts(tree_keys)
        ones, zeros = (
            np.bitwise_and.reduceat(bits, starts)
            for bits in (fingerprints, ~fingerprints)
        )
        members = pa.ListArray.from_arrays(
            np.append(starts, len(tree_keys)), fingerprints
        )
        yield tree_keys[starts], partition_ids[starts], np.full(
            len(starts), slice_idx
        ), ones, zeros, members


def _find_candidate_page_pairs(pages: DataFrame, distance: int) -> DataFrame:
    """Return the page pairs (`left` < `right`) in each `tree` not pruned by their own or their ancestors' bitmasks."""
    spans = pages.groupBy("tree").agg(
        F.min("page").alias("first"), (F.max("page") - F.min("page")).alias("span")
    )
    multi_page_trees = pages.select("tree", "page", "ones", "zeros").join(
        spans.filter(F.col("span") > 0), "tree"
    )
    leaves, metrics = materialize_with_metrics(multi_page_trees, span=F.max("span"))
    height = 0
    while FAN_OUT**height <= (metrics["span"] or 0):
        height += 1

    pairs = leaves.select(
        "tree", "first", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    for level in reversed(range(height)):
        node_idx = F.expr(f"(page - first) div {FAN_OUT**level}").alias("number")
        nodes = leaves.groupBy("tree", node_idx).agg(
            F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")
        )
        children = nodes.select(
            "tree", F.expr(f"number div {FAN_OUT}"), F.struct("number", "ones", "zeros")
        )
        a, b = F.col("a"), F.col("b")
        min_distance = F.bit_count(
            a.ones.bitwiseAND(b.zeros).bitwiseOR(a.zeros.bitwiseAND(b.ones))
        )
        pairs = (
            pairs.join(children.toDF("tree", "left", "a"), ["tree", "left"])
            .join(children.toDF("tree", "right", "b"), ["tree", "right"])
            .filter((a.number <= b.number) & (min_distance <= distance))
            .select("tree", "first", a.number.alias("left"), b.number.alias("right"))
        )
    page_ids = (
        (F.col(side) + F.col("first")).alias(side) for side in ("left", "right")
    )
    return pairs.filter(F.col("left") < F.col("right")).select("tree", *page_ids)


class _TreeLevel(NamedTuple):
    """One tree level across multiple pages. Node `i` has the children in range [`children[i]`, `children[i + 1]`)."""

    ones: np.ndarray
    zeros: np.ndarray
    children: np.ndarray | None


def _find_page_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[tuple]:
    """Yield spanning edges by comparing each page of `members` with its `peers`, or with itself if it has none."""
    for batch in batches:
        sizes = sum(column.value_lengths().to_numpy() for column in batch.columns)
        for chunk in split_by_size(sizes, _ENTRY_BATCH_SIZE):
            members, peers = batch[chunk].columns
            has_peers = peers.value_lengths().to_numpy() > 0
            pages = pa.concat_arrays(
                [members, peers.filter(has_peers).cast(members.type)]
            )
            left = np.arange(len(members))
            right = np.where(has_peers, len(members) + np.cumsum(has_peers) - 1, left)

            fingerprints = pages.flatten().to_numpy()
            levels = _build_levels(
                fingerprints.view(np.uint64), pages.value_lengths().to_numpy()
            )
            vertices, vertex_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(vertices))
            for a, b in _search_node_pairs(levels, left, right, distance):
                _union_sets(roots, vertex_ids[a], vertex_ids[b])
            has_parent = roots != np.arange(len(roots))
            yield vertices[has_parent], vertices[roots[has_parent]]


def _build_levels(fingerprints: np.ndarray, page_sizes: np.ndarray) -> list[_TreeLevel]:
    """Build the tree levels bottom-up, from the fingerprints to one root node per page."""
    levels = [_TreeLevel(fingerprints, ~fingerprints, None)]
    sizes = page_sizes
    while len(levels) == 1 or sizes.max() > 1:
        child_level, bounds = levels[-1], counts_to_offsets(sizes)
        sizes = -(-sizes // FAN_OUT)
        page_idx, node_idx = expand_runs(sizes)
        starts = bounds[page_idx] + FAN_OUT * node_idx
        ones, zeros = (
            np.bitwise_and.reduceat(bits, starts)
            for bits in (child_level.ones, child_level.zeros)
        )
        levels.append(_TreeLevel(ones, zeros, np.append(starts, bounds[-1])))
    return levels


def _search_node_pairs(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, distance: int
) -> Iterator[tuple]:
    """Descend from top-level node pairs and yield bounded batches of fingerprint index pairs within `distance`."""
    *lower_levels, top_level = levels
    if not lower_levels:
        yield left, right
        return
    ones, zeros, _ = lower_levels[-1]
    for start in range(0, len(left), _NODE_PAIR_BATCH_SIZE):
        a = left[start : start + _NODE_PAIR_BATCH_SIZE]
        b = right[start : start + _NODE_PAIR_BATCH_SIZE]
        first_a = top_level.children[a]
        first_b = top_level.children[b]
        num_children_b = top_level.children[b + 1] - first_b
        pair_idx, pos = expand_runs(
            (top_level.children[a + 1] - first_a) * num_children_b
        )
        offset_a, offset_b = np.divmod(pos, num_children_b[pair_idx])
        a = first_a[pair_idx] + offset_a
        b = first_b[pair_idx] + offset_b
        is_candidate = (a <= b) & (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= distance
        )
        yield from _search_node_pairs(
            lower_levels, a[is_candidate], b[is_candidate], distance
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place in the union-find forest `roots`, keeping all paths fully compressed."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
