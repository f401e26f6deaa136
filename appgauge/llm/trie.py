"""Prefix trie over conversations, used to find shared prefixes and measure how much text a prefix cache would save.

Each conversation is encoded as a path of turn digests, so no text is shuffled. Paths are range-partitioned into
shards with the id as a tiebreaker, which spreads common prefixes and heavily duplicated conversations across shards.
Each task converts its shard to padded matrices of turn ids and sorts the rows. A node starts wherever a row differs
from the previous row in that column or an earlier one, and one `reduceat` per metric aggregates nodes at all depths.

Only boundary nodes, those on a shard's first or last path, can span shards. Spark merges their partial results.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.functions.counts import indicator, sums
from appgauge.llm.arrays import counts_to_offsets
from appgauge.llm.corpus import text_or_empty
from appgauge.llm.tasks import map_batches, short_lived_shuffles
from appgauge.workspace import materialize, materialize_with_metrics, release

# A task needs about 300 bytes of memory per turn in its shard.
SHARD_TURNS = 1 << 18
NODE_METRICS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DIGEST_BYTES = 16
_FIRST_BAND_WIDTH = 8
_MAX_SHARD_FACTOR = 32
# Boundary nodes have a `key` (the hash of their path), and their children have a `parent_key`.
_PARTIAL_NODE_SCHEMA = (
    f"shard int, conv_id long, depth long, parent_conv_id long, {', '.join(f'{name} long' for name in NODE_METRICS)}, "
    "tokens long, members array<long>, key binary, parent_key binary"
)


class Trie(NamedTuple):
    """Prefix trie whose nodes are keyed by `depth` and `conv_id`, the smallest conversation id with that prefix.

    `nodes` also holds `parent_conv_id`, the conversation count `n_convs` and `n_children`. Over a node's subtree,
    `n_leaves` counts the leaves, and `saved_tokens` sums each node's last-turn length in code points times
    `n_convs - 1`. `endings` lists the conversations (`members`) that end at a node, in sorted chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> Trie:
    """Build the trie of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`), rooted at depth 0.

    Turns are compared by a 128-bit digest of role and text, treating nulls as empty. They are ordered by `turn`,
    nulls first, with ties broken by digest. Duplicate rows count as separate turns. Rows with a null `conv_id` and
    extra columns are ignored. `conversations` may supply additional ids, which have no turns and end at the root.
    If there are no conversations, the trie is empty and has no root.

    Task memory grows with the turn count of the task's longest conversation. `shard_turns` does not affect results.
    """
    length = F.size("tokens").cast("double") + 1
    with short_lived_shuffles(turns.sparkSession):
        paths, path_stats = materialize_with_metrics(
            _build_paths(turns, conversations),
            paths=F.count("*"),
            turns=F.sum(length),
            squares=F.sum(length * length),
        )
        shards = paths.repartitionByRange(
            _shard_count(shard_turns, **path_stats), "path", "conv_id"
        )
        partial_nodes = materialize(
            map_batches(shards, _PARTIAL_NODE_SCHEMA, _build_partial_nodes)
        )
    release(paths)
    endings = partial_nodes.filter(F.size("members") > 0).select(
        "shard", "key", "conv_id", "depth", "members"
    )

    boundary = _merge_boundary_nodes(partial_nodes.dropna(subset="key").drop("members"))
    merged = boundary.groupBy("key", "conv_id", "depth", "parent_key").agg(
        F.min("shard").alias("shard"), *sums(*NODE_METRICS)
    )
    nodes = (
        partial_nodes.filter(F.isnull("key"))
        .drop("members")
        .unionByName(merged, allowMissingColumns=True)
    )
    return Trie(
        _remap_boundary_ids(nodes, boundary, "parent_key", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", *NODE_METRICS
        ),
        _remap_boundary_ids(endings, boundary, "key", "conv_id").select(
            "conv_id", "depth", "members"
        ),
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the sorted, comma-separated ids that end at each node.

    Hashing is sequential, so all chunks of a node stream through a single task, one batch at a time.
    """
    node_key = ["conv_id", "depth"]
    chunks = trie.endings.repartition(*node_key).sortWithinPartitions(
        *node_key, F.col("members")[0]
    )
    serialised = chunks.select(
        *node_key,
        F.array_join(F.col("members").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids"),
    )
    digests = map_batches(
        serialised, "conv_id long, depth long, ends_sha256 string", _hash_runs
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's `path` of turn digests and its per-turn text lengths in `tokens`."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = text_or_empty()
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    ).substr(1, _DIGEST_BYTES)
    step = F.struct("turn", digest.alias("digest"), F.length(text).alias("tokens"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return (
        steps.dropna(subset="conv_id")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.col("steps.digest").alias("path"), "steps.tokens")
    )


def _shard_count(
    shard_turns: int, paths: int = 0, turns: float = 0, squares: float = 0
) -> int:
    """Estimate the shard count from the turn-weighted mean path length.

    Range partitioning balances path counts only, so long paths may cluster in one shard.
    """
    if not paths:
        return 1
    return math.ceil(
        min(paths * squares / turns, _MAX_SHARD_FACTOR * turns) / shard_turns
    )


class _Shard:
    """One partition's conversations, stored as flat arrays.

    Conversation `i` has id `ids[i]` and `lengths[i]` turns, starting at offset `bounds[i]` in `turn_ids` and `tokens`.
    Turn ids are 1-based dense ranks of the digests, so the row order matches Spark's range partitioning.
    """

    def __init__(self, paths: pa.Table):
        paths = paths.sort_by("conv_id")
        self.paths = paths["path"].combine_chunks()
        tokens = paths["tokens"].combine_chunks()
        self.ids = paths["conv_id"].to_numpy()
        self.lengths = tokens.value_lengths().to_numpy()
        self.bounds = counts_to_offsets(self.lengths)
        # The trailing zero is the padding value.
        self.turn_ids = np.append(
            pc.rank(self.paths.flatten(), tiebreaker="dense")
            .to_numpy()
            .astype(np.int32),
            0,
        )
        self.tokens = np.append(tokens.flatten().to_numpy(), 0)

    def prefix_keys(self, row: int) -> list[bytes]:
        """Return a hash key for each prefix of a path, starting with the empty prefix."""
        keys = [b""]
        for digest in self.paths[row].as_py():
            keys.append(hashlib.sha256(keys[-1] + digest).digest()[:_DIGEST_BYTES])
        return keys


class _Band:
    """Sorted, padded matrix covering a range of `depths` for the shard `rows` that reach them.

    Each band is as wide as all previous bands combined, so one long conversation does not add padding to every row.
    `parents` maps each row to its node in the previous band. Nodes are numbered in level order.
    """

    def __init__(
        self, shard: _Shard, rows: np.ndarray, parents: np.ndarray, first_depth: int
    ):
        self.depths = np.arange(first_depth, max(2 * first_depth, _FIRST_BAND_WIDTH))
        self.depths = self.depths[self.depths <= shard.lengths[rows].max()]
        valid_mask = self.depths <= shard.lengths[rows, None]
        turn_indices = np.where(
            valid_mask & (self.depths > 0),
            shard.bounds[rows, None] + self.depths - 1,
            -1,
        )
        matrix = np.column_stack([parents, shard.turn_ids[turn_indices]])
        order = np.lexsort(matrix.T[::-1])
        matrix = matrix[order]
        self.rows = rows[order]
        self.parents = parents[order]
        self.reached = valid_mask[order]
        self.tokens = shard.tokens[turn_indices[order]]

        changed = np.ones(matrix.shape, bool)
        changed[1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        self.is_start = changed[:, 1:] & self.reached
        self.node = np.cumsum(self.is_start.T).reshape(self.is_start.T.shape).T - 1
        self.goes_on = shard.lengths[self.rows] > self.depths[-1]
        self._starts = np.flatnonzero(self.cells(self.is_start))

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Broadcast `values` to the band's shape and return the non-padding cells, contiguous per node."""
        return np.broadcast_to(values, self.reached.shape).T[self.reached.T]

    def first(self, values: np.ndarray) -> np.ndarray:
        """Return the value at each node's first cell."""
        return self.cells(values)[self._starts]

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values` over each node's cells."""
        return ufunc.reduceat(self.cells(values), self._starts, dtype=np.int64)


def _build_bands(shard: _Shard) -> list[_Band]:
    bands = [
        _Band(shard, np.arange(len(shard.ids)), np.zeros(len(shard.ids), np.int64), 0)
    ]
    while (last := bands[-1]).goes_on.any():
        bands.append(
            _Band(
                shard,
                last.rows[last.goes_on],
                last.node[last.goes_on, -1],
                last.depths[-1] + 1,
            )
        )
    return bands


def _compute_node_metrics(shard: _Shard, bands: list[_Band]) -> list[list[np.ndarray]]:
    """Compute shard-local `NODE_METRICS` for each band's nodes, accumulating per-row sums bottom-up."""

    def reverse_cumsum(values: np.ndarray, carry: np.ndarray) -> np.ndarray:
        return np.cumsum(values[:, ::-1], axis=1)[:, ::-1] + carry[:, None]

    metrics, (starts_carry, leaves_carry, saved_carry) = [], np.zeros(
        (3, len(shard.ids)), np.int64
    )
    for band in reversed(bands):
        children = band.reduce(
            np.column_stack([band.is_start[:, 1:], starts_carry[band.rows]])
        )
        leaves = reverse_cumsum(
            band.is_start & (children == 0)[band.node], leaves_carry[band.rows]
        )
        saved = reverse_cumsum(band.tokens * ~band.is_start, saved_carry[band.rows])
        metrics.insert(
            0,
            [
                band.reduce(band.reached),
                children,
                band.reduce(leaves),
                band.reduce(saved),
            ],
        )
        for carry, values in (
            (starts_carry, band.is_start),
            (leaves_carry, leaves),
            (saved_carry, saved),
        ):
            carry[band.rows] = values[:, 0]
    return metrics


def _boundary_keys(shard: _Shard, bands: list[_Band]) -> list[np.ndarray]:
    """Return each band's node keys: the prefix hash for nodes on the shard's first or last path, otherwise None."""
    keys = [np.full(band.node[-1, -1] + 1, None) for band in bands]
    for end in (0, -1):
        nodes = []
        for band in bands:
            row = band.rows[end]
            last_nodes = np.where(band.reached[:, -1], band.node[:, -1], -1)
            nodes.append(band.node[end, band.reached[end]])
            # Among rows with the same prefix, those that end in this band sort first and longer ones sort last.
            ties_continue = band.goes_on[last_nodes == last_nodes[end]]
            if not (ties_continue.all() if end == 0 else ties_continue.any()):
                break
        path_keys = iter(shard.prefix_keys(row))
        for band_keys, path_nodes in zip(keys, nodes):
            band_keys[path_nodes] = np.array(
                list(islice(path_keys, len(path_nodes))), object
            )
    return keys


def _build_partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    shard = _Shard(pa.Table.from_batches(batches))
    bands = _build_bands(shard)
    prev_min_ids = np.zeros(1, np.int64)
    prev_keys = np.array([None])
    for band, metrics, keys in zip(
        bands, _compute_node_metrics(shard, bands), _boundary_keys(shard, bands)
    ):
        ids = shard.ids[band.rows, None]
        is_end = band.depths == shard.lengths[band.rows, None]
        min_ids = band.reduce(ids, np.minimum)
        parents = band.first(
            np.column_stack([band.parents, len(prev_min_ids) + band.node[:, :-1]])
        )
        yield (
            np.full(len(min_ids), TaskContext.get().partitionId()),
            min_ids,
            band.first(band.depths),
            np.append(prev_min_ids, min_ids)[parents],
            *metrics,
            band.first(band.tokens),
            pa.ListArray.from_arrays(
                counts_to_offsets(band.reduce(is_end)),
                band.cells(ids)[band.cells(is_end)],
            ),
            keys,
            np.append(prev_keys, keys)[parents],
        )
        prev_min_ids, prev_keys = min_ids, keys


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Materialize the partial boundary nodes with their global `conv_id` and metrics corrected to be additive.

    Partial nodes continued from an earlier shard form a path from the root. On that path, all but the last
    double-count one child, and each omits the saved tokens of its first conversation. If the earlier shard's last
    path ended on that path, its final node was also overcounted as a leaf.
    """
    node_window = Window.partitionBy("key")
    bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("depth"))
    with_global_ids = boundary_nodes.withColumn(
        "conv_id", F.min("conv_id").over(node_window)
    )
    lagged = with_global_ids.withColumn(
        "children_before", F.lag("n_children").over(node_window.orderBy("shard"))
    )
    is_continuation = indicator(F.isnotnull("children_before"))
    corrections = {
        "n_children": -indicator(F.sum(is_continuation).over(bottom_up_window) > 1),
        "n_leaves": -F.max(indicator(F.col("children_before") == 0)).over(
            bottom_up_window
        ),
        "saved_tokens": F.sum(is_continuation * F.col("tokens")).over(bottom_up_window),
    }
    return materialize(
        lagged.withColumns(
            {
                name: F.col(name) + is_continuation * delta
                for name, delta in corrections.items()
            }
        )
    )


def _remap_boundary_ids(
    rows: DataFrame, boundary_nodes: DataFrame, key_col: str, id_col: str
) -> DataFrame:
    """Set `id_col` to the `conv_id` of the boundary node that `key_col` references, if any.

    The join key includes the shard to avoid skew on hot nodes.
    """
    id_mapping = boundary_nodes.select(
        "shard", F.col("key").alias(key_col), F.col("conv_id").alias(id_col)
    )
    return rows.filter(F.isnull(key_col)).unionByName(
        rows.drop(id_col).join(id_mapping, ["shard", key_col])
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def iter_digests() -> Iterator[tuple]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            digest = hashlib.sha256(next(node_chunks)[2])
            for *_, ids in node_chunks:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    rows = iter_digests()
    while output_rows := list(islice(rows, 10_000)):
        yield zip(*output_rows)
