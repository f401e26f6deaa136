"""Benchmark decontamination: detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed (Ma et al., "PatternHunter", 2002) hashes the words at the 1 positions of a mask and ignores those
at the 0 positions. Benchmark and document seeds are joined, and the context of each hit is verified word by word.

The number of corpus scans is independent of the benchmark size, and the corpus is never copied. A bounded-size
prefilter (`Sieve`) drops most corpus seeds before the join, and only texts with a hit are shuffled. When many items
share a seed, e.g. a common prefix, a hit is joined only to the items with which it also shares a rare word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import expand_runs, mix64
from appgauge.llm.corpus import document_key, text_bytes
from appgauge.llm.prefilter import Sieve, split_candidates
from appgauge.llm.tasks import map_batches, rebatch_by_size
from appgauge.llm.words import Words, normalise_text, pattern_hashes
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize, materialize_with_metrics, release

ROWS_PER_SALT = 1000
# Above this many benchmark occurrences of a seed, one row per context word is cheaper than one row per item.
COMMON_SEED_ITEMS = 64
_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"
# Identifies an alignment: a document, an item and the document word offset (`shift`) of the item's first word.
_ALIGNMENT_KEY = ["key", "item", "shift"]
_HIT_BATCH_SIZE = 1 << 11
# The padding values differ so that out-of-bounds positions never match.
_DOCUMENT_PADDING, _ITEM_PADDING = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a span of `window` words that matches an item with at most `substitutions` mismatches.

    Matching ignores case and punctuation. Items shorter than the window are compared in full, with proportionally
    fewer substitutions, and items shorter than every mask must match exactly. Single-word items are included.
    The `masks` are validated to guarantee at least one seed hit for every overlap.
    """

    window: int = 16
    substitutions: int = 3
    masks: tuple[str, ...] = ("1110111", "111000001011")

    def __post_init__(self):
        if not self._always_hits(self.window, self.substitutions):
            raise ValueError("These masks would miss some overlaps.")

    @property
    def seeds(self) -> list[list[int]]:
        """The word positions selected by each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def patterns(self) -> list[Sequence[int]]:
        """The `seeds`, followed by a contiguous pattern for each item length too short for any mask."""
        return [
            *self.seeds,
            *(range(last + 1) for last in range(min(seed[-1] for seed in self.seeds))),
        ]

    @property
    def context(self) -> np.ndarray:
        """The offsets, relative to a seed's first word, that cover every window containing the seed."""
        return np.arange(
            min(seed[-1] for seed in self.seeds) + 1 - self.window, self.window
        )

    def matches_needed(self, item_length: int) -> int:
        """Return the minimum number of matching words per window for an item of `item_length` words."""
        length = min(item_length, self.window)
        max_substitutions = length * self.substitutions // self.window
        return length - next(
            (
                n
                for n in range(max_substitutions, 0, -1)
                if self._always_hits(length, n)
            ),
            0,
        )

    def _always_hits(self, length: int, substitutions: int) -> bool:
        placements = [
            {shift + pos for pos in seed}
            for seed in self.seeds
            for shift in range(length - seed[-1])
        ]
        mismatch_sets = combinations(range(length), substitutions)
        return all(
            any(seed.isdisjoint(mismatches) for seed in placements)
            for mismatches in mismatch_sets
        )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    lane_size: int = ROWS_PER_SALT,
) -> DataFrame:
    """Match documents against `benchmark` (`item_id`, `text`) and add `overlaps` and `contaminated` columns.

    Each overlap holds the item id, the document word range [`start`, `end`) of the longest alignment, and the
    number of words `matched` in its overlapping windows. `lane_size` is the number of seeds per salt bucket and
    only affects how work is distributed.

    Null and empty texts never match, on either side. Duplicate rows get identical results. Duplicate items count
    once, and items without an id are reported with a null id. Existing columns with the output names are replaced.
    Task memory scales with the longest text in the task.
    """
    doc_overlaps = _overlaps_by_document(docs, benchmark, rule, lane_size)
    keyed = docs.drop("overlaps", "contaminated").select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    candidates, clean = split_candidates(keyed, "key", doc_overlaps)
    annotated = candidates.join(doc_overlaps, "key", "left").unionByName(
        clean, allowMissingColumns=True
    )
    overlaps = F.coalesce("overlaps", F.array())
    return annotated.select(
        "row.*",
        overlaps.alias("overlaps"),
        F.isnotnull("overlaps").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving the remaining rows unchanged."""
    doc_overlaps = _overlaps_by_document(docs, benchmark, rule, ROWS_PER_SALT)
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    candidates, clean = split_candidates(keyed, "key", doc_overlaps)
    return (
        candidates.join(doc_overlaps, "key", "left_anti")
        .unionByName(clean)
        .select("row.*")
    )


def _overlaps_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, lane_size: int
) -> DataFrame:
    """Return a materialized DataFrame with the `key` and `overlaps` of each contaminated document."""
    items = _JoinSide(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"),
        rule,
        range(len(rule.patterns)),
    )
    corpus = _JoinSide(
        docs,
        rule,
        items.patterns,
        docs.sparkSession.sparkContext.broadcast(Sieve.of(items.seeds, "seed")),
    )
    seed_stats = (
        corpus.lanes(lane_size, "doc_lanes")
        .drop("count")
        .join(items.lanes(lane_size, "item_lanes"), "seed")
    )
    seed_stats = seed_stats.withColumn("is_common", F.col("count") > COMMON_SEED_ITEMS)
    shared_seeds, metrics = materialize_with_metrics(
        seed_stats, any_common=F.bool_or("is_common")
    )

    doc_hits = corpus.hits(
        shared_seeds.select("seed", "doc_lanes", "item_lanes", "is_common"),
        _DOCUMENT_PADDING,
    )
    item_hits = items.hits(
        shared_seeds.select("seed", "item_lanes", "doc_lanes", "is_common"),
        _ITEM_PADDING,
    )
    if metrics["any_common"]:
        items.stored.append(item_hits := materialize(item_hits))
        doc_hits = _explode_anchors(doc_hits)
        item_hits = _with_rarest_anchors(item_hits, rule)
    other_salt = F.explode(F.sequence(F.lit(0), F.col("other_lanes") - 1)).alias(
        "other_lane"
    )
    doc_hits = doc_hits.select("key", "context", "word", "seed", "lane", other_salt)
    item_hits = item_hits.select(
        "key", "n_words", "context", "word", "seed", "lane", other_salt
    )
    item_hits = item_hits.toDF(
        "item", "item_words", "item_context", "item_word", "seed", "other_lane", "lane"
    )
    hits = doc_hits.join(item_hits, ["seed", "lane", "other_lane"]).withColumn(
        "shift", F.col("word") - F.col("item_word")
    )
    matches = map_batches(
        hits.select(*_ALIGNMENT_KEY, "word", "context", "item_context", "item_words"),
        f"key {_KEY_SCHEMA}, item {_KEY_SCHEMA}, shift int, word int",
        partial(_verify_hits, rule=rule),
    )
    doc_overlaps = materialize(_longest_alignments(matches))
    release(*items.stored, *corpus.stored, shared_seeds)
    return doc_overlaps


class _JoinSide:
    """One side of the seed join: its `texts` and their materialized `seeds`, each with its start offset (`word`).

    `patterns` holds the indices of the rule's patterns that produced at least one seed.
    """

    def __init__(
        self,
        rows: DataFrame,
        rule: OverlapRule,
        patterns: Sequence[int],
        sieve: Broadcast | None = None,
    ):
        self.rule = rule
        self.texts = rows.select(
            document_key().alias("key"), text_bytes().alias("text")
        )
        extract_seeds = partial(
            _extract_seeds, rule=rule, patterns=patterns, sieve=sieve
        )
        seeds = map_batches(
            self.texts,
            f"key {_KEY_SCHEMA}, word int, seed long, pattern int",
            extract_seeds,
        )
        materialized, metrics = materialize_with_metrics(
            seeds, seeds=F.count("*"), patterns=F.collect_set("pattern")
        )
        self.seeds = materialized.drop("pattern")
        self.seed_count = metrics["seeds"]
        self.patterns = list(metrics["patterns"])
        self.stored = [materialized]

    def lanes(self, lane_size: int, name: str) -> DataFrame:
        """Return each `seed` with its occurrence `count` and, in column `name`, its number of salt buckets."""
        return (
            self.seeds.groupBy("seed")
            .count()
            .withColumn(name, F.ceil(F.col("count") / lane_size).cast("int"))
        )

    def hits(self, shared_seeds: DataFrame, padding: int) -> DataFrame:
        """Return the occurrences of `shared_seeds`, with the surrounding word hashes as `context`.

        `shared_seeds` holds each seed's salt bucket count on this side and the other, plus `is_common`. Each occurrence
        gets one salt (`lane`) and must be replicated across all `other_lanes`, which spreads hot seeds across tasks.
        """
        hot_keys = HotKeys.find(self.seeds, "seed", self.seed_count)
        matched_seeds = hot_keys.join(
            self.seeds,
            shared_seeds.toDF("seed", "own_lanes", "other_lanes", "is_common"),
        )
        salt = F.pmod(F.hash("key", "word"), F.col("own_lanes")).alias("lane")
        hit = F.struct("word", "seed", salt, "other_lanes", "is_common")
        hits_by_key = materialize(
            matched_seeds.groupBy("key").agg(F.collect_set(hit).alias("hits"))
        )
        self.stored.append(hits_by_key)
        candidates, _ = split_candidates(self.texts, "key", hits_by_key)
        hit_schema = "word int, seed long, lane int, other_lanes int, is_common boolean"
        return map_batches(
            first_per_group(candidates, ["key"], ["text"]).join(hits_by_key, "key"),
            f"key {_KEY_SCHEMA}, n_words int, context array<long>, {hit_schema}",
            partial(_extract_contexts, offsets=self.rule.context, padding=padding),
        )


def _anchor_hashes() -> Column:
    """Return one anchor per context position: a hash of the seed, the position and the word at that position."""
    return F.transform("context", lambda word, pos: F.xxhash64("seed", pos, word))


def _explode_anchors(hits: DataFrame) -> DataFrame:
    return hits.withColumn(
        "seed",
        F.explode(
            F.when(F.col("is_common"), _anchor_hashes()).otherwise(F.array("seed"))
        ),
    )


def _with_rarest_anchors(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Replace each common item seed with the anchors that are least frequent across items.

    If a window allows n mismatches, any n + 1 of its words must include a match. Selecting that many anchors
    from every window around the seed therefore guarantees that no overlap is missed.
    """
    hit_key = ["key", "word", "seed"]
    common_hits = hits.filter("is_common")
    anchors = common_hits.select(
        *hit_key, "context", F.posexplode(_anchor_hashes()).alias("place", "anchor")
    )
    anchors = anchors.filter(F.col("context")[F.col("place")] != _ITEM_PADDING).drop(
        "context"
    )
    ranked = anchors.join(anchors.groupBy("anchor").count(), "anchor").groupBy(*hit_key)
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("count", "anchor", "place"))).alias(
            "rarest_first"
        )
    )
    min_matches = F.lit([rule.matches_needed(n) for n in range(rule.window + 1)])[
        F.least("n_words", F.lit(rule.window))
    ]

    def select_anchors(start: Column) -> Column:
        in_window = F.filter(
            "rarest_first",
            lambda entry: entry["place"].between(start, start + rule.window - 1),
        )
        return F.slice(
            in_window["anchor"],
            1,
            F.greatest(F.size(in_window) - min_matches + 1, F.lit(0)),
        )

    selected = F.flatten(
        F.transform(
            F.lit(list(range(len(rule.context) - rule.window + 1))), select_anchors
        )
    )
    anchored = (
        common_hits.join(ranked, hit_key)
        .withColumn("seed", F.explode(F.array_distinct(selected)))
        .drop("rarest_first")
    )
    return anchored.unionByName(hits.filter("NOT is_common"))


def _longest_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matches into `overlaps` per document. Bitmaps deduplicate words reported by multiple hits."""
    word = F.col("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("word") % 64)
    alignments = (
        matches.groupBy(*_ALIGNMENT_KEY, F.shiftright(word, 6))
        .agg(
            F.min(word).alias("start"),
            F.max(word + 1).alias("end"),
            F.bit_count(F.bit_or(bit)).alias("matched"),
        )
        .repartition("key")
        .groupBy(*_ALIGNMENT_KEY)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("matched").cast("int").alias("matched"),
        )
    )
    longest_first = [F.col("start") - F.col("end"), "start", F.desc("matched")]
    longest = first_per_group(alignments, ["key", "item"], longest_first)
    overlap = F.struct(F.col("item.doc_id").alias("item_id"), "start", "end", "matched")
    return longest.groupBy("key").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )


def _normalised_words(batch: pa.RecordBatch) -> Words:
    return Words([normalise_text(text) for text in batch["text"].to_pylist()])


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    rule: OverlapRule,
    patterns: Sequence[int],
    sieve: Broadcast | None,
) -> Iterator[tuple]:
    """Yield each seed's key, word offset, hash and pattern index. For documents, pass the benchmark's `sieve`."""
    for batch in rebatch_by_size(batches, "text"):
        words = _normalised_words(batch)
        hashes = words.hashes()
        for pattern_idx in patterns:
            positions = rule.patterns[pattern_idx]
            seeds = mix64(pattern_hashes(hashes, positions) + pattern_idx).view(
                np.int64
            )
            starts = sieve.value.passing(seeds) if sieve else np.arange(len(seeds))
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            word_idx = starts - words.bounds[row_idx]
            length = words.counts[row_idx]
            valid = word_idx + positions[-1] < length
            if not sieve and pattern_idx >= len(rule.masks):
                valid &= length == len(positions)
            yield batch["key"].take(row_idx[valid]), word_idx[valid], seeds[
                starts[valid]
            ], np.full(valid.sum(), pattern_idx)


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], offsets: np.ndarray, padding: int
) -> Iterator[tuple]:
    """Yield one row per hit: the text's key and word count, the word hashes at `offsets`, and the hit's fields."""
    for batch in rebatch_by_size(batches, "text"):
        words = _normalised_words(batch)
        all_hits = batch["hits"].flatten()
        hashes, (hit_rows, _) = words.hashes().view(np.int64), expand_runs(
            batch["hits"].value_lengths().to_numpy()
        )
        for start in range(0, len(all_hits), _HIT_BATCH_SIZE):
            hits = all_hits[start : start + _HIT_BATCH_SIZE]
            row_idx = hit_rows[start : start + _HIT_BATCH_SIZE]
            positions = hits.field("word").to_numpy()[:, None] + offsets
            length = words.counts[row_idx]
            context_hashes = hashes.take(
                words.bounds[row_idx][:, None] + positions, mode="clip"
            )
            context_hashes[(positions < 0) | (positions >= length[:, None])] = padding
            contexts = pa.ListArray.from_arrays(
                np.arange(len(hits) + 1) * len(offsets), context_hashes.ravel()
            )
            yield batch["key"].take(row_idx), length, contexts, *hits.flatten()


def _verify_hits(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[tuple]:
    """For each hit, yield the alignment key and offset of every matching word in windows that meet the threshold."""
    window, offsets = rule.window, rule.context
    min_matches_by_length = np.array(
        [rule.matches_needed(length) for length in range(window + 1)]
    )
    for batch in (
        source.slice(i, _HIT_BATCH_SIZE)
        for source in batches
        for i in range(0, len(source), _HIT_BATCH_SIZE)
    ):
        doc_hashes, item_hashes = (
            batch[column].flatten().to_numpy() for column in ("context", "item_context")
        )
        is_match = (doc_hashes == item_hashes).reshape(-1, len(offsets))
        min_matches = min_matches_by_length.take(
            batch["item_words"].to_numpy(), mode="clip"
        )
        is_overlap = (
            sliding_window_view(is_match, window, axis=1).sum(axis=2)
            >= min_matches[:, None]
        )
        covered = sliding_window_view(
            np.pad(is_overlap, [(0, 0), (window - 1, window - 1)]), window, axis=1
        ).any(axis=2)
        hit_idx, pos = np.nonzero(is_match & covered)
        yield *batch.select(_ALIGNMENT_KEY).take(hit_idx).columns, batch[
            "word"
        ].to_numpy()[hit_idx] + offsets[pos]
