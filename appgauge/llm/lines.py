"""Deduplicate boilerplate lines, such as menus and license notices, across documents using two Bloom filters.

Each line sets its bits in the seen-once filter, and bits that are set again go into the seen-twice filter. Each task
builds partial filter pairs, which merge losslessly. The merged filters are sharded, and the shard count scales with
the corpus. Only the seen-twice filter is needed afterwards. Lines that match it are duplicate candidates, and only
those are shuffled, compared byte for byte and assigned to the document that retains them.

Tasks probe a copy of the seen-twice filter that is folded to a bounded size. Beyond tens of millions of distinct
repeated lines its false positive rate rises, which increases shuffle volume but does not affect the results.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import run_starts
from appgauge.llm.corpus import document_key, let, text_bytes, text_or_empty
from appgauge.llm.prefilter import MOST_FILTER_WORDS, split_candidates
from appgauge.llm.tasks import map_batches, rebatch_by_size, short_lived_shuffles
from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize, materialize_with_count, release

SHARD_WORDS = 1 << 20
# Each line sets one bit in each 16-bit lane of a single 64-bit word.
_HASH_SHIFTS = np.arange(0, 64, 16, dtype=np.uint64)
# Number of buffered lines at which a task flushes its partial filters or its candidates.
_FILTER_LINES, _SUSPECT_LINES = 1 << 18, 1 << 14
_CANDIDATE_SCHEMA = "line binary, holders array<struct<doc_id: long, text_hash: long, numbers: array<int>>>"


@dataclass(frozen=True)
class LineRule:
    """Configuration for line deduplication.

    A line's key is the line ASCII-lowercased and trimmed of ASCII whitespace. A line counts as repeated if its key
    has at least `least_length` code points and occurs in at least `least_documents` documents. It is retained only
    in the document with the smallest or largest ID, according to `keep`.
    """

    least_length: int = 20
    least_documents: int = 3
    keep: Literal["smallest", "largest"] = "smallest"

    def __post_init__(self):
        if self.least_documents < 2 or self.keep not in ("smallest", "largest"):
            raise ValueError(
                "A repeated line is in two documents or more, and stays in the 'smallest' or 'largest'."
            )

    def keys(self, text: bytes) -> dict[bytes, list[int]]:
        """Map each key in a UTF-8 text to its line numbers, skipping keys below the minimum length."""
        line_numbers = defaultdict(list)
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * self.least_length
                or len(key.decode(errors="replace")) >= self.least_length
            ):
                line_numbers[key].append(line_number)
        return line_numbers


def remove_repeated_lines(
    docs: DataFrame, rule: LineRule = LineRule(), shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Deduplicate lines, adding `n_lines`, `dropped_lines` (zero-based line numbers) and the remaining `kept_text`.

    Texts are split on line feeds, and a null or empty text is one empty line. Every row counts as a document,
    including duplicates. All rows with the selected ID retain the line; a null ID is selected only if every document
    containing the line has one. Existing output columns are overwritten, and empty input gives empty output.
    Task memory scales with the longest text in the task. `shard_words` only affects how the filters are partitioned.
    """
    texts_df = docs.select(
        document_key().alias("key"), text_bytes().alias("text")
    ).select("key.*", "text")
    with short_lived_shuffles(docs.sparkSession):
        seen_twice = docs.sparkSession.sparkContext.broadcast(
            build_repeated_line_filter(docs, rule, shard_words)
        )
        candidates_df = map_batches(
            texts_df,
            _CANDIDATE_SCHEMA,
            partial(_find_candidate_lines, rule=rule, seen_twice=seen_twice),
        )
        candidates_df, candidate_count = materialize_with_count(
            candidates_df.withColumn("listing", F.monotonically_increasing_id())
        )
        seen_twice.unpersist()
        lines_to_drop_df = materialize(
            _find_lines_to_drop(candidates_df, candidate_count, rule)
        )
    release(candidates_df)

    input_df = docs.drop("n_lines", "dropped_lines", "kept_text")
    keyed_df = input_df.select(document_key().alias("key"), F.struct("*").alias("row"))
    candidate_docs_df, unchanged_df = split_candidates(
        keyed_df, "key", lines_to_drop_df
    )
    annotated_df = candidate_docs_df.join(lines_to_drop_df, "key", "left").unionByName(
        unchanged_df, allowMissingColumns=True
    )
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    dropped_indices = F.col("dropped_lines")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return annotated_df.select(
        "row.*",
        _line_count(text).alias("n_lines"),
        F.coalesce(dropped_indices, F.array()).alias("dropped_lines"),
        F.when(dropped_indices.isNull(), text)
        .otherwise(let(F.split(text, "\n"), rebuild_text))
        .alias("kept_text"),
    )


def build_repeated_line_filter(
    docs: DataFrame, rule: LineRule, shard_words: int = SHARD_WORDS
) -> np.ndarray:
    """Build a Bloom filter of all keys that occur in two or more rows, in at most `MOST_FILTER_WORDS` 64-bit words."""
    line_count = docs.agg(F.sum(_line_count(text_or_empty()))).first()[0] or 1
    # One word per line gives a false positive rate of about 1 in 10,000.
    size = 1 << (line_count - 1).bit_length()
    build_fn = partial(
        _build_partial_filters, rule=rule, size=size, shard_words=shard_words
    )
    partial_filters_df = map_batches(
        docs.select(text_bytes().alias("text")), "shard long, words binary", build_fn
    )
    partitioned_df = partial_filters_df.repartition(
        math.ceil(size / shard_words), "shard"
    ).sortWithinPartitions("shard")
    merged_df = map_batches(
        partitioned_df,
        "place long, bits long",
        partial(_merge_filters, shard_words=shard_words),
    )
    seen_twice_df, word_count = materialize_with_count(merged_df)

    folded_filter = np.zeros(
        min(1 << word_count.bit_length(), size, MOST_FILTER_WORDS), np.int64
    )
    word_indices, bits = (
        seen_twice_df.groupBy(F.col("place") % len(folded_filter))
        .agg(F.bit_or("bits"))
        .toArrow()
        .columns
    )
    folded_filter[word_indices.to_numpy()] = bits.to_numpy()
    release(seen_twice_df)
    return folded_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, keys: Iterable[bytes]) -> np.ndarray:
    """Return a boolean mask of the keys whose bits are all set in the Bloom filter."""
    word_indices, bit_offsets = _bloom_positions(_hash_keys(keys), len(bloom_filter))
    return ((bloom_filter[word_indices][:, None] >> bit_offsets) & 1).all(axis=1)


def _line_count(text: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _bloom_positions(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in the filter and a row of its bit offsets within that word."""
    return (hashes >> 16) % size, (
        (hashes[:, None] >> _HASH_SHIFTS // 4) & 15
    ) + _HASH_SHIFTS


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], rule: LineRule, size: int, shard_words: int
) -> Iterator[tuple]:
    """Yield this task's partial filters by shard, as the index of each nonzero word and its bits in both filters."""

    def encode_filters(hashes: np.ndarray) -> tuple:
        word_indices, bit_offsets = _bloom_positions(hashes, size)
        positions, counts = np.unique(
            word_indices[:, None] << 6 | bit_offsets, return_counts=True
        )
        bit_masks = np.uint64(1) << (positions & 63)
        word_starts = run_starts(positions >> 6)
        filters = np.bitwise_or.reduceat(
            np.column_stack([bit_masks, bit_masks * (counts > 1)]), word_starts
        )
        shards, word_indices = np.divmod(positions[word_starts] >> 6, shard_words)
        shard_starts = run_starts(shards)
        return shards[shard_starts], [
            words.tobytes()
            for words in np.split(
                np.column_stack([word_indices, filters]), shard_starts[1:]
            )
        ]

    hash_buffer = []
    for batch in rebatch_by_size(batches, "text"):
        hash_buffer.append(
            _hash_keys(
                key for text in batch["text"].to_pylist() for key in rule.keys(text)
            )
        )
        if sum(map(len, hash_buffer)) >= _FILTER_LINES:
            yield encode_filters(np.concatenate(hash_buffer))
            hash_buffer = []
    if any(map(len, hash_buffer)):
        yield encode_filters(np.concatenate(hash_buffer))


def _merge_filters(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[tuple]:
    """Merge partial filters by shard and yield the seen-twice words that could match a line.

    A bit set in two partial seen-once filters counts as seen twice.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["words"].to_pylist())
    )
    for shard, shard_rows in groupby(rows, lambda row: row[0]):
        seen_once, seen_twice = np.zeros((2, shard_words), np.uint64)
        for _, payload in shard_rows:
            word_indices, partial_once, partial_twice = (
                np.frombuffer(payload, np.uint64).reshape(-1, 3).T
            )
            seen_twice[word_indices] |= (
                partial_twice | seen_once[word_indices] & partial_once
            )
            seen_once[word_indices] |= partial_once
        matchable_indices = np.flatnonzero(
            seen_twice.view(np.uint16).reshape(-1, len(_HASH_SHIFTS)).all(axis=1)
        )
        yield shard * shard_words + matchable_indices, seen_twice[
            matchable_indices
        ].view(np.int64)


def _find_candidate_lines(
    batches: Iterator[pa.RecordBatch], rule: LineRule, seen_twice: Broadcast
) -> Iterator[tuple]:
    """Yield keys that match the Bloom filter with the documents containing them, grouped within a bounded buffer."""
    postings, buffered_lines = defaultdict(list), 0
    for batch in rebatch_by_size(batches, "text"):
        rows = zip(*(column.to_pylist() for column in batch.columns))
        entries = [
            (key, (*doc_key, line_numbers))
            for *doc_key, text in rows
            for key, line_numbers in rule.keys(text).items()
        ]
        for index in np.flatnonzero(
            might_contain(seen_twice.value, (key for key, _ in entries))
        ):
            key, posting = entries[index]
            postings[key].append(posting)
            # Count a long line as several so that the buffered keys are also bounded in bytes.
            buffered_lines += 1 + len(key) // 1024
        if buffered_lines >= _SUSPECT_LINES:
            yield list(postings), list(postings.values())
            postings, buffered_lines = defaultdict(list), 0
    yield list(postings), list(postings.values())


def _find_lines_to_drop(
    candidates_df: DataFrame, count: int, rule: LineRule
) -> DataFrame:
    """Return `dropped_lines` per affected document `key`, without shuffling all of a line's postings to one task."""
    array_reducer, group_reducer = (
        (F.array_min, F.min) if rule.keep == "smallest" else (F.array_max, F.max)
    )
    candidates_df = candidates_df.withColumn("hash", F.xxhash64("line"))
    repeated_df = (
        candidates_df.groupBy("hash", "line")
        .agg(
            F.sum(F.size("holders.doc_id")).alias("documents"),
            group_reducer(array_reducer("holders.doc_id")).alias("keeper"),
        )
        .filter(F.col("documents") >= rule.least_documents)
    )
    hot_keys = HotKeys.find(candidates_df, "hash", count)
    matched_df = hot_keys.split(candidates_df.select("hash", "line", "listing")).join(
        hot_keys.repeat(repeated_df), [*hot_keys.join_key, "line"]
    )
    return (
        candidates_df.select("listing", "holders")
        .join(matched_df.select("listing", "keeper"), "listing")
        .select("keeper", F.inline("holders"))
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            F.explode("numbers").alias("number"),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("dropped_lines"))
    )
