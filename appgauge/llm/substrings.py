"""Cross-document passage deduplication using super-k-mer partitioning.

This adapts the k-mer counting algorithm of Deorowicz et al. ("KMC 2", 2015) to words. A window's minimiser
is the minimum hash of its word n-grams, so identical windows have the same minimiser. Consecutive windows
that share a minimiser form a super-k-mer, which is shuffled to the minimiser's bucket as a single string.
Each bucket's windows are then sorted by their words. Hashes only determine partitioning; comparison is exact.

Minimisers are counted before any text is shuffled. Single-document buckets are skipped, and buckets too large
for one task are salted into sub-buckets (lanes). Super-k-mers that a sub-bucket cannot resolve are reprocessed
with the full window as the minimiser, which spreads out distinct windows and co-locates identical ones.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import counts_to_offsets, expand_runs, mix64, run_starts
from appgauge.llm.corpus import document_key, let, text_bytes
from appgauge.llm.prefilter import split_candidates
from appgauge.llm.tasks import (
    add_text_columns,
    map_batches,
    rebatch_by_size,
    short_lived_shuffles,
    rebatch_by_group,
)
from appgauge.llm.words import WORD_PATTERN, Words, pattern_hashes
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import HotKeys
from appgauge.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# A fragment is a whole document, or a slice of one starting at word index `offset`.
_FRAGMENT_KEY = ["doc_id", "text_hash", "offset"]
_FRAGMENT_SCHEMA = "doc_id long, text_hash long, offset int"
# Cap the windows per super-k-mer so that the bitmask of repeated windows fits in a long.
_MAX_WINDOWS = 62


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser_words: int = 12, lane_size: int = 2000
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `removed_spans` (word index ranges
    [`start`, `end`)) and `kept_text` (the remaining words joined by spaces). Windows are matched against the
    original input, and repeats within the same id are kept. `minimiser_words` and `lane_size` (the target number
    of super-k-mers per sub-bucket) affect only partitioning, not the result.

    Null text is treated as empty. Duplicate rows produce identical results. Rows with a null id are excluded
    from matching, so they neither lose words nor cause removals elsewhere. Other columns are ignored.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    fragments = keyed_docs.select("key.*", F.lit(0).alias("offset"), "text").filter(
        F.isnotnull("doc_id")
    )
    pass_results = []
    with short_lived_shuffles(docs.sparkSession):
        for attempt in count():
            ngram_size = window if attempt else min(minimiser_words, window)
            result, unresolved_count = _find_fragment_repeats(
                fragments, window, ngram_size, lane_size, seed=attempt
            )
            pass_results.append(result)
            if not unresolved_count:
                break
            fragments = result.filter(F.isnotnull("text")).drop("repeats")
        duplicates = reduce(DataFrame.unionByName, pass_results).filter(
            F.col("repeats") != 0
        )
        by_document = duplicates.groupBy(F.struct("doc_id", "text_hash").alias("key"))
        marks = materialize(
            by_document.agg(
                F.collect_list(F.struct("offset", "repeats")).alias("marks")
            )
        )
    release(*pass_results)

    candidates, unmatched = split_candidates(keyed_docs, "key", marks)
    marked = (
        candidates.join(marks, "key", "left")
        .unionByName(unmatched, True)
        .select("key.doc_id", "text", "marks")
    )
    schema = "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string"
    return add_text_columns(
        marked, schema, partial(_remove_windows_batch, window=window), F.col("marks")
    ).drop("text", "marks")


def _find_fragment_repeats(
    fragments: DataFrame, window: int, minimiser_words: int, lane_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the super-k-mers' `repeats` bitmasks and the unresolved count. Only unresolved rows keep `text`."""
    kmer_metadata, kmer_count = materialize_with_count(
        map_batches(
            fragments.withColumn("text", text_bytes()),
            f"{_FRAGMENT_SCHEMA}, start int, windows int, minimiser long",
            partial(
                _extract_super_kmers,
                window=window,
                minimiser_words=minimiser_words,
                seed=seed,
            ),
        )
    )
    buckets = kmer_metadata.groupBy("minimiser").agg(
        F.ceil(F.count("*") / lane_size).alias("ways"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared_buckets = materialize(buckets.filter("is_shared").drop("is_shared"))
    salted_key = F.xxhash64(
        "minimiser",
        F.pmod(F.xxhash64("minimiser", *_FRAGMENT_KEY, "start"), F.col("ways")),
    )
    assignment = F.struct(
        "start",
        "windows",
        salted_key.alias("bucket"),
        (F.col("ways") > 1).alias("is_split"),
    )
    shared_kmers = HotKeys.find(kmer_metadata, "minimiser", kmer_count).join(
        kmer_metadata, shared_buckets
    )
    assignments = materialize(
        shared_kmers.groupBy(*_FRAGMENT_KEY).agg(
            F.collect_set(assignment).alias("orders")
        )
    )
    release(kmer_metadata, shared_buckets)

    def build_super_kmers(words):
        def with_text(assignment):
            kmer_words = F.slice(
                words, assignment.start + 1, assignment.windows + window - 1
            )
            return assignment.withField("text", F.array_join(kmer_words, " "))

        return F.transform("orders", with_text)

    candidate_fragments, _ = split_candidates(fragments, "text_hash", assignments)
    super_kmers = (
        first_per_group(candidate_fragments, _FRAGMENT_KEY, ["offset"])
        .join(assignments, _FRAGMENT_KEY)
        .select(
            *_FRAGMENT_KEY,
            F.inline(
                let(
                    F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
                    build_super_kmers,
                )
            ),
        )
        .withColumns({"offset": F.col("offset") + F.col("start"), "text": text_bytes()})
        .drop("start")
    )
    result = map_batches(
        super_kmers.repartition("bucket").sortWithinPartitions("bucket"),
        f"{_FRAGMENT_SCHEMA}, repeats long, text string",
        partial(_mark_repeated_windows, window=window, rows=lane_size),
    )
    result, metrics = materialize_with_metrics(result, open_count=F.count("text"))
    release(assignments)
    return result, metrics["open_count"]


def _extract_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, minimiser_words: int, seed: int
) -> Iterator[tuple]:
    """Yield the fragment key, start word index, window count and minimiser of each super-k-mer."""
    for batch in rebatch_by_size(batches, "text"):
        words = Words(batch["text"].to_pylist())
        min_hashes = _sliding_minimum(
            mix64(pattern_hashes(words.hashes(seed), range(minimiser_words))),
            window - minimiser_words + 1,
        )
        row_idx, start = expand_runs(np.maximum(words.counts - window + 1, 0))
        minimiser = min_hashes[words.bounds[row_idx] + start]
        _, run_position = expand_runs(
            np.diff(run_starts(row_idx, minimiser), append=len(row_idx))
        )
        first_idx = np.flatnonzero(run_position % _MAX_WINDOWS == 0)
        key_cols = batch.select(_FRAGMENT_KEY).take(row_idx[first_idx]).columns
        yield *key_cols, start[first_idx], np.diff(
            first_idx, append=len(row_idx)
        ), minimiser[first_idx].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mark_repeated_windows(
    batches: Iterator[pa.RecordBatch], window: int, rows: int
) -> Iterator[tuple]:
    """Group identical windows by dense rank and flag those whose `doc_id` exceeds the group's minimum."""
    for batch in rebatch_by_group(batches, "bucket", rows):
        words = Words(batch["text"].to_pylist())
        counts = batch["windows"].to_numpy()
        row_idx, position = expand_runs(counts)
        word_ids = sliding_window_view(words.numbered().indices.to_numpy(), window)[
            words.bounds[row_idx] + position
        ]
        windows = pa.Array.from_buffers(
            pa.binary(word_ids[0].nbytes), len(row_idx), [None, pa.py_buffer(word_ids)]
        )
        rank = pc.rank(windows, tiebreaker="dense").to_numpy()
        doc_id = batch["doc_id"].to_numpy()[row_idx]
        min_id = np.full(len(rank) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_id, rank, doc_id)
        repeats = np.add.reduceat(
            (doc_id > min_id[rank]).astype(np.int64) << position,
            counts_to_offsets(counts)[:-1],
        )

        is_unresolved = batch["is_split"].to_numpy(zero_copy_only=False) & (
            np.bitwise_count(repeats) < counts
        )
        should_emit = is_unresolved | (repeats != 0)
        unresolved_text = pc.if_else(is_unresolved, batch["text"], None).filter(
            should_emit
        )
        yield *batch.select(_FRAGMENT_KEY).filter(should_emit).columns, repeats[
            should_emit
        ], unresolved_text


def _remove_windows_batch(
    texts: list[bytes], marks: pa.Array, window: int
) -> list[tuple]:
    return list(
        zip(
            *(
                _remove_windows(text, doc_marks.values, window)
                for text, doc_marks in zip(texts, marks)
            )
        )
    )


def _remove_windows(text: bytes, marks: pa.StructArray | None, window: int) -> tuple:
    words = text.split()
    if marks is None:
        return len(words), 0, [], b" ".join(words)
    offset, repeats = (field.to_numpy() for field in marks.flatten())
    mark_idx, bit_idx = np.nonzero(repeats[:, None] >> np.arange(_MAX_WINDOWS) & 1)
    window_ends = np.zeros(len(words), np.int64)
    window_ends[offset[mark_idx] + bit_idx] = offset[mark_idx] + bit_idx + window
    is_removed = np.maximum.accumulate(window_ends) > np.arange(len(words))
    span_bounds = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    kept_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(span_bounds[::2], span_bounds[1::2])),
        kept_text,
    )
