"""Bloom filters that avoid shuffling texts and hashes that cannot match in a join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.workspace import materialize

# The filter is broadcast as a table of two longs per word, so this caps it at 128 MB of values.
MOST_FILTER_WORDS = 1 << 23
_KEYS_PER_WORD = 4
_BLOOM_HASH_COUNT = 6


def split_candidates(
    rows: DataFrame, column: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on `column` against the materialized `keys`.

    Neither result shuffles `rows`. Uses a blocked Bloom filter in which each key sets three bits of one 64-bit
    word. The false positive rate is below 1% until the filter reaches its maximum size, and rises after that.
    """
    key_hash = F.xxhash64(column)
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MOST_FILTER_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    mask = _bloom_mask(key_hash, 3)

    bloom = materialize(
        keys.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
    )
    probed = rows.join(F.broadcast(bloom), word_index == F.col("filter_word"), "left")
    is_candidate = F.zeroifnull("filter_bits").bitwiseAND(mask) == mask
    return probed.filter(is_candidate).drop(*bloom.columns), probed.filter(
        ~is_candidate
    ).drop(*bloom.columns)


@dataclass(frozen=True)
class Sieve:
    """An in-memory Bloom filter for tasks that generate too many 64-bit hashes to emit as Spark rows.

    Allocates one word per hash, up to `MOST_FILTER_WORDS`. Below that cap, the false positive rate is under 0.01%.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, column: str) -> "Sieve":
        """Build a Bloom filter from a hash column of a materialized table, aggregating the filter words in Spark."""
        words = np.zeros(
            min(1 << hashes.count().bit_length(), MOST_FILTER_WORDS), np.int64
        )
        index = F.shiftright(column, 6 * _BLOOM_HASH_COUNT).bitwiseAND(len(words) - 1)
        indices, masks = (
            hashes.groupBy(index)
            .agg(F.bit_or(_bloom_mask(F.col(column), _BLOOM_HASH_COUNT)))
            .toArrow()
            .columns
        )
        words[indices.to_numpy()] = masks.to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        words = self.words[(hashes >> 6 * _BLOOM_HASH_COUNT) & (len(self.words) - 1)]
        for _ in range(_BLOOM_HASH_COUNT):
            hits = np.flatnonzero((words >> (hashes & 63)) & 1)
            indices = indices[hits]
            words = words[hits]
            hashes = hashes[hits] >> 6
        return indices


def _bloom_mask(key_hash: Column, count: int) -> Column:
    """Build a 64-bit mask, using each of the hash's lowest `count` six-bit groups as a bit position."""
    positions = (
        F.shiftright(key_hash, 6 * group).bitwiseAND(63).cast("int")
        for group in range(count)
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
