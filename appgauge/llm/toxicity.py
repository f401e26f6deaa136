"""Toxicity classification using compression distance.

Text is split into non-overlapping two-word windows. One Zstandard dictionary is trained on windows from toxic
documents and another on windows from non-toxic documents. A window's gain is its compressed size with the non-toxic
dictionary minus its compressed size with the toxic one.

Most words in a toxic document are non-toxic, so the initial dictionaries differ mostly by noise. The pair is
therefore retrained for several rounds on each class's windows with the highest cumulative gain, using a different
subsample of toxic documents each round. Noise cancels out while signal accumulates, and each stage of the resulting
cascade compresses fewer windows. A document is scored by how many windows in its most toxic passage exceed each of
several calibrated gain thresholds.

A Zstandard match costs three bytes, which cancels out the saving on a short word. Before compression, each input byte
is therefore encoded as a four-byte hash of the word prefix ending at that byte. A match then corresponds to a shared
word prefix or phrase and covers four times as many bytes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    mix64,
    split_by_size,
    sigmoid,
)
from appgauge.llm.corpus import balanced_sample, text_bytes
from appgauge.llm.tasks import CHUNK_BYTES, add_text_columns
from appgauge.llm.words import Words, normalise_text

WINDOW_WORDS = 2
PASSAGE_WINDOWS = 75
# Dictionary size is 1% of the encoded toxic text, clipped to these bounds, to avoid memorising the training data.
DICTIONARY_BYTES = (1 << 9, 1 << 14)
RETRAINING_ROUNDS = 9
# Fraction of non-toxic windows that advance from one dictionary pair to the next.
SURVIVAL_RATE = 0.6
# Fraction of toxic documents sampled to train each toxic dictionary.
SELECTION_RATE = 0.6
CALIBRATION_FOLDS = 3
# Gain thresholds are calibrated so that these fractions of non-toxic windows exceed them.
FALSE_POSITIVE_RATES = (1e-2, 3e-3, 1e-3, 3e-4, 1e-4)
# Hash codes indexed by position in the word (mod 64) and byte value. Their running sum gives the prefix hash.
LETTER_CODES = (
    mix64(np.arange(1, 1 + 64 * 256, dtype=np.uint64)).astype("<u4").reshape(64, 256)
)
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 6,
    "hash_log": 16,
    "window_log": 17,
}
_TRAINING_PARAMS = {
    "k": 56,
    "d": 8,
    "f": 20,
    "split_point": 1.0,
    "steps": 1,
    "level": 1,
}
_MIN_SAMPLES = 64
_WINDOW_CACHE_SIZE = 1 << 22


class Windows:
    """Encoded windows (`spelled`) and their source text indices (`text`). Each word is in exactly one window."""

    def __init__(self, texts: Sequence[bytes]):
        parts = [
            _extract_windows(texts[chunk])
            for chunk in split_by_size(np.array(list(map(len, texts))), CHUNK_BYTES)
        ]
        encoded, counts = zip(*parts or [_extract_windows([])])
        self.spelled = pa.concat_arrays(encoded)
        self.counts = np.concatenate(counts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def evidence(self, gains: np.ndarray, thresholds: Sequence[float]) -> np.ndarray:
        """Build the logistic regression feature matrix, with one row per text.

        The columns are an intercept, a length penalty (longer texts have more passages to take the maximum over) and,
        for each threshold, log1p of the maximum number of windows that exceed it in any one passage.
        """
        max_counts = np.zeros((len(thresholds), len(self.counts)), np.int64)
        for counts, threshold in zip(max_counts, thresholds):
            hit_idx = np.flatnonzero(gains > threshold)
            padded_idx = hit_idx + self.text[hit_idx] * PASSAGE_WINDOWS
            passage_hits = np.searchsorted(
                padded_idx, padded_idx + PASSAGE_WINDOWS
            ) - np.arange(len(hit_idx))
            np.maximum.at(counts, self.text[hit_idx], passage_hits)
        passage_counts = np.maximum(self.counts / PASSAGE_WINDOWS, 1)
        return np.column_stack(
            [
                np.ones(len(passage_counts)),
                -np.log(passage_counts) / 2,
                *np.log1p(max_counts),
            ]
        )


class DictionaryPair(NamedTuple):
    """The dictionaries for one cascade stage. A window advances if its cumulative gain is at least `least_gain`."""

    toxic: bytes
    ordinary: bytes
    least_gain: float = -np.inf

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the non-toxic one."""
        if not len(windows):
            return np.zeros(0, np.int64)
        _, offsets, data = windows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(windows) + 1, 8 * windows.offset)
        segments = zstandard.BufferWithSegments(
            data, np.column_stack([offsets[:-1], np.diff(offsets)]).tobytes()
        )
        compressed = (
            _build_compressor(dictionary).multi_compress_to_buffer(segments)
            for dictionary in self[:2]
        )
        toxic_sizes, non_toxic_sizes = (
            np.fromiter(map(len, frames), np.int64, len(windows))
            for frames in compressed
        )
        return non_toxic_sizes - toxic_sizes


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model: dictionary `pairs`, calibrated gain `thresholds` and logistic coefficients (`curve`)."""

    pairs: Sequence[DictionaryPair]
    thresholds: np.ndarray
    curve: np.ndarray

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity score and its number of windows with a gain above the median threshold."""
        windows = Windows(texts)
        gains = self._gains(windows.spelled)
        suspect_counts = np.bincount(
            windows.text[gains > np.median(self.thresholds)], minlength=len(texts)
        )
        return (
            sigmoid(windows.evidence(gains, self.thresholds) @ self.curve),
            suspect_counts,
        )

    def _gains(self, windows: pa.Array) -> np.ndarray:
        """Compute `total_gains`, using a per-worker cache keyed by 64-bit hash to avoid recompressing windows."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, windows.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        slots = hashes % _WINDOW_CACHE_SIZE
        entries = self._remembered[slots]
        is_miss = entries["hash"] != hashes
        entries["hash"], entries["gain"][is_miss] = hashes, total_gains(
            self.pairs, windows.filter(is_miss)
        )
        self._remembered[slots[is_miss]] = entries[is_miss]
        return entries["gain"]

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.zeros(_WINDOW_CACHE_SIZE, [("hash", np.uint64), ("gain", np.float32)])


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2400,
    max_text_bytes: int = 8192,
) -> ToxicityClassifier:
    """Train on a class-balanced sample of at most `sample_rows` documents whose `toxic` label is 0 or 1.

    To bound the sample size, texts longer than `max_text_bytes` are excluded rather than truncated. Texts sampled
    with conflicting labels are dropped. Scores are calibrated to the base rate of toxic documents across all
    labels. If either class has no examples, every text scores close to that rate.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1))
    short_docs = docs.select("doc_id", "text").filter(
        F.length(text_bytes()) <= max_text_bytes
    )
    sample = balanced_sample(short_docs, labels, "toxic", sample_rows).select(
        text_bytes().alias("text"), "label"
    )
    # Deduplicate texts to prevent leakage across folds, which would make the calibration too optimistic.
    deduplicated = sample.groupBy("text").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )
    table = (
        deduplicated.dropna()
        .withColumn("order", F.xxhash64("text", "label"))
        .toArrow()
        .sort_by("order")
    )
    (base_rate,) = labels.agg(
        (F.count_if(F.col("toxic") == 1) + 1) / (F.count("*") + 3)
    ).first()
    return fit_to_texts(
        table["text"].to_pylist(), table["label"].to_numpy() == 1, base_rate
    )


def fit_to_texts(
    texts: Sequence[bytes], is_toxic: np.ndarray, base_rate: float
) -> ToxicityClassifier:
    """Train the dictionaries and calibrate the classifier on out-of-fold gains."""
    windows = Windows(texts)
    in_toxic_doc = is_toxic[windows.text]
    gains = np.zeros(len(windows.text))
    for held_out in (
        windows.text % CALIBRATION_FOLDS == fold for fold in range(CALIBRATION_FOLDS)
    ):
        pairs = _train_pairs(
            windows.spelled.filter(~held_out), windows.text[~held_out], is_toxic
        )
        gains[held_out] = total_gains(pairs, windows.spelled.filter(held_out))
    thresholds = np.array(
        [
            max(_upper_quantile(rate, gains[~in_toxic_doc]), 0)
            for rate in FALSE_POSITIVE_RATES
        ]
    )

    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    weights = (
        np.where(is_toxic, base_rate, 1 - base_rate)
        * len(texts)
        / class_sizes
        * (class_sizes < len(texts))
    )
    coefficients = _fit_logistic_regression(
        windows.evidence(gains, thresholds), is_toxic, weights, base_rate
    )
    return ToxicityClassifier(
        _train_pairs(windows.spelled, windows.text, is_toxic), thresholds, coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityClassifier) -> DataFrame:
    """Add a toxicity probability (`score`) and a `suspect_windows` count, computed over each document's full text.

    Null or empty texts have no windows and get the same low score as texts with no window above a threshold.
    Task memory usage grows with the longest text in the partition.
    """
    score_fn = partial(
        _score_batch, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return add_text_columns(
        docs,
        "score double, suspect_windows long",
        score_fn,
        piece_bytes=4 * CHUNK_BYTES,
    )


def total_gains(pairs: Sequence[DictionaryPair], windows: pa.Array) -> np.ndarray:
    """Sum each window's gains over all dictionary pairs. Windows pruned at any stage get negative infinity."""
    dict_encoded = windows.dictionary_encode()
    gains = np.zeros(len(dict_encoded.dictionary))
    for pair in pairs:
        is_active = np.isfinite(gains)
        gains[is_active] += pair.gains(dict_encoded.dictionary.filter(is_active))
        gains[gains < pair.least_gain] = -np.inf
    return gains[dict_encoded.indices.to_numpy()]


def _extract_windows(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the encoded windows, including a space after each word, and the window count per text."""
    words = Words([normalise_text(text) for text in texts])
    lengths = words.ends - words.starts + 1
    (word_idx, position), starts = expand_runs(lengths), counts_to_offsets(lengths)
    word_bytes = np.frombuffer(words.data, np.uint8)[words.starts[word_idx] + position]
    prefix_sums = np.insert(
        LETTER_CODES[position & 63, word_bytes].cumsum(dtype="<u4"), 0, 0
    )
    codes = prefix_sums[1:] - np.repeat(prefix_sums[starts[:-1]], lengths)

    counts = -(-words.counts // WINDOW_WORDS)
    row, window_idx = expand_runs(counts)
    bounds = codes.itemsize * np.append(
        starts[words.bounds[row] + window_idx * WINDOW_WORDS], starts[-1]
    )
    return (
        pa.Array.from_buffers(
            pa.large_binary(),
            len(row),
            [None, pa.py_buffer(bounds), pa.py_buffer(codes)],
        ),
        counts,
    )


def _score_batch(texts: list[bytes], model: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    return model.value.judge(texts)


def _train_pairs(
    windows: pa.Array, text_idx: np.ndarray, is_toxic: np.ndarray
) -> list[DictionaryPair]:
    pairs = []
    gains = np.zeros(len(windows))
    in_toxic_doc = is_toxic[text_idx]
    rng = np.random.default_rng(0)
    size = int(
        np.clip(
            pc.binary_length(windows).to_numpy()[in_toxic_doc].sum() // 100,
            *DICTIONARY_BYTES
        )
    )
    for stage in range(1 + RETRAINING_ROUNDS):
        is_active = np.isfinite(gains)
        toxic_text_idx = rng.permutation(np.unique(text_idx[is_active & in_toxic_doc]))
        is_sampled = np.isin(
            text_idx, toxic_text_idx[: math.ceil(SELECTION_RATE * len(toxic_text_idx))]
        )
        toxic = windows.filter(is_active & is_sampled)
        non_toxic = windows.filter(is_active & ~in_toxic_doc)
        if not len(toxic) or not len(non_toxic):
            break
        pair = DictionaryPair(
            _train_dictionary(toxic, size), _train_dictionary(non_toxic, size)
        )
        gains[is_active] += total_gains([pair], windows.filter(is_active))
        pairs.append(
            pair._replace(
                least_gain=_upper_quantile(
                    SURVIVAL_RATE ** (stage + 1), gains[~in_toxic_doc]
                )
            )
        )
        gains[gains < pairs[-1].least_gain] = -np.inf
    return pairs


def _train_dictionary(windows: pa.Array, size: int) -> bytes:
    """Train a Zstandard dictionary, oversampling the windows if there are too few.

    Samples are shuffled because the trainer selects one segment from each contiguous range of its input.
    """
    sample_idx = np.random.default_rng(0).permutation(
        max(len(windows), _MIN_SAMPLES)
    ) % len(windows)
    samples = windows.take(sample_idx).to_numpy(zero_copy_only=False).tolist()
    return zstandard.train_dictionary(size, samples, **_TRAINING_PARAMS).as_bytes()


@lru_cache(maxsize=2 * (1 + RETRAINING_ROUNDS))
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, as its entropy tables are uninformative for hashed text."""
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    )


def _upper_quantile(tail_fraction: float, gains: np.ndarray) -> float:
    return (
        float(np.quantile(gains, 1 - tail_fraction, method="higher"))
        if len(gains)
        else 0.0
    )


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, weights: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit the intercept and slopes by Newton's method. A weak prior centred on positive slopes keeps them finite."""
    slopes = [1 / len(FALSE_POSITIVE_RATES)] * len(FALSE_POSITIVE_RATES)
    prior = np.array([np.log(base_rate / (1 - base_rate)), 1, *slopes])
    l2_penalty = 0.2
    coefficients = prior.copy()
    for _ in range(200):
        y_prob = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (y_prob - y)) + l2_penalty * (
            coefficients - prior
        )
        hessian = features.T * (
            weights * y_prob * (1 - y_prob)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < 1e-6:
            return coefficients
    raise ArithmeticError("The calibration curve did not converge.")
