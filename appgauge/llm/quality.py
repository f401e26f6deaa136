"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from appgauge.llm.arrays import (
    counts_to_offsets,
    expand_runs,
    mix64,
    run_starts,
    run_sums,
    sigmoid,
)
from appgauge.llm.corpus import balanced_sample, document_key
from appgauge.llm.tasks import add_text_columns, quoted
from appgauge.llm.words import Words, pattern_hashes

# Feature index layout: text statistics, then metadata hash buckets, then word hash buckets.
STATISTICS = 14
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 14
_WORD_FEATURE_OFFSET = STATISTICS + METADATA_BUCKETS
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_BATCH_ROWS = 32


class Features(NamedTuple):
    """A CSR sparse matrix. Row `r` spans `bounds[r]:bounds[r + 1]` of `values` and of the feature indices `numbers`."""

    numbers: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, row_indices: np.ndarray) -> "Features":
        """Select the rows at `row_indices`."""
        counts = np.diff(self.bounds)[row_indices]
        row_ids, index_in_row = expand_runs(counts)
        positions = self.bounds[row_indices][row_ids] + index_in_row
        return Features(
            self.numbers[positions], self.values[positions], counts_to_offsets(counts)
        )

    def statistics(self) -> np.ndarray:
        """Return the positions in `values` of each row's text statistics."""
        return self.bounds[:-1, None] + np.arange(STATISTICS)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are the vectors' dot products.

    Text statistics are standardised with `means` and `spreads`, then passed through tanh to limit outliers.
    """

    metadata: Sequence[str]
    means: np.ndarray
    spreads: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, features: Features) -> Features:
        """Return the features with their text statistics scaled for input to the model."""
        values = features.values.copy()
        stat_positions = features.statistics()
        values[stat_positions] = np.tanh(
            (values[stat_positions] - self.means) / (3 * self.spreads)
        )
        return features._replace(values=values)

    def log_odds(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Compute each row's log odds and weighted factor sums, in time linear in its number of features.

        The pairwise interaction term is half the square of the sum minus half the sum of the squares.
        """
        indices, values, offsets = features
        scaled = self.factors.take(indices, axis=0) * values[:, None]
        factor_sums = run_sums(scaled, offsets)
        feature_terms = (
            self.weights[indices] * values - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            self.bias
            + run_sums(feature_terms, offsets)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = 6000,
    rank: int = 8,
    steps: int = 1000,
) -> FactorisationMachine:
    """Train on a class-balanced sample of at most `sample_rows` documents whose `quality` in `labels` is 0 or 1.

    `metadata` names extra feature columns: numeric columns are binned by magnitude, and others are categorical.
    The classes are weighted equally, and a document with both labels counts as an example of each. With no labelled
    documents, the model predicts 0.5 for every text.
    """
    with_metadata = docs.select(
        "doc_id", "text", _metadata_features(docs, metadata).alias("metadata")
    )
    sample = balanced_sample(
        with_metadata,
        labels.filter(F.col("quality").isin(0, 1)),
        "quality",
        sample_rows,
    )

    def extract_features(texts, metadata):
        indices, values, offsets = extract_text_features(texts, metadata)
        return [
            pa.ListArray.from_arrays(offsets, column) for column in (indices, values)
        ]

    with_features = add_text_columns(
        sample,
        "numbers array<int>, values array<float>",
        extract_features,
        F.col("metadata"),
    )
    table = with_features.select(
        F.xxhash64(document_key(), "label").alias("order"), "label", "numbers", "values"
    ).toArrow()
    _, targets, indices, values = (
        column.combine_chunks() for column in table.sort_by("order").columns
    )
    features = Features(
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        counts_to_offsets(indices.value_lengths()),
    )
    return _fit(features, targets.to_numpy(), tuple(metadata), rank, steps)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a `score` from 0 to 1: the probability that the full text is high quality, assuming equal class priors.

    Null texts and texts without words score 0. Null or missing metadata columns contribute no features.
    Task memory scales with the longest text.
    """
    score_fn = partial(
        _score_batch, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return add_text_columns(
        docs, "score double", score_fn, _metadata_features(docs, model.metadata)
    )


def drop_low_quality(
    docs: DataFrame, model: FactorisationMachine, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    metadata = (quoted(name) for name in model.metadata if name in docs.columns)
    packed = docs.select(F.struct("*").alias("whole_row"), "text", *metadata)
    return (
        score_quality(packed, model)
        .filter(F.col("score") >= min_score)
        .select("whole_row.*")
    )


def extract_text_features(texts: list[bytes], metadata: pa.ListArray) -> Features:
    """Extract each text's statistics, metadata features and the square roots of its hashed relative term frequencies."""
    words = Words([text.lower() for text in texts])
    hashes, (text_ids, _) = words.hashes(), expand_runs(words.counts)
    keys, counts = np.unique(
        text_ids * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(np.int64),
        return_counts=True,
    )
    word_rows, buckets = np.divmod(keys, WORD_BUCKETS)
    stat_rows, stat_indices = expand_runs(np.full(len(texts), STATISTICS))
    metadata_rows, _ = expand_runs(metadata.value_lengths().to_numpy())

    rows = np.concatenate([stat_rows, metadata_rows, word_rows])
    indices = np.concatenate(
        [stat_indices, metadata.flatten().to_numpy(), _WORD_FEATURE_OFFSET + buckets]
    )
    sqrt_tf = np.sqrt(counts / words.counts[word_rows])
    values = np.concatenate(
        [
            _text_statistics(texts, words, hashes, text_ids).ravel(),
            np.ones(len(metadata_rows)),
            sqrt_tf,
        ]
    )
    order = np.argsort(rows, kind="stable")
    return Features(
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
        counts_to_offsets(np.bincount(rows)),
    )


def _text_statistics(
    texts: list[bytes], words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Compute character class ratios, word count and length statistics, and duplicate n-gram ratios."""
    sizes = np.array([len(text) for text in texts])
    word_counts = np.maximum(words.counts, 1)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_ratios = [
        histograms[:, list(chars)].sum(axis=1) / np.maximum(sizes, 1)
        for chars in _CHARACTER_CLASSES
    ]

    def mean_per_word(values):
        return run_sums(values.astype(float), words.bounds) / word_counts

    def duplicate_ngram_ratio(n):
        ngram_hashes = mix64(pattern_hashes(hashes, range(n)))
        ngram_text_ids = text_ids[: len(ngram_hashes)]
        keys = np.sort(
            (ngram_text_ids << 40 | (ngram_hashes >> 24).view(np.int64))[
                ngram_text_ids == text_ids[n - 1 :]
            ]
        )
        return (
            np.bincount(np.delete(keys, run_starts(keys)) >> 40, minlength=len(texts))
            / word_counts
        )

    lengths = words.ends - words.starts
    word_stats = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(lengths)),
        mean_per_word(lengths == 1),
        mean_per_word(lengths > 20),
    ]
    return np.column_stack(
        [*char_ratios, *word_stats, duplicate_ngram_ratio(1), duplicate_ngram_ratio(3)]
    )


def _metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_feature(name):
        value = quoted(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        bucket = F.pmod(
            F.hash(F.lit(name), value.cast("string")), F.lit(METADATA_BUCKETS)
        )
        return F.when(value.isNotNull(), STATISTICS + bucket)

    return F.array_compact(
        F.array(
            *(hash_feature(name) for name in metadata if name in docs.columns)
        ).cast("array<int>")
    )


def _fit(
    features: Features, targets: np.ndarray, metadata: tuple, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise the logistic loss by stochastic gradient descent on class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    num_features = _WORD_FEATURE_OFFSET + WORD_BUCKETS
    statistics = (
        features.values[features.statistics()]
        if len(targets)
        else np.zeros((1, STATISTICS))
    )
    model = FactorisationMachine(
        metadata,
        means=statistics.mean(axis=0),
        spreads=statistics.std(axis=0) + 0.01,
        bias=np.zeros(1),
        weights=np.zeros(num_features, np.float32),
        factors=rng.normal(0, 0.05 if len(targets) else 0, (num_features, rank)).astype(
            np.float32
        ),
    )
    features = model.standardised(features)
    class_rows = [np.flatnonzero(targets == label) for label in np.unique(targets)]
    for step in range(steps if class_rows else 0):
        batch_rows = np.concatenate(
            [rng.choice(rows, _BATCH_ROWS // 2) for rows in class_rows]
        )
        indices, values, offsets = batch = features.rows(batch_rows)
        log_odds, factor_sums = model.log_odds(batch)
        errors = (
            (sigmoid(log_odds) - targets[batch_rows])
            * (1 - step / steps)
            / len(batch_rows)
        )
        row_ids, _ = expand_runs(np.diff(offsets))
        gradients = (errors[row_ids] * values).astype(np.float32)
        other_factor_sums = (
            factor_sums[row_ids] - model.factors[indices] * values[:, None]
        )
        model.bias[:] -= errors.sum()
        model.weights[:] -= np.bincount(indices, gradients, num_features)
        for factor in range(rank):
            model.factors[:, factor] -= np.bincount(
                indices, gradients * other_factor_sums[:, factor], num_features
            )
    return model


def _score_batch(
    texts: list[bytes], metadata: pa.ListArray, model: Broadcast
) -> list[np.ndarray]:
    log_odds, _ = model.value.log_odds(
        model.value.standardised(extract_text_features(texts, metadata))
    )
    return [np.where([bool(text.strip()) for text in texts], sigmoid(log_odds), 0.0)]
