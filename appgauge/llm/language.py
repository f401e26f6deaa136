"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2017)."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.llm.corpus import balanced_sample
from appgauge.llm.tasks import add_text_columns
from appgauge.workspace import materialize_with_count, release

UNDETERMINED = "und"
SUBWORD_LENGTHS = (2, 3, 4)
BUCKET_BITS = 16
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1
_SUBWORD_BATCH_SIZE = 1 << 14
# Each training step estimates a text's mean embedding from a new random sample of 2^5 to 2^10 of its subwords.
_SAMPLE_SIZE_EXPONENTS = (5, 10)
_CALIBRATION_SAMPLES = 5


def hash_subwords(text: bytes) -> np.ndarray:
    """Return the hash bucket of each lowercased character n-gram, or an empty array if the text has no letters."""
    normalized = (
        f" {text.translate(_LETTERS_ONLY_TABLE).decode(errors='replace').lower()} "
    )
    if not _LETTER.search(normalized):
        return np.zeros(0, np.uint32)
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    hashes = code_points * _HASH_MULTIPLIER
    buckets = []
    for length in range(1, max(SUBWORD_LENGTHS) + 1):
        if length in SUBWORD_LENGTHS:
            buckets.append(hashes >> 32 - BUCKET_BITS)
        hashes = (hashes[:-1] + code_points[length:]) * _HASH_MULTIPLIER
    return np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with per-bucket `embeddings`, softmax `weights`, and a calibrated `temperature` and `threshold`."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def average(self, buckets: np.ndarray) -> np.ndarray:
        """Return the mean embedding of the given subword buckets."""
        total = np.zeros(self.embeddings.shape[1], np.float32)
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            batch = self.embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            total += np.einsum("ij->j", batch)
        return total / len(buckets)

    def probabilities(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return the language probabilities for one mean embedding or a batch of them."""
        logits = (mean_embeddings @ self.weights).astype(float) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train_language_identifier(
    docs: DataFrame,
    sample_rows: int = 4000,
    embedding_dim: int = 16,
    steps: int = 30_000,
    min_precision: float = 0.99,
) -> LanguageIdentifier:
    """Train on the `text` and non-null `lang` of a language-balanced sample of at most `sample_rows` documents.

    80% of the sample is used for `steps` steps of stochastic gradient descent. The rest is held out for calibration:
    temperature scaling calibrates the scores, and the threshold is the lowest score cutoff that achieves
    `min_precision`. Each step uses its own subword sample from a full text. Sampling runs in tasks, so raw text never
    leaves the executors. Sample sizes are random so that the model and its calibration also apply to short texts.
    """
    sample_df, sample_size = materialize_with_count(
        balanced_sample(docs.select("doc_id", "text"), docs, "lang", sample_rows)
    )
    sample_fn = partial(
        _sample_subwords,
        count=max(math.ceil(steps / 0.8 / max(sample_size, 1)), _CALIBRATION_SAMPLES),
    )
    subwords_df = add_text_columns(sample_df, "draws array<binary>", sample_fn).filter(
        F.size("draws") > 0
    )
    table = subwords_df.select(
        "label", F.xxhash64("text").alias("order"), "draws"
    ).toArrow()
    release(sample_df)
    table = table.sort_by([("label", "ascending"), ("order", "ascending")])
    languages, label_starts, labels = np.unique(
        table["label"].to_pylist(), return_index=True, return_inverse=True
    )
    is_holdout = (np.arange(len(labels)) - label_starts[labels]) % 5 == 4

    def build_examples(mask: np.ndarray, max_per_doc: int | None = None) -> list[tuple]:
        rows = zip(table["draws"].filter(mask).to_pylist(), labels[mask])
        return [
            (np.frombuffer(buckets, np.uint16), label)
            for samples, label in rows
            for buckets in samples[:max_per_doc]
        ]

    # Initialize embeddings to zero so that subwords unseen in training do not favor any language.
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    weights = rng.normal(size=(embedding_dim, len(languages))).astype(np.float32)
    model = LanguageIdentifier(languages.tolist(), embeddings, weights)
    train_examples = build_examples(~is_holdout)
    for step, index in enumerate(
        np.resize(rng.permutation(len(train_examples)), steps if train_examples else 0)
    ):
        _sgd_step(model, *train_examples[index], rate=1 - step / steps)
    return _calibrate(
        model, build_examples(is_holdout, _CALIBRATION_SAMPLES), min_precision
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add each full text's predicted language `lang_pred`, its probability `score`, and a `rejected` flag.

    Predictions below the calibrated threshold, such as those for an unknown script, are rejected. If the text is
    null or has no letters, or the model had no training data, the result is a rejected `und` with score 0.
    Ties go to the first language in code point order. Task memory scales with the longest text in the task.
    """
    predict_fn = partial(
        _predict_languages, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return add_text_columns(
        docs, "lang_pred string, score double, rejected boolean", predict_fn
    )


def _sample_subwords(texts: list[bytes], count: int) -> list[list]:
    def draw_samples(text: bytes) -> list[bytes]:
        buckets = hash_subwords(text).astype(np.uint16)
        rng = np.random.default_rng(zlib.crc32(text))
        sizes = (
            (2 ** rng.uniform(*_SAMPLE_SIZE_EXPONENTS, count))
            .astype(int)
            .clip(max=len(buckets))
        )
        return [
            rng.choice(buckets, size, replace=False).tobytes() for size in sizes if size
        ]

    return [list(map(draw_samples, texts))]


def _sgd_step(
    model: LanguageIdentifier, buckets: np.ndarray, label: int, rate: float
) -> None:
    mean_embedding = model.average(buckets)
    error = model.probabilities(mean_embedding).astype(np.float32)
    error[label] -= 1
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    model.embeddings[unique_buckets] -= np.outer(
        counts.astype(np.float32), model.weights @ error * (rate / len(buckets))
    )
    model.weights[:] -= np.outer(mean_embedding, rate * error)


def _calibrate(
    model: LanguageIdentifier, examples: list[tuple], min_precision: float
) -> LanguageIdentifier:
    if not examples:
        return model
    mean_embeddings = np.array([model.average(buckets) for buckets, _ in examples])
    labels = np.array([label for _, label in examples])
    # Label smoothing worth one error keeps the temperature finite when every example is classified correctly.
    targets = np.eye(len(model.languages))[labels] + 1 / len(labels) / len(
        model.languages
    )

    def cross_entropy(candidate):
        return -(
            targets * np.log(candidate.probabilities(mean_embeddings) + 1e-300)
        ).sum()

    model = min(
        (replace(model, temperature=value) for value in np.geomspace(0.1, 10, 41)),
        key=cross_entropy,
    )
    probabilities = model.probabilities(mean_embeddings)
    score_order = np.argsort(-probabilities.max(axis=1))
    precision_at_k = np.cumsum(
        (probabilities.argmax(axis=1) == labels)[score_order]
    ) / np.arange(1, len(labels) + 1)
    min_score = probabilities.max(axis=1)[score_order][
        precision_at_k >= min_precision
    ].min(initial=1.0)
    return replace(
        model, threshold=max(float(min_score), 0.5 + 0.5 / len(model.languages))
    )


def _predict_languages(texts: list[bytes], model: Broadcast) -> list[tuple]:
    def predict(model: LanguageIdentifier, buckets: np.ndarray) -> tuple:
        if not len(buckets) or not model.languages:
            return UNDETERMINED, 0.0, True
        probabilities = model.probabilities(model.average(buckets))
        return (
            model.languages[probabilities.argmax()],
            probabilities.max(),
            probabilities.max() < model.threshold,
        )

    return list(zip(*(predict(model.value, hash_subwords(text)) for text in texts)))
