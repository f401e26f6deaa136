"""PCA whitening of embeddings with MLlib's distributed block matrices.

The vectors are centred and partitioned into blocks. The scatter matrix X^T X has only one row per embedding
dimension, so it is decomposed locally. A second block multiplication projects every vector onto the scaled
eigenvectors, producing uncorrelated components with unit variance.

A fitted model can be saved and reused to project new documents and search queries into the same space.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.folders import Folder
from appgauge.llm.blocks import BLOCK_VALUES, TallMatrix
from appgauge.llm.tasks import map_batches, quoted

_LOW_32_BITS_MASK = (1 << 32) - 1
_FIT_FILE = "whitening.npz"


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model: the training vectors' `count`, per-dimension `sums` and principal components.

    Each column of `components` is a unit eigenvector of the covariance matrix, signed so that its largest-magnitude
    entry is positive. Columns are sorted by descending `variances`. The covariance is the population covariance
    (divided by `count`), and its trace is `total_variance`.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a model saved to `folder` by `write`."""
        arrays = np.load(
            io.BytesIO(
                spark.read.load(f"{folder}/{_FIT_FILE}", "binaryFile").first()[
                    "content"
                ]
            )
        )
        return cls(
            **{
                name: values if values.ndim else values.item()
                for name, values in arrays.items()
            }
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model losslessly to any Spark-supported file system. File size depends only on the dimensions."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        Folder(spark, folder).put(_FIT_FILE, buffer.getvalue())

    @property
    def mean(self) -> np.ndarray:
        """The mean vector used for centring."""
        return self.sums / max(self.count, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix that right-multiplies centred row vectors."""
        return self.components / np.sqrt(self.variances)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN entries. Spark sorts NaN above every number."""
    is_bounded = (F.array_min(vector) > -np.inf) & (F.array_max(vector) < np.inf)
    # `array_contains` returns null when the value is absent and the array contains a null.
    return F.coalesce(is_bounded & ~F.array_contains(vector, np.inf), F.lit(False))


def whiten(
    vectors: DataFrame,
    components: int | None = None,
    vector_col: str = "embedding",
    id_cols: Sequence[str] = ("vec_id",),
    totals: tuple[int, np.ndarray] | None = None,
    block_values: int = BLOCK_VALUES,
) -> tuple[DataFrame, Whitening]:
    """Fit PCA whitening on `vector_col`. Return each row's integer `id_cols` and `whitened` array, and the model.

    Rows are dropped if their vector is null, is empty, has a null or non-finite entry, or does not have the most
    common length (the longest on a tie). Ids may be null or duplicated, and rows are not deduplicated. Other columns
    are dropped. At most `components` components are kept and zero-variance directions are excluded, so all-identical
    vectors yield empty arrays. Tied variances get an arbitrary orthogonal basis. Empty input gives empty output.

    Pass a precomputed `count_and_sums` result as `totals` to avoid a scan.
    """
    count, sums = totals or count_and_sums(vectors, vector_col)
    centred = _centre_vectors(
        vectors, vector_col, id_cols, sums / max(count, 1), block_values
    )
    model = _decompose(
        count, sums, centred.scatter()[: len(sums), : len(sums)], components
    )
    return _project_vectors(centred, model, id_cols), model


def apply_whitening(
    vectors: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    id_cols: Sequence[str] = ("vec_id",),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Apply a fitted model without refitting it, returning each row's `id_cols` and `whitened` array.

    Rows are handled as in `whiten`, except that vectors must match the model's input dimension. A model fitted on
    empty input drops every row.
    """
    return _project_vectors(
        _centre_vectors(vectors, vector_col, id_cols, model.mean, block_values),
        model,
        id_cols,
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity, or 0 if empty."""
    moments = map_batches(
        whitened.select("whitened"), "place int, moment double", _partial_moments
    )
    totals = (
        moments.groupBy("place")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("place")["moment"]
    )
    if len(totals) <= 1:
        return 0.0
    means = totals.to_numpy().reshape(round(len(totals) ** 0.5), -1) / totals[0].as_py()
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def count_and_sums(
    vectors: DataFrame, vector_col: str = "embedding"
) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum of the finite vectors with the most common length."""
    vector = quoted(vector_col).cast("array<double>")
    entries = vectors.filter(is_finite(quoted(vector_col))).select(
        F.size(vector).alias("length"), F.posexplode(vector)
    )
    per_dimension = entries.groupBy("length", "pos").agg(
        F.count("*").alias("count"), F.sum("col").alias("sum")
    )
    per_length = per_dimension.groupBy("length", "count").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    _, count, sums = per_length.orderBy(F.desc("count"), F.desc("length")).first() or (
        0,
        0,
        [],
    )
    return count, np.array(sums, float)


def _centre_vectors(
    vectors: DataFrame,
    vector_col: str,
    id_cols: Sequence[str],
    mean: np.ndarray,
    block_values: int,
) -> TallMatrix:
    """Mean-centre the valid vectors, appending their ids as extra columns to avoid a join after the multiplication."""
    id_parts = [
        part for name in id_cols for part in _split_int64(quoted(name).cast("long"))
    ]
    augmented = F.concat(
        quoted(vector_col).cast("array<double>"),
        F.array(*id_parts).cast("array<double>"),
    )
    valid_vectors = vectors.filter(
        is_finite(quoted(vector_col)) & (F.size(quoted(vector_col)) == len(mean))
    )
    return TallMatrix.of(
        valid_vectors.select(augmented.alias("values")),
        np.append(mean, np.zeros(len(id_parts))),
        block_values,
    )


def _project_vectors(
    centred: TallMatrix, model: Whitening, id_cols: Sequence[str]
) -> DataFrame:
    in_dim, out_dim = model.matrix.shape
    projection = np.zeros((centred.width, out_dim + 2 * len(id_cols)))
    projection[:in_dim, :out_dim], projection[in_dim:, out_dim:] = model.matrix, np.eye(
        2 * len(id_cols)
    )
    values = F.col("values")
    decoded_ids = (
        _combine_int64(values[out_dim + 2 * i], values[out_dim + 2 * i + 1]).alias(name)
        for i, name in enumerate(id_cols)
    )
    return centred.times(projection).select(
        *decoded_ids, F.slice(values, 1, out_dim).alias("whitened")
    )


def _decompose(
    count: int, sums: np.ndarray, scatter: np.ndarray, components: int | None
) -> Whitening:
    covariance = scatter / max(count, 1)
    variances, eigenvectors = np.linalg.eigh(covariance)
    # Ignore variance that could come from floating-point error in the matrix products or the mean.
    rtol = np.finfo(float).eps * 16 * len(sums)
    noise_floor = (
        rtol * variances.max(initial=0)
        + (rtol * np.abs(sums).max(initial=0) / max(count, 1)) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [
        np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for eigenvector in eigenvectors.T[top_indices]
    ]
    return Whitening(
        count,
        sums,
        eigenvectors[:, top_indices] * signs,
        variances[top_indices],
        float(covariance.trace()),
    )


def _split_int64(value: Column) -> list[Column]:
    """Split an int64 into high and low halves that doubles represent exactly. A negative low half encodes null."""
    return [
        F.zeroifnull(F.shiftright(value, 32)),
        F.coalesce(value.bitwiseAND(_LOW_32_BITS_MASK), F.lit(-1)),
    ]


def _combine_int64(high: Column, low: Column) -> Column:
    return F.when(low >= 0, F.shiftleft(high.cast("long"), 32) + low.cast("long"))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a partition's flattened Gram matrix X^T X, where X holds its vectors with a leading column of ones."""
    gram = None
    for batch in filter(len, batches):
        values = batch[0].flatten().to_numpy()
        rows = np.column_stack(
            [np.ones(len(batch)), values.reshape(len(batch), len(values) // len(batch))]
        )
        gram = rows.T @ rows + (0 if gram is None else gram)
    if gram is not None:
        yield np.arange(gram.size), gram.ravel()
