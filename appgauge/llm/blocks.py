"""Tall matrix multiplication with MLlib block matrices, keeping the data per task independent of the row count.

`BlockMatrix.multiply` partitions the product into a square grid and loads all input blocks for a partition into one
task's memory. By default, it would compute a single-block scatter matrix in one task, and a product that is
one block wide in only as many tasks as its grid has rows. It also collects every block index to the driver.
To avoid these bottlenecks, the first product is split along its inner dimension, the second is distributed over
a full grid, and the matrix is multiplied in slabs (groups of rows spanning a bounded number of partitions).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from appgauge.llm.tasks import map_batches
from appgauge.workspace import materialize_with_metrics

BLOCK_VALUES = 1 << 18
TASK_BLOCKS = 16
SLAB_PARTITIONS = 2048
_BLOCK_SCHEMA = (
    StructType()
    .add("slab", "integer")
    .add("source", "long")
    .add("number", "long")
    .add("block", MatrixUDT())
)
# Parquet is read one row group at a time, and a default-sized row group would hold a hundred blocks or more.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TallMatrix:
    """A matrix materialized as `blocks` of at most `block_rows` rows each.

    `sources` is the number of source partitions, and `stride` is the maximum number of blocks per partition.
    """

    blocks: DataFrame
    block_rows: int
    width: int
    sources: int
    stride: int

    @classmethod
    def of(
        cls, rows: DataFrame, origin: np.ndarray, block_values: int = BLOCK_VALUES
    ) -> "TallMatrix":
        """Build a matrix from a single column of equal-length arrays, subtracting `origin`. Requires no shuffle."""
        block_rows = max(block_values // len(origin), 1)
        split_fn = partial(
            _split_into_blocks,
            origin=origin,
            block_rows=block_rows,
            slab=SLAB_PARTITIONS,
        )
        blocks_df, max_indices = materialize_with_metrics(
            map_batches(rows, _BLOCK_SCHEMA, split_fn),
            ["slab"],
            _SMALL_ROW_GROUP_OPTIONS,
            source=F.max("source"),
            number=F.max("number"),
        )
        num_partitions = (
            0 if max_indices.get("source") is None else max_indices["source"] + 1
        )
        return cls(
            blocks_df,
            block_rows,
            len(origin),
            num_partitions,
            (max_indices.get("number") or 0) + 1,
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X`."""
        total = np.zeros((self.width, self.width))
        for blocks_df, num_row_blocks in self._slabs():
            slab = _to_block_matrix(
                blocks_df,
                F.col("index"),
                F.lit(0),
                (self.block_rows, self.width),
                (num_row_blocks, 1),
            )
            product = _multiply(
                slab.transpose(), slab, math.ceil(num_row_blocks / TASK_BLOCKS)
            )
            for block in _to_block_df(product).toArrow()["block"]:
                total += _to_array(block)
            _to_java_matrix(product).blocks().cleanShuffleDependencies(True)
        return total

    def times(self, local_matrix: np.ndarray) -> DataFrame:
        """Multiply by a local matrix and return the product's rows as `values` arrays, in no particular order.

        Blocks are assigned round-robin to block columns, and `local_matrix` is replicated along a matching diagonal.
        """
        spark = self.blocks.sparkSession
        if not self.sources:
            return spark.createDataFrame([], "values array<double>")
        replicate_fn = partial(
            _replicate_block,
            block=spark.sparkContext.broadcast(_to_block(local_matrix)),
        )
        products = []
        for blocks_df, num_row_blocks in self._slabs():
            grid_size = math.ceil(math.sqrt(blocks_df.rdd.getNumPartitions())) or 1
            inner_splits = math.ceil(num_row_blocks / grid_size**2 / TASK_BLOCKS)
            index = F.col("index")
            num_col_blocks = grid_size * inner_splits
            slab = _to_block_matrix(
                blocks_df,
                index,
                index % num_col_blocks,
                (self.block_rows, self.width),
                (num_row_blocks, num_col_blocks),
            )
            replicas_df = map_batches(
                spark.range(num_col_blocks, numPartitions=grid_size),
                blocks_df.schema,
                replicate_fn,
            )
            diagonal = _to_block_matrix(
                replicas_df,
                index,
                index,
                local_matrix.shape,
                (num_col_blocks, num_col_blocks),
            )
            products.append(
                map_batches(
                    _to_block_df(_multiply(slab, diagonal, inner_splits)),
                    "values array<double>",
                    _blocks_to_rows,
                )
            )
        return reduce(DataFrame.union, products)

    def _slabs(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield each slab's indexed blocks and its number of row blocks. Missing indices represent zero blocks."""
        for slab, first_partition in enumerate(range(0, self.sources, SLAB_PARTITIONS)):
            index = (F.col("source") - first_partition) * self.stride + F.col("number")
            num_row_blocks = (
                min(self.sources - first_partition, SLAB_PARTITIONS) * self.stride
            )
            yield self.blocks.where(F.col("slab") == slab).select(
                index.alias("index"), "block"
            ), num_row_blocks


def _to_block_matrix(
    blocks_df: DataFrame,
    row_index: Column,
    col_index: Column,
    block_shape: tuple,
    grid_shape: tuple,
) -> BlockMatrix:
    """Build a `BlockMatrix` directly on the JVM, since the Python constructor would pickle every value."""
    indexed_df = blocks_df.select(
        F.struct(
            row_index.cast("long").alias("row"), col_index.cast("long").alias("column")
        ),
        "block",
    )
    matrix_shape = (length * count for length, count in zip(block_shape, grid_shape))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *block_shape, *matrix_shape),
        *block_shape
    )


def _to_block_df(matrix: BlockMatrix) -> DataFrame:
    return callMLlibFunc("getMatrixBlocks", _to_java_matrix(matrix)).select(
        F.unwrap_udt("_2").alias("block")
    )


def _multiply(left: BlockMatrix, right: BlockMatrix, inner_splits: int) -> BlockMatrix:
    """Call `left.multiply(right)` with `numMidDimSplits`, which MLlib exposes only on the JVM."""
    return BlockMatrix(
        _to_java_matrix(left).multiply(_to_java_matrix(right), inner_splits),
        left.rowsPerBlock,
        right.colsPerBlock,
    )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _to_block(values: np.ndarray) -> pa.StructArray:
    """Serialize a dense matrix to MLlib's column-major `MatrixUDT` format."""
    entries = pa.ListArray.from_arrays([0, values.size], values.ravel("F"))
    fields = list(to_arrow_type(MatrixUDT.sqlType()))
    field_values = [
        [1],
        [values.shape[0]],
        [values.shape[1]],
        [None],
        [None],
        entries,
        [False],
    ]
    return pa.StructArray.from_arrays(
        [pa.array(v, field.type) for v, field in zip(field_values, fields)],
        fields=fields,
    )


def _to_array(block: pa.StructScalar) -> np.ndarray:
    shape = (block["numRows"].as_py(), block["numCols"].as_py())
    order = "C" if block["isTransposed"].as_py() else "F"
    return block["values"].values.to_numpy().reshape(shape, order=order)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray, block_rows: int, slab: int
) -> Iterator[tuple]:
    def iter_blocks() -> Iterator[np.ndarray]:
        buffer = np.zeros((0, len(origin)))
        for batch in batches:
            buffer = np.vstack(
                [
                    buffer,
                    batch[0].flatten().to_numpy().reshape(-1, len(origin)) - origin,
                ]
            )
            *full_blocks, buffer = np.split(
                buffer, range(block_rows, len(buffer) + 1, block_rows)
            )
            yield from full_blocks
        if len(buffer):
            yield buffer

    partition_id = TaskContext.get().partitionId()
    return (
        ([partition_id // slab], [partition_id], [index], _to_block(block))
        for index, block in enumerate(iter_blocks())
    )


def _replicate_block(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[tuple]:
    return (
        ([index], block.value) for batch in batches for index in batch["id"].to_pylist()
    )


def _blocks_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for values in (_to_array(block) for batch in batches for block in batch["block"]):
        yield (
            pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            ),
        )
