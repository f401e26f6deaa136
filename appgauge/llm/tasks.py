"""Helpers for running vectorised code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib.util import find_spec
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from appgauge.folders import Folder
from appgauge.llm.arrays import split_by_size
from appgauge.llm.corpus import text_bytes
from appgauge.workspace import new_workspace_path

# Vectorised code uses tens of bytes of memory per byte of text and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 19
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = WeakSet()


def add_text_columns(
    docs: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[..., Sequence],
    *inputs: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` to every row without a shuffle.

    `batch_fn` receives a list of complete UTF-8 texts totalling about `piece_bytes`, plus one Arrow array per
    additional input. It returns the values of each new column.
    """

    def apply_to_text_list(texts, *extra_arrays):
        return batch_fn(texts.to_pylist(), *extra_arrays)

    return add_columns(
        docs, schema_ddl, apply_to_text_list, [text_bytes(), *inputs], piece_bytes
    )


def add_columns(
    rows: DataFrame,
    schema_ddl: str,
    batch_fn: Callable[..., Sequence],
    inputs: Sequence[Column],
    chunk_size: int,
) -> DataFrame:
    """Add columns by applying `batch_fn` to Arrow arrays, chunked by the lengths of the first input's values."""
    prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in (batch.flatten() for batch in batches):
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(arrays[0].type)
                else pc.binary_length
            )
            for chunk in split_by_size(length_fn(arrays[0]).to_numpy(), chunk_size):
                values = batch_fn(*(array[chunk] for array in arrays))
                output_arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(values, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)
        _release_unused_memory()

    aliased_inputs = (
        column.alias(f"input_{index}") for index, column in enumerate(inputs)
    )
    result_struct = F.arrow_udf(process_chunks, schema)(F.struct(*aliased_inputs))
    passthrough_cols = [
        quoted(name) for name in rows.columns if name.lower() not in schema.names
    ]
    # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
    return rows.select(*passthrough_cols, F.inline(F.array(result_struct)))


def map_batches(
    rows: DataFrame,
    schema: str | StructType,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable],
) -> DataFrame:
    """Apply `partition_fn` to each partition's Arrow batches. It must yield column values matching `schema`."""
    prepare_session(rows.sparkSession)
    pa_schema = pa.schema(
        to_arrow_type(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    )

    def process_partition(batches):
        for values in partition_fn(batches):
            yield pa.record_batch(
                [pa.array(v, f.type) for v, f in zip(values, pa_schema, strict=True)],
                pa_schema,
            )
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes of a string or binary column. Larger values stay intact."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in split_by_size(lengths, size):
            yield batch[chunk]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` without splitting groups. Each batch exceeds its first group by at most `rows`."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            chunk = batch.slice(start, rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[0]:
                yield pa.concat_batches([*buffered, chunk[:last_group_start]])
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each table in the block is materialized, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def prepare_session(spark: SparkSession) -> None:
    """Make the package importable on executors and reduce the Arrow batch size unless it is already configured.

    Batches default to 64 MB, and sending one to a Python worker keeps several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 << 20)
    _distribute_package(spark)


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so special characters in `name` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and Arrow and libc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, unless it is already installed there."""
    if spark.sparkContext in _contexts_with_package:
        return

    def emit_if_package_missing(batches):
        return (batch for batch in batches if find_spec("appgauge") is None)

    if (
        spark.range(1, numPartitions=1)
        .mapInArrow(emit_if_package_missing, "id long")
        .collect()
    ):
        package_dir = Path(__file__).resolve().parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder, _, name = f"{new_workspace_path(spark, 'source')}.zip".rpartition("/")
        Folder(spark, folder).put(name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{Folder(spark, folder).uri()}/{name}")
    _contexts_with_package.add(spark.sparkContext)
