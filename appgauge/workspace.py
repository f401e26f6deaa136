"""Working directories on the cluster's shared storage.

Intermediate results are written there instead of being cached on executors, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import alias_columns
from appgauge.session import is_local
from appgauge.sinks.catalog import register_table

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="appgauge-"))
    return context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/appgauge/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's tables: `output_dir` if given, otherwise a new workspace path."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else new_workspace_path(spark, "output")
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write everything this thread materializes inside the block to a temporary directory that is deleted on exit.

    Use it around work whose results are persisted by the end of the block. DataFrames created inside must not
    be used afterwards.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(new_workspace_path(spark, "scratch"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    token = _scratch_dir.set(path.toString())
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        fs.delete(path, True)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), options: Mapping | None = None
) -> DataFrame:
    """Write `rows` to Parquet with `options` and read them back, truncating lineage and giving accurate size statistics."""
    spark = rows.sparkSession
    path = (
        f"{_scratch_dir.get()}/{uuid.uuid4().hex}"
        if _scratch_dir.get()
        else new_workspace_path(spark, "step")
    )
    rows.write.options(**options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given aggregate metrics over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *alias_columns(metrics)), partition_by, options
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized, metrics["count"]


def materialize_bucketed(
    rows: DataFrame,
    bucket_by: str,
    buckets: int,
    partition_by: Sequence[str] = (),
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Like `materialize_with_metrics`, but bucketed so that later steps can group by `bucket_by` without a shuffle.

    Spark supports bucketing only through its catalog, so the table is registered there for the duration of this call.
    """
    spark = rows.sparkSession
    observation = Observation()
    step_id = uuid.uuid4().hex
    path = (
        f"{_scratch_dir.get()}/{step_id}"
        if _scratch_dir.get()
        else new_workspace_path(spark, "step")
    )
    table_name = f"spark_catalog.default.appgauge_step_{step_id}"
    writer = (
        rows.observe(observation, *alias_columns(metrics)) if metrics else rows
    ).write.bucketBy(buckets, bucket_by)
    try:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by) or None, path=path
        )
        spark.sql(f"DROP TABLE {table_name}")
        # With no partitions declared, the table uses partition discovery and stays readable without the catalog.
        register_table(
            spark,
            table_name,
            path,
            rows.schema.toDDL(),
            f"CLUSTERED BY ({bucket_by}) INTO {buckets} BUCKETS",
        )
        materialized = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _materialized_paths[materialized] = path
    return materialized, observation.get if metrics else {}


def release(*dataframes: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dataframes:
        if df in _materialized_paths:
            spark = df.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(_materialized_paths.pop(df))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
