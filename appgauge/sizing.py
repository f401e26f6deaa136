"""Task size limits for jobs that hold nearly every input row in a hash table or sort buffer.

Spark sizes tasks by compressed bytes, but events are about 30x larger in memory. By default, a task reads
up to 128 MB of files or 64 MB of shuffle data, and every shuffle starts with a fixed number of partitions.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from appgauge.session import configure
from appgauge.workspace import materialize

SCAN_BYTES, SHUFFLE_BYTES = 16 << 20, 8 << 20
# Larger limit for shuffles that write full events to log files, to avoid small files.
LOG_SHUFFLE_BYTES = 64 << 20
PARTITIONS_PER_SCAN_TASK = 2

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_ADVISORY_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LIMIT_REDUCERS = {
    _MAX_PARTITION_BYTES_KEY: min,
    _OPEN_COST_KEY: min,
    _ADVISORY_SIZE_KEY: min,
    _INITIAL_PARTITIONS_KEY: max,
}

_limits_lock = threading.Lock()
# Per session with active contexts: its original config, and the limits requested by the session and each context.
_active_limits: dict[
    SparkSession, tuple[dict[str, str | None], list[Mapping[str, int]]]
] = {}


@contextmanager
def bounded_tasks(
    spark: SparkSession, *scans: DataFrame, shuffle_bytes: int = SHUFFLE_BYTES
) -> Iterator[None]:
    """Limit task size within the context, so that larger inputs produce more tasks rather than larger ones.

    A task reads about `SCAN_BYTES` of files (but at least one row group) or `shuffle_bytes` of shuffle data.
    The shuffle partition count scales with the size of `scans`. Stricter session settings take precedence.
    """
    with _apply_limits(
        spark,
        {
            _MAX_PARTITION_BYTES_KEY: SCAN_BYTES,
            _OPEN_COST_KEY: SCAN_BYTES // 16,
            _ADVISORY_SIZE_KEY: shuffle_bytes,
        },
    ):
        num_scan_tasks = sum(scan.rdd.getNumPartitions() for scan in scans)
        with _apply_limits(
            spark, {_INITIAL_PARTITIONS_KEY: PARTITIONS_PER_SCAN_TASK * num_scan_tasks}
        ):
            yield


def compute_in_bounded_tasks(
    result: DataFrame, *scans: DataFrame, shuffle_bytes: int = SHUFFLE_BYTES
) -> DataFrame:
    """Materialize `result` with task limits based on `scans`. Left lazy, it would run under its consumer's settings."""
    with bounded_tasks(result.sparkSession, *scans, shuffle_bytes=shuffle_bytes):
        return materialize(result)


def estimate_shuffle_partitions(scan: DataFrame) -> int:
    """Return a shuffle partition count proportional to the size of `scan`, for results that stay lazy."""
    with bounded_tasks(scan.sparkSession):
        return max(PARTITIONS_PER_SCAN_TASK * scan.rdd.getNumPartitions(), 1)


@contextmanager
def _apply_limits(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Apply `limits` to the session for the duration of the context.

    Contexts may overlap across threads. The strictest limits apply, and the last to exit restores the original config.
    """
    with _limits_lock:
        if spark not in _active_limits:
            _active_limits[spark] = {
                key: spark.conf.get(key, None) for key in _LIMIT_REDUCERS
            }, [_get_session_limits(spark)]
        original_conf, requests = _active_limits[spark]
        requests.append(limits)
        configure(spark, _merge_limits(requests))
    try:
        yield
    finally:
        with _limits_lock:
            requests.remove(limits)
            if len(requests) == 1:
                del _active_limits[spark]
            configure(
                spark,
                _merge_limits(requests) if spark in _active_limits else original_conf,
            )


def _get_session_limits(spark: SparkSession) -> dict[str, int]:
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: to_bytes(spark.conf.get(key))
        for key in (_MAX_PARTITION_BYTES_KEY, _OPEN_COST_KEY, _ADVISORY_SIZE_KEY)
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return {**sizes, _INITIAL_PARTITIONS_KEY: int(num_partitions)}


def _merge_limits(requests: list[Mapping[str, int]]) -> dict[str, str]:
    return {
        key: str(reducer(req[key] for req in requests if key in req))
        for key, reducer in _LIMIT_REDUCERS.items()
    }
