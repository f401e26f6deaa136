"""Start streaming queries and await their termination."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from appgauge.session import configure, is_local
from appgauge.sources.guards import reporting_absent_columns
from appgauge.workspace import scratch_space

BatchHandler = Callable[[DataFrame, int], None]

STATE_SETTINGS = {
    # Keep state on executor disks and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits output when state expires, so eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Keep weeks of window sketches in memory to avoid sort-based aggregation when processing a backlog.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# A query copies the session's settings on start, so only one thread at a time may apply the overrides above.
_STREAM_START_LOCK = threading.Lock()


def run_streams(
    spark: SparkSession,
    job_dir: str,
    writers: Mapping[str, DataStreamWriter],
    every: str | None = None,
) -> None:
    """Run named writers concurrently until all available input is processed or, with `every`, until one of them stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with _STREAM_START_LOCK, _stream_settings(spark):
            for name, writer in writers.items():
                checkpoint = f"{job_dir}/checkpoints/{name}"
                queries.append(
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )
        is_done = any if every else all
        with reporting_absent_columns():
            while not is_done([query.awaitTermination(1) for query in queries]):
                continue
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream: DataFrame,
    job_dir: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run one stream, calling `handler` with each micro-batch and its batch id."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(batch.sparkSession):
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        handle_with_cleanup
    )
    run_streams(stream.sparkSession, job_dir, {"main": writer}, every)


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_SETTINGS`, skipping any that the session already sets."""
    overrides = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Every batch commits one state store per shuffle partition, so extra partitions do not help in local mode.
        overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                spark.sparkContext.defaultParallelism,
            )
        )
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        configure(spark, overrides)
        yield
    finally:
        configure(spark, original_settings)
