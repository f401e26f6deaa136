"""Tests that task size stays bounded as the input grows and that the session config is preserved."""

import uuid
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from appgauge.sizing import SCAN_BYTES, bounded_tasks
from tests.support import (
    SimulatedCrash,
    at,
    append_input_files,
    like,
    message,
    minutes,
    view,
)

FILE_COUNT = 320
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def long_log(tmp_path_factory):
    """Write many small files. Spark counts each as at least 1 MB, so it plans the scan as for a 320 MB log."""
    data_dir = tmp_path_factory.mktemp("long_log")
    for file_index in range(FILE_COUNT):
        user_id, ts = file_index % 7, at("2024-01-25") + minutes(file_index)
        arrived_at = ts + minutes(3000 if file_index % 50 == 0 else 1)
        append_input_files(
            data_dir,
            feed_actions=[
                view(user_id, ts),
                like(user_id, ts, post_id=file_index % 3, arrived_at=arrived_at),
            ],
        )
    return append_input_files(
        data_dir,
        message_actions=[message(user_id, user_id + 1) for user_id in range(7)],
    )


def get_next_stage_id(spark):
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    spark.range(1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = context.statusTracker().getJobIdsForGroup(job_group_id)
    return context.statusTracker().getJobInfo(job_id).stageIds[0]


def test_shuffle_partitions_scale_beyond_session_setting(spark):
    keys_df = spark.range(3_000_000, numPartitions=20).select(
        F.xxhash64("id").alias("key")
    )
    with bounded_tasks(spark, keys_df, shuffle_bytes=1 << 20):
        partition_sizes = (
            keys_df.repartition("key").groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(row_count for _, row_count in partition_sizes) < 200_000


def test_session_config_is_restored_after_overlapping_contexts_and_failure(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(SimulatedCrash), ExitStack() as outer_stack:
        outer_stack.enter_context(bounded_tasks(session))
        with bounded_tasks(session):
            outer_stack.close()
            assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(SCAN_BYTES)
            raise SimulatedCrash
    assert session.conf.getAll == original_conf


def test_lower_session_max_partition_bytes_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_SETTING, "1m")
    with bounded_tasks(session):
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(1 << 20)
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == "1m"
