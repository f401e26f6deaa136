"""Tests for the segment table: hand-calculated metrics, reruns, backfill and database sync."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from appgauge.plans.segments.flows import segment_message_flows
from appgauge.plans.segments.upkeep import deduplicate_segments, segment_table_repair
from appgauge.sources.logs import read_table
from tests.support import (
    assert_results_equal,
    at,
    append_input_files,
    like,
    message,
    values,
    view,
)


@pytest.fixture
def four_users(inbox):
    """Write input where users 1 and 2 use both products, 3 only sends messages, and 4 only views posts and receives messages."""
    profile_1 = {"gender": 0, "age": 20, "os": "iOS"}
    profile_2 = {"gender": 1, "age": 30, "os": "Android"}
    profile_3 = {"gender": 0, "age": 40, "os": "Android"}
    profile_4 = {"gender": 1, "age": 20, "os": "iOS"}
    return append_input_files(
        inbox,
        feed_actions=[
            *[view(1, **profile_1)] * 2,
            like(1, **profile_1),
            view(2, **profile_2),
            *[view(4, **profile_4)] * 3,
        ],
        message_actions=[
            *(message(1, receiver, **profile_1) for receiver in (2, 4)),
            *(message(2, receiver, **profile_2) for receiver in (1, 1)),
            message(3, 1, **profile_3),
        ],
    )


def test_receiver_segment_uses_latest_profile_as_of_event_date(spark, inbox):
    append_input_files(
        inbox,
        feed_actions=[
            view(2, "2024-01-22 23:00", age=30),
            view(2, "2024-01-24 23:00", age=31),
        ],
        message_actions=[message(1, 2, f"2024-01-{day}") for day in (21, 22, 23, 24)],
    )
    flows = values(
        segment_message_flows(spark, str(inbox), dimensions=["age"]),
        "event_date",
        "receiver_value",
    )
    assert [age for _, age in flows] == [None, "30", "30", "31"]


def test_segment_table_repair_is_idempotent(spark, awkward_dir, output):
    segment_table_repair(spark, awkward_dir, output)
    repaired_df = spark.read.parquet(f"{output}/segments_repaired")
    assert_results_equal(
        deduplicate_segments(repaired_df),
        repaired_df.withColumn("copies", F.lit(1).cast("long")),
    )
