"""Tests that compaction uses one shuffle and bounded task sizes, regardless of date skew or duplicates."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from appgauge.plans.ingest import compaction
from appgauge.plans.ingest.compaction import feed_log_compaction, deduplicate_events
from appgauge.sinks.tables import PartitionedTable
from appgauge.sources.logs import read_feed
from appgauge.sources.schemas import FEED_EVENT_FIELDS
from tests.support import at, list_data_files, append_input_files, minutes, values, view


@pytest.mark.parametrize("day", [None, date(2024, 1, 25)])
def test_compaction_shuffles_and_sorts_once(
    spark, awkward_dir, output, monkeypatch, day
):
    plans = []
    original_writer = PartitionedTable._writer

    def capture_plan(table, df):
        sorted_df = df.sortWithinPartitions(table.partition_by, *table.sort_by)
        plans.append(sorted_df._jdf.queryExecution().executedPlan().toString())
        return original_writer(table, df)

    monkeypatch.setattr(PartitionedTable, "_writer", capture_plan)
    feed_log_compaction(spark, awkward_dir, output, day=day)
    assert [(plan.count("- Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 1)
    ]


def test_only_large_partitions_are_split_into_multiple_sorted_files(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 100)
    large_partition = [
        view(index % 7, at("2024-01-25") + minutes(400 - index)) for index in range(400)
    ]
    feed_log_compaction(
        spark,
        append_input_files(
            inbox,
            feed_actions=[
                *large_partition,
                view(1, "2024-01-24"),
                view(2, "2024-01-24"),
            ],
        ),
        output,
    )
    assert Counter(file.parent.name[-2:] for file in list_data_files(output)) == {
        "24": 1,
        "25": 4,
    }
    for file in list_data_files(output):
        timestamps = pq.ParquetFile(file).read()["ts"].to_pylist()
        assert timestamps == sorted(timestamps) and len(timestamps) < 130


def test_heavily_duplicated_event_is_preaggregated_before_repartitioning(
    spark, inbox, monkeypatch
):
    repartition_inputs = []
    original_repartition = compaction._deal_by_day
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        compaction,
        "_deal_by_day",
        lambda df, *args: repartition_inputs.append(df)
        or original_repartition(df, *args),
    )
    feed = [*[view(1)] * 500, view(2), *[view(3, "2024-01-25 03:00")] * 2]
    events = deduplicate_events(
        read_feed(spark, append_input_files(inbox, feed_actions=feed)),
        FEED_EVENT_FIELDS,
    )
    assert values(events, "user_id", "copies") == [(1, 500), (2, 1), (3, 2)]
    assert repartition_inputs[0].count() == 4


@pytest.mark.parametrize("rows_per_task", [compaction.ROWS_PER_TASK, 15])
def test_deduplication_matches_group_by_for_nulls_and_duplicates(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", rows_per_task)
    log = spark.sql(
        """SELECT timestamp_seconds(array(NULL, -1, 0, 86399, 86400)[id % 5]) ts, array(NULL, 1L)[id % 2] user_id,
                  array(NULL, '', 'view')[id % 3] action, timestamp_seconds(if(id % 7 > 2, 100 - id, NULL)) arrived_at
           FROM range(70)"""
    )
    key_columns = ("ts", "user_id", "action")
    expected = log.groupBy(*key_columns).agg(F.min("arrived_at"), F.count("*"))
    assert Counter(
        deduplicate_events(log, key_columns).drop("event_date").collect()
    ) == Counter(expected.collect())
    assert deduplicate_events(log.limit(0), key_columns).isEmpty()
