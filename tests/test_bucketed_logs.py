"""Tests that jobs on bucketed catalog tables return the same results without shuffling by user."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from appgauge.catalog import JOBS
from appgauge.plans.ingest import bucketing
from appgauge.plans.ingest.bucketing import log_bucketing
from appgauge.plans.reports.activity import user_day_activity
from appgauge.sources.by_user import read_user_logs
from appgauge.sources.logs import read_feed
from tests.support import (
    assert_results_equal,
    list_data_files,
    append_input_files,
    message,
    values,
    view,
)


@pytest.fixture(scope="module")
def bucketed(spark, sample_dir):
    log_bucketing(spark, sample_dir, database="sample_logs", buckets=3)
    return "catalog:sample_logs"


def get_shuffle_keys(df, capsys):
    df.explain()
    exchanges = re.findall(r"Exchange (.*)", capsys.readouterr().out)
    return [re.findall(r"(\w+)#\d+", exchange) for exchange in exchanges]


def test_bot_account_is_excluded_from_buckets(spark, sample_dir, bucketed):
    top_user_id, row_count = (
        read_feed(spark, sample_dir)
        .groupBy("user_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
    )
    regular_df, heavy_df = (logs.feed for logs in read_user_logs(spark, bucketed))
    assert (
        heavy_df.filter(F.col("user_id") == top_user_id).count() == row_count
        and regular_df.count() > 3 * heavy_df.count()
    )


def test_single_day_reload_preserves_other_partitions_in_new_database(
    spark, inbox, output
):
    append_input_files(
        inbox,
        feed_actions=[view(user, "2024-01-24") for user in range(40)] + [view(1)] * 2,
    )
    assert values(
        log_bucketing(spark, str(inbox), output, database="first", buckets=2),
        "heavy_users",
    ) == [(0,), (1,)]
    other_day_files = {
        file
        for file in list_data_files(output)
        if file.parent.name == "event_date=2024-01-24"
    }

    data_dir = append_input_files(
        inbox,
        feed_actions=[view(user) for user in range(2, 90)],
        message_actions=[message(1, 2)],
    )
    reloaded = log_bucketing(
        spark, data_dir, output, database="second", day=date(2024, 1, 25)
    )
    assert (
        values(reloaded) == [(date(2024, 1, 25), 90, 1, 1, 0, 0)]
        and other_day_files
        and other_day_files <= list_data_files(output)
    )
    assert_results_equal(
        user_day_activity(spark, "catalog:second"), user_day_activity(spark, data_dir)
    )


def test_long_history_scales_write_tasks_with_one_file_per_day_and_bucket(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(bucketing, "ROWS_PER_WRITER", 100)
    append_input_files(
        inbox,
        feed_actions=[
            view(user, f"2024-01-{day}") for day in range(10, 22) for user in range(100)
        ],
    )
    assert (
        values(log_bucketing(spark, str(inbox), output, buckets=2), "feed_rows")
        == [(100,)] * 12
    )
    files = list_data_files(f"{output}/logs_by_user/feed_by_user")
    rows_per_task = Counter()
    for file in files:
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert len(files) == 12 * 2 and max(rows_per_task.values()) < 150
