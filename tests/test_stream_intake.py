"""Tests that streams ingest every valid file and fail with the file name when a required column is missing."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from appgauge.streaming.audience import stream_approx_active_users
from appgauge.streaming.behaviour import stream_feed_sessions, stream_view_conversion
from appgauge.streaming.closing import stream_closed_message_buckets
from appgauge.streaming.ingest import stream_message_dedup, stream_message_tsv_ingest
from tests.support import (
    at,
    list_data_files,
    append_input_files,
    like,
    message,
    values,
    view,
)


def make_input_batch(user_id: int, ts: str = "2024-01-25 12:00") -> dict:
    export = {
        "export_id": user_id,
        "fetched_at": at(ts),
        "body": f"time\tuser_id\treciever_id\n{ts}:00\t{user_id}\t9\n",
    }
    feed = [view(user_id, ts), like(user_id, ts)]
    messages = [message(user_id, 9, ts)]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "message_exports": [export],
    }


def get_latest_file(inbox: Path, table: str) -> Path:
    return max(list_data_files(inbox / f"{table}.parquet"))


def test_stream_accepts_nulls_extreme_values_and_missing_unused_column(
    spark, inbox, output
):
    data_dir = append_input_files(
        inbox, feed_actions=[view(2**63 - 1, action=None), view(-(2**63))]
    )
    file = get_latest_file(inbox, "feed_actions")
    pq.write_table(pq.read_table(file).drop_columns("country"), file)
    sessions_df = stream_feed_sessions(spark, data_dir, output)
    assert values(sessions_df, "user_id", "events", "views") == [
        (-(2**63), 1, 1),
        (2**63 - 1, 1, 0),
    ]
