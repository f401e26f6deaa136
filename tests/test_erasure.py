"""Tests that erasure removes dormant users, and no others, from every stored log file, even after an interruption."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from appgauge.operators import skew
from appgauge.plans.ingest import erasure
from appgauge.plans.ingest.erasure import dormant_user_erasure, get_log_table
from appgauge.sinks.switched import SwitchedTable
from tests.support import (
    list_data_files,
    append_input_files,
    message,
    to_records,
    stopping_at,
    values,
    view,
)

EXPECTED_ERASURE_REPORT = [
    ("Feednews", date(2023, 12, 20), 3, 2, 0, 0, 0, 0),
    ("Feednews", date(2023, 12, 28), 1, 1, 0, 1, 1, 0),
    ("Feednews", date(2024, 1, 25), 0, 0, 0, 1, 1, 0),
    ("Messages", date(2023, 12, 20), 1, 1, 0, 0, 0, 0),
    ("Messages", date(2023, 12, 29), 0, 0, 0, 1, 1, 0),
    ("Messages", date(2024, 1, 25), 0, 0, 2, 3, 1, 3),
]


@pytest.fixture
def data_dir(inbox):
    """Users 1 and 2 are dormant. User 3 was last active exactly at the cutoff, and user 9 is only a receiver."""
    feed = [
        *[view(1, "2023-12-20")] * 2,
        view(2, "2023-12-20"),
        view(1, "2023-12-28 23:59:59"),
        view(3, "2023-12-28"),
    ]
    messages = [
        message(2, 1, "2023-12-20"),
        message(3, 9, "2023-12-29"),
        *[message(4, 1)] * 2,
        message(4, None),
    ]
    return append_input_files(
        inbox, feed_actions=[*feed, view(4)], message_actions=messages
    )


def read_all_user_ids(folder):
    rows = (
        row
        for file in list_data_files(folder)
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return {
        row.get(column) for row in rows for column in ("user_id", "receiver_id")
    } - {None}


def test_erasure_is_complete_and_idempotent_and_preserves_input_and_other_partitions(
    spark, data_dir, output
):
    assert (
        values(dormant_user_erasure(spark, data_dir, output)) == EXPECTED_ERASURE_REPORT
    )
    assert read_all_user_ids(output) == {3, 4, 9} and read_all_user_ids(data_dir) == {
        1,
        2,
        3,
        4,
        9,
    }
    assert (
        len(
            list_data_files(
                f"{output}/stored_logs/feed_actions/_sides/event_date=2024-01-25"
            )
        )
        == 1
    )

    files_before = list_data_files(f"{output}/stored_logs")
    assert (
        values(dormant_user_erasure(spark, data_dir, output)) == EXPECTED_ERASURE_REPORT
    )
    assert set(
        values(
            dormant_user_erasure(spark, data_dir, output, idle_days=29), "rows_erased"
        )
    ) == {(0,)}
    assert list_data_files(f"{output}/stored_logs") == files_before
    dormant_user_erasure(spark, data_dir, output, run_date=date(2024, 1, 27))
    assert read_all_user_ids(output) == {4}


def test_resumed_erasure_clears_receiver_ids_of_already_deleted_users(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", 1)
    monkeypatch.setattr(
        "appgauge.plans.ingest.erasure.side_by_side",
        lambda _, steps: [step() for step in steps],
    )
    with stopping_at(SwitchedTable, "_switch", call=5):
        dormant_user_erasure(spark, data_dir, output)
    assert [
        get_log_table(spark, output, log).read().count()
        for log in ("feed_actions", "message_actions")
    ] == [2, 5]
    assert (
        values(dormant_user_erasure(spark, data_dir, output)) == EXPECTED_ERASURE_REPORT
    )
    assert read_all_user_ids(output) == {3, 4, 9}


def test_prunes_feed_partitions_after_cutoff_and_stores_each_partition_once(
    spark, data_dir, output, monkeypatch
):
    scanned_dates, original_plan = {}, erasure._plan

    def capture_dates(product, flagged_df):
        scanned_dates[product] = {day for (day,) in values(flagged_df, "event_date")}
        return original_plan(product, flagged_df)

    monkeypatch.setattr(erasure, "_plan", capture_dates)
    assert (
        values(dormant_user_erasure(spark, data_dir, output)) == EXPECTED_ERASURE_REPORT
    )
    assert scanned_dates["Feednews"] == {date(2023, 12, 20), date(2023, 12, 28)}
    stored_rows = [
        row
        for file in list_data_files(f"{output}/stored_logs")
        for row in to_records(pq.ParquetFile(file).read())
    ]
    assert sum(row["ts"] is not None for row in stored_rows) == sum(
        entry[5] for entry in EXPECTED_ERASURE_REPORT
    )


def test_hot_key_detection_runs_once_per_column(spark, data_dir, output, monkeypatch):
    columns, original_find = [], skew.HotKeys.find

    def capture_column(df, column, *args):
        columns.append(column)
        return original_find(df, column, *args)

    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew.HotKeys, "find", capture_column)
    assert (
        values(dormant_user_erasure(spark, data_dir, output)) == EXPECTED_ERASURE_REPORT
    )
    assert sorted(columns) == ["receiver_id", "user_id", "user_id"]


def test_new_report_omits_partitions_emptied_by_later_cutoff(spark, data_dir, output):
    dormant_user_erasure(spark, data_dir, output)
    report = dormant_user_erasure(spark, data_dir, output, idle_days=60)
    assert values(report) == [
        (*entry[:2], 0, 0, 0, *entry[5:])
        for entry in EXPECTED_ERASURE_REPORT
        if entry[5]
    ]
