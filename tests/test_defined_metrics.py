"""Tests that custom metrics are updated incrementally from new files and match a full recomputation."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from appgauge.operators.bitmaps import (
    bitmap_cardinality,
    singleton_bitmap,
    bitmap_union,
)
from appgauge.plans.alerts.custom import custom_metric_alerts
from appgauge.plans.alerts.defined import Product, refresh_metric_points
from appgauge.plans.alerts.sql import CUSTOM_METRIC_ALERTS_SQL
from appgauge.sinks import switched
from appgauge.sinks.outbox import Outbox, alert_key
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.logs import LOGS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    at,
    list_data_files,
    append_input_files,
    minutes,
    run_sql,
    stopping_at,
    unreadable,
    values,
    view,
)

USER_METRIC_DEFINITIONS = {
    "Feed": {
        "logs": ["feed_actions"],
        "distinct": {"users": "user_id"},
        "metrics": {"users": "users"},
    }
}


def make_views_per_bucket(counts, start):
    return [
        view(user, at(start) + minutes(15 * index))
        for index, count in enumerate(counts)
        for user in range(count)
    ]


def test_bitmap_distinct_count_is_exact_for_64_bit_ids(spark):
    ids = [
        None,
        -(2**63),
        -65,
        -64,
        -1,
        0,
        63,
        64,
        2**63 - 1,
        *range(1000, 1300),
        *range(-(2**62), 2**62, 2**55 + 1),
    ]
    bitmaps = spark.createDataFrame(
        [(value,) for value in ids * 2], "id long"
    ).withColumns(singleton_bitmap(F.col("id")))
    assert values(
        bitmaps.groupBy("word").agg(bitmap_union()).agg(bitmap_cardinality())
    ) == [(len(set(ids)) - 1,)]


def test_incremental_runs_read_only_new_files_and_match_full_run_despite_failure_and_compaction(
    spark, inbox, output
):
    tables = generate_edge_case_tables()
    processed_files = set()
    for batch in range(3):
        data_dir = append_input_files(
            inbox, **{log: tables[log][batch::3] for log in LOGS}
        )
        with unreadable(processed_files), mock.patch.object(
            switched, "MOST_APPENDS", 2
        ):
            if batch == 1:
                with stopping_at(SwitchedTable, "upsert"):
                    custom_metric_alerts(spark, data_dir, output)
            alerts = custom_metric_alerts(spark, data_dir, output)
        processed_files = list_data_files(inbox)
    assert_results_equal(alerts, run_sql(data_dir, CUSTOM_METRIC_ALERTS_SQL))
    published = values(Outbox(spark, output).read(), "period", "message_key", "text")
    assert published == values(alerts.select("period", alert_key(), "text"))

    files_before = list_data_files(output)
    with unreadable(processed_files):
        custom_metric_alerts(spark, data_dir, output)
    assert list_data_files(output) == files_before


def test_arbitrary_aggregates_recompute_only_affected_days_and_exclude_deleted_files(
    spark, inbox, output
):
    def refresh_points():
        return values(
            refresh_metric_points(spark, str(inbox), output, products),
            "metric",
            "period",
            "value",
        )

    products = [
        Product("Feed", **USER_METRIC_DEFINITIONS["Feed"]),
        Product("Ages", ["feed_actions"], {"middle": "median(age)"}),
    ]
    early_ts = at("2024-01-02")
    late_ts = at("2024-01-25 12:00")
    append_input_files(inbox, feed_actions=[view(1, early_ts)])
    other_day_files = list_data_files(inbox)
    append_input_files(inbox, feed_actions=[view(1, age=10)])
    points_before = refresh_points()
    append_input_files(inbox, feed_actions=[view(1, age=30), view(2, age=70)])
    with unreadable(other_day_files):
        assert refresh_points() == [
            ("middle", early_ts, 20),
            ("middle", late_ts, 30),
            ("users", early_ts, 1),
            ("users", late_ts, 2),
        ]
        max(list_data_files(inbox / "feed_actions.parquet")).unlink()
        assert refresh_points() == points_before


def test_poll_evaluates_last_complete_bucket_and_preserves_other_alerts(
    spark, inbox, output
):
    def append_and_poll(poll_time, *rows):
        data_dir = append_input_files(inbox, feed_actions=rows)
        clock = at(f"2024-01-26 {poll_time}")
        alerts = custom_metric_alerts(
            spark,
            data_dir,
            output,
            products=USER_METRIC_DEFINITIONS,
            poll=True,
            clock=clock,
        )
        published = values(Outbox(spark, output).read(), "period")
        return values(alerts, "value"), [f"{period:%H:%M}" for (period,) in published]

    assert append_and_poll(
        "11:14", *make_views_per_bucket([2, 2, 2, 2, 2, 9, 1], "2024-01-26 09:30")
    ) == ([(9,)], ["10:45"])
    assert append_and_poll("11:15") == ([(1,)], ["10:45", "11:00"])
    assert append_and_poll("11:20", view(1, "2024-01-26 11:00")) == ([], ["10:45"])


@pytest.mark.parametrize(
    "fault", [{"logs": ["incidents"]}, {"metrics": {}}, {"sums": {"users": "1"}}]
)
def test_rejects_invalid_definitions(fault):
    with pytest.raises(ValueError, match="Feed"):
        Product("Feed", **USER_METRIC_DEFINITIONS["Feed"] | fault)
