"""Tests for IQR alerting against hand-computed series and for publishing alerts to the outbox."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from appgauge.operators.fences import is_outlier, with_rolling_iqr_bounds
from appgauge.operators.ranking import first_per_group
from appgauge.plans.alerts.custom import custom_metric_alerts
from appgauge.plans.alerts.poll import alert_chart_data, current_alerts, metric_alerts
from appgauge.plans.alerts.replay import alert_poll_replay
from appgauge.sinks.outbox import Outbox
from tests.support import at, append_input_files, like, message, minutes, values, view

POINTS = "product string, metric string, period timestamp, value double"
START = at("2024-01-26 09:45")

# Each case is a series, then the expected lower bound, upper bound, outlier flag and deviation (%) of its last point.
CASES = {
    "above": ([10, 12, 11, 13, 14, 30], 5, 19, True, 57.89),
    "on the border": ([10, 12, 11, 13, 14, 19], 5, 19, False, None),
    "below": ([10, 12, 11, 13, 14, 4], 5, 19, True, -20.0),
    "null value": ([10, 12, 11, 13, 14, None], 5, 19, False, None),
    "flat baseline": ([5, 5, 5, 5, 5, 6], 5, 5, True, 20.0),
    "border of zero": ([0, 0, 0, 0, 0, 1], 0, 0, True, None),
    "short baseline": ([10, 12, 11, 13, 99], None, None, False, None),
    "null in the baseline": ([10, 12, None, 13, 14, 99], None, None, False, None),
}


def make_bucket_events(counts, make_event, start=START):
    return [
        make_event(start + minutes(15 * index))
        for index, count in enumerate(counts)
        for _ in range(count)
    ]


def test_iqr_bounds_outlier_flags_and_deviations(spark):
    rows = [
        (
            "Feednews",
            name,
            START + minutes(15 * index),
            None if value is None else float(value),
        )
        for name, (series, *_) in CASES.items()
        for index, value in enumerate(series)
    ]
    points = with_rolling_iqr_bounds(spark.createDataFrame(rows, POINTS), ["metric"])
    latest_points = first_per_group(points, ["metric"], [F.desc("period")]).withColumn(
        "verdict", is_outlier()
    )
    assert values(
        latest_points, "metric", "lower_border", "upper_border", "verdict"
    ) == sorted((name, *case[1:4]) for name, case in CASES.items())
    assert values(current_alerts(points), "metric", "deviation_pct") == sorted(
        (name, case[4]) for name, case in CASES.items() if case[3]
    )


@pytest.mark.parametrize("length", [1, 4, 7])
def test_quartiles_are_interpolated_for_custom_window_lengths(spark, length):
    series = pd.Series([float(index * 37 % 23) for index in range(30)])
    points = spark.createDataFrame(
        list(series.items()), "period int, value double"
    ).withColumn("metric", F.lit("x"))
    q1, q3 = (series.shift().rolling(length).quantile(q) for q in (0.25, 0.75))
    upper_bounds = values(
        with_rolling_iqr_bounds(points, ["metric"], length, 1.5).dropna(),
        "period",
        "upper_border",
    )
    assert upper_bounds == list((q3 + 1.5 * (q3 - q1)).dropna().items())


def test_retries_and_later_polls_do_not_duplicate_or_remove_alerts(
    spark, inbox, output
):
    append_input_files(
        inbox,
        feed_actions=make_bucket_events([2, 2, 2, 2, 2, 9, 2], lambda ts: view(1, ts)),
        message_actions=make_bucket_events(
            [4, 4, 4, 4, 4, 1], lambda ts: message(1, 2, ts)
        ),
    )
    clocks = [
        at(f"2024-01-26 {poll_time}") for poll_time in ("11:20", "11:25", "11:30")
    ]
    poll_results = [
        metric_alerts(spark, str(inbox), output, clock=clock) for clock in clocks
    ]
    assert [alerts.count() for alerts in poll_results] == [2, 2, 1]
    published = values(Outbox(spark, output).read(), "message_key", "period", "text")
    period = at("2024-01-26 11:00")
    assert [row[:2] for row in published] == [
        ("Feednews_views", period),
        ("Messages_Messages", period),
    ]
    assert published[0][2].splitlines() == [
        "Alert for Feednews: the metric views is outside its recent range",
        "Bucket: 2024-01-26 11:00 UTC",
        "Current value: 9",
        "Expected: 2 to 2",
        "Deviation: 350%",
    ]


def test_total_outage_is_detected_only_with_fill_gaps(spark, inbox):
    data_dir = append_input_files(
        inbox, message_actions=make_bucket_events([4] * 5, lambda ts: message(1, 2, ts))
    )
    assert metric_alerts(spark, data_dir).isEmpty()
    alerts = metric_alerts(spark, data_dir, fill_gaps=True)
    assert values(alerts, "metric", "value") == [
        ("Active_users", 0.0),
        ("Messages", 0.0),
    ]


def test_chart_includes_all_points_of_short_series(spark, inbox):
    append_input_files(
        inbox,
        message_actions=make_bucket_events(
            [1] * 19 + [5], lambda ts: message(1, 2, ts), at("2024-01-26")
        ),
    )
    assert values(alert_chart_data(spark, str(inbox)), "metric") == [("Messages",)] * 20


def test_late_arriving_row_does_not_change_earlier_poll_results(spark, inbox):
    on_time = make_bucket_events([2, 2, 2, 2, 2, 1], lambda ts: message(1, 2, ts))
    append_input_files(
        inbox,
        message_actions=[
            *on_time,
            message(1, 2, "2024-01-26 11:05", arrived_at="2024-01-26 11:30"),
        ],
    )
    replay = alert_poll_replay(spark, str(inbox))
    assert values(replay, "poll_at", "value") == [
        (at("2024-01-26 11:15"), 1.0),
        (at("2024-01-26 11:30"), 1.0),
    ]


def test_rerun_retracts_stale_alerts_even_if_outbox_becomes_empty(spark, inbox, output):
    def append_and_poll(**tables):
        metric_alerts(spark, append_input_files(inbox, **tables), output)
        return values(Outbox(spark, output).read(), "message_key")

    counts = [2, 2, 2, 2, 2, 1]
    last_bucket = "2024-01-26 11:00"
    feed = make_bucket_events(counts, lambda ts: view(1, ts))
    messages = make_bucket_events(counts, lambda ts: message(1, 2, ts))
    assert append_and_poll(feed_actions=feed, message_actions=messages) == [
        ("Feednews_views",),
        ("Messages_Messages",),
    ]
    assert append_and_poll(feed_actions=[view(1, last_bucket)]) == [
        ("Messages_Messages",)
    ]
    assert append_and_poll(message_actions=[message(1, 2, last_bucket)]) == []


def test_each_alert_keeps_its_own_time_ordered_chart_across_reruns(
    spark, inbox, output
):
    start = START - minutes(15)
    append_input_files(
        inbox,
        message_actions=make_bucket_events(
            [2, 3, 2, 3, 2, 9], lambda ts: message(1, 2, ts), start
        )[::-1],
    )
    metric_alerts(spark, str(inbox), output)
    metric_alerts(
        spark,
        append_input_files(
            inbox, message_actions=[message(1, 2, "2024-01-26 11:00")] * 20
        ),
        output,
    )
    charts = [
        pq.read_table(folder, filters=[("chart", "=", chart)])["value"].to_pylist()
        for _, folder, chart in values(
            Outbox(spark, output).links(), "period", "folder", "chart"
        )
    ]
    assert charts == [[2, 3, 2, 3, 2, 9], [2, 3, 2, 3, 2, 9, 20]]


def test_custom_metric_alert_is_published_once_alongside_builtin_alerts(
    spark, inbox, output
):
    append_input_files(
        inbox,
        feed_actions=[
            *make_bucket_events([1] * 6, lambda ts: like(1, ts)),
            like(1, "2024-01-26 11:00", age=70),
        ],
    )
    products = {
        "Feednews": {
            "logs": ["feed_actions"],
            "metrics": {"oldest": "max(age)", "youngest": "min(age)"},
        }
    }
    for _ in range(2):
        alerts = custom_metric_alerts(spark, str(inbox), output, products=products)
        metric_alerts(spark, str(inbox), output)
    assert values(alerts, "metric", "value", "upper_border") == [("oldest", 70.0, 20.0)]
    assert values(Outbox(spark, output).read(), "message_key") == [
        ("Feednews_likes",),
        ("Feednews_oldest",),
    ]
