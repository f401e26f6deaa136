"""Streaming tests covering incremental input, restarts, batch replays and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from appgauge.catalog import JOBS_BY_DOMAIN
from appgauge.session import side_by_side
from appgauge.sinks import switched
from appgauge.sinks.outbox import Outbox
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources import logs
from appgauge.streaming.alerts import (
    stream_alert_attachments,
    stream_metric_alerts,
    stream_outage_alerts,
)
from appgauge.streaming.behaviour import (
    SESSIONS_SCHEMA,
    stream_feed_sessions,
    stream_view_conversion,
)
from appgauge.streaming.closing import stream_closed_message_buckets
from appgauge.streaming.ingest import stream_message_dedup, stream_message_tsv_ingest
from appgauge.streaming.sql import EXACT_HOURLY_USERS_SQL
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_estimates_within_tolerance,
    at,
    list_data_files,
    delete_last_commits,
    append_input_files,
    like,
    message,
    minutes,
    run_sql,
    stopping_at,
    values,
    view,
)

ARRIVAL_TIME_COLUMNS = {
    "feed_actions": "arrived_at",
    "message_actions": "arrived_at",
    "message_exports": "fetched_at",
}
BATCH_BOUNDARIES = [
    "2023-01-01",
    "2024-01-03 00:10",
    "2024-01-26 05:20",
    "2024-01-26 11:05",
    "2025-01-01",
]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Ingest the edge-case tables in four batches and return the output directory and each streaming job's result."""
    inbox = tmp_path_factory.mktemp("inbox")
    output = str(tmp_path_factory.mktemp("streams"))
    tables = generate_edge_case_tables()
    jobs = JOBS_BY_DOMAIN["Streaming"]
    # stream_alert_attachments runs another job's stream, so it needs its own checkpoint to run concurrently.
    output_dirs = {
        job: f"{output}/charts" if job is stream_alert_attachments else output
        for job in jobs
    }
    for start, end in pairwise(map(at, BATCH_BOUNDARIES)):
        delete_last_commits(output)
        batch = {
            name: [row for row in tables[name] if start <= row[column] < end]
            for name, column in ARRIVAL_TIME_COLUMNS.items()
        }
        data_dir = append_input_files(inbox, **batch)
        results = side_by_side(
            spark, [partial(job, spark, data_dir, output_dirs[job]) for job in jobs]
        )
    return output, {job.__name__: result for job, result in zip(jobs, results)}


def test_approx_active_users_stay_within_tolerance_across_batches_and_replays(
    delivered, awkward_dir
):
    _, tables = delivered
    assert_estimates_within_tolerance(
        tables["stream_approx_active_users"],
        run_sql(awkward_dir, EXACT_HOURLY_USERS_SQL),
    )


def test_alerts_are_published_to_outbox_exactly_once(spark, delivered):
    output, tables = delivered
    alerts_df = tables["stream_metric_alerts"].selectExpr(
        "period", "concat(product, '_', metric)"
    )
    outages_df = tables["stream_outage_alerts"].selectExpr(
        "first_period", "concat(product, '_outage')"
    )
    assert not alerts_df.isEmpty() and not outages_df.isEmpty()
    assert values(Outbox(spark, output).read(), "period", "message_key") == values(
        alerts_df.union(outages_df)
    )


def test_bucket_closes_exactly_when_arrival_time_reaches_end_plus_grace_period(
    spark, inbox, output
):
    def process_batch(*messages):
        buckets_df = stream_closed_message_buckets(
            spark, append_input_files(inbox, message_actions=messages), output
        )
        return values(buckets_df, "hm", "active_users")

    just_before_close = "2024-01-25 12:24:59.999999"
    close_time = "2024-01-25 12:25"
    assert (
        process_batch(
            message(1, 9, arrived_at=just_before_close),
            message(5, 9, "2024-01-27", arrived_at=just_before_close),
        )
        == []
    )
    assert process_batch(
        message(2, 9, arrived_at=just_before_close),
        message(3, 9, arrived_at=close_time),
    ) == [("12:00", 2)]
    assert values(
        spark.read.parquet(f"{output}/closed_message_buckets/late_rows"), "user_id"
    ) == [(3,)]
    assert process_batch(message(4, 9, arrived_at=just_before_close)) == [("12:00", 2)]
    assert values(
        spark.read.parquet(f"{output}/closed_message_buckets/late_rows"), "user_id"
    ) == [(3,), (4,)]


def test_far_future_event_stays_pending(spark, inbox, output):
    rows = [
        message(1, 9, "9999-01-01", arrived_at="2024-01-25 12:00"),
        message(2, 9),
        message(3, 9, "2024-01-25 13:00"),
    ]
    data_dir = append_input_files(inbox, message_actions=rows)
    assert values(
        stream_closed_message_buckets(spark, data_dir, output), "hm", "messages"
    ) == [("12:00", 1)]
    assert stream_metric_alerts(spark, data_dir, output).isEmpty()


def test_ongoing_outage_alerts_once_and_is_not_retracted_by_late_rows(
    spark, inbox, output
):
    def process_batch(feed_times, message_times):
        feed_timestamps, message_timestamps = (
            [f"2024-01-25 {hm}" for hm in times.split()]
            for times in (feed_times, message_times)
        )
        append_input_files(
            inbox,
            feed_actions=[view(1, ts) for ts in feed_timestamps],
            message_actions=[message(1, 2, ts) for ts in message_timestamps],
        )
        outages_df = stream_outage_alerts(spark, str(inbox), output)
        assert values(Outbox(spark, output).read(), "text") == [
            ("Alert for Messages: no events since 2024-01-25 12:15 UTC",)
        ]
        return values(outages_df, "silent_buckets", "other_events", "recovered")

    assert process_batch("12:00 12:15 12:20 12:40", "12:00") == [(1, 2, False)]
    assert process_batch("12:45 13:00 13:25", "12:20 13:00") == [(3, 4, True)]
    assert values(spark.read.parquet(f"{output}/live_outages/late_rows"), "ts") == [
        (at("2024-01-25 12:20"),)
    ]


@pytest.mark.parametrize(("max_lag", "expected"), [(0, [("Messages", 1.0)]), (30, [])])
def test_max_lag_keeps_buckets_open_for_lagging_source(
    spark, inbox, output, max_lag, expected
):
    timestamps = [
        at("2024-01-25 12:01") + minutes(15 * bucket + 4 * event_index)
        for bucket in range(10)
        for event_index in range(4)
    ]
    feed = [view(1, ts) for ts in timestamps]
    messages = [message(1, 2, ts) for ts in timestamps]
    for batch in (
        {"feed_actions": feed, "message_actions": messages[:-7]},
        {"message_actions": messages[-7:]},
    ):
        alerts_df = stream_metric_alerts(
            spark, append_input_files(inbox, **batch), output, max_lag=minutes(max_lag)
        )
    assert values(alerts_df, "metric", "value") == expected
    assert spark.read.parquet(f"{output}/live_alerts/buckets").count() == 2 * 9


def test_lagging_source_delays_outage_alert_by_at_most_max_lag(spark, inbox, output):
    def process_batch(hm):
        data_dir = append_input_files(inbox, feed_actions=[view(1, f"2024-01-25 {hm}")])
        return values(
            stream_outage_alerts(spark, data_dir, output, max_lag=minutes(30)),
            "product",
            "first_period",
        )

    append_input_files(inbox, message_actions=[message(1, 2)])
    assert process_batch("13:09") == []
    assert process_batch("13:10") == [("Messages", at("2024-01-25 12:15"))]


def get_shuffle_write_counts(spark):
    """Return shuffle write record counts by stage ID, as recorded by Spark's listener."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, jvm.java.util.ArrayList())
        .take(200)
    )
    stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


def test_appends_and_compaction_preserve_sessions(spark, inbox, output, monkeypatch):
    monkeypatch.setattr(switched, "MOST_APPENDS", 1)
    table = SwitchedTable(
        spark, f"{output}/live_feed_sessions/sessions", SESSIONS_SCHEMA, "end_day"
    )
    file_counts = []
    for hm in ("12:00", "13:00", "12:30"):
        sessions_df = stream_feed_sessions(
            spark,
            append_input_files(inbox, feed_actions=[view(1, f"2024-01-25 {hm}")]),
            output,
        )
        file_counts.append(len(table.read().inputFiles()))
    assert values(sessions_df, "events") == [(3,)] and file_counts == [1, 2, 2]


def test_alert_interrupted_by_crash_is_published_after_restart(spark, inbox, output):
    timestamps = [
        at("2024-01-25 23:00") + minutes(15 * index)
        for index in (0, 1, 2, 3, 4, 5, 5, 9)
    ]
    stream_metric_alerts(
        spark,
        append_input_files(
            inbox, message_actions=[message(1, 2, ts) for ts in timestamps[:5]]
        ),
        output,
    )
    with stopping_at(Outbox, "publish_alerts"):
        stream_metric_alerts(
            spark,
            append_input_files(
                inbox, message_actions=[message(1, 2, ts) for ts in timestamps[5:]]
            ),
            output,
        )
    assert values(
        stream_metric_alerts(spark, str(inbox), output), "period", "value"
    ) == [(timestamps[5], 2.0)]
    assert values(Outbox(spark, output).read(), "message_key") == [
        ("Messages_Messages",)
    ]


def test_late_event_merges_sessions_across_midnight_after_crash_and_replay(
    spark, inbox, output
):
    append_input_files(
        inbox, feed_actions=[view(1, "2024-01-24 23:20"), view(1, "2024-01-25 00:20")]
    )
    assert stream_feed_sessions(spark, str(inbox), output).count() == 2
    with stopping_at(SwitchedTable, "append"):
        stream_feed_sessions(
            spark,
            append_input_files(inbox, feed_actions=[like(1, "2024-01-24 23:50")]),
            output,
        )
    stream_feed_sessions(spark, str(inbox), output)
    delete_last_commits(output)
    sessions_df = stream_feed_sessions(spark, str(inbox), output)
    assert values(sessions_df) == [
        (1, at("2024-01-24 23:20"), at("2024-01-25 00:20"), 3, 2, 1)
    ]


def test_very_late_event_rewrites_only_affected_session_partitions(
    spark, inbox, output
):
    multi_day_session_views = [
        view(1, at("2024-01-10") + minutes(30 * index)) for index in range(5 * 48)
    ]
    stream_feed_sessions(
        spark,
        append_input_files(
            inbox, feed_actions=[*multi_day_session_views, view(2, "2024-01-12 12:00")]
        ),
        output,
    )
    unaffected_files = list_data_files(
        f"{output}/live_feed_sessions/sessions/_sides/end_day=2024-01-12"
    )
    sessions_df = stream_feed_sessions(
        spark,
        append_input_files(inbox, feed_actions=[like(1, "2024-01-10 12:10")]),
        output,
    )
    assert values(sessions_df, "user_id", "views", "likes") == [(1, 240, 1), (2, 1, 0)]
    assert unaffected_files and unaffected_files <= list_data_files(output)


def test_like_converts_previous_day_view_regardless_of_arrival_order(
    spark, inbox, output
):
    viewed_at = "2024-01-24 23:45"
    liked_at = "2024-01-25 00:15"
    for batch in (
        [view(1, viewed_at), like(2, liked_at), view(3, viewed_at)],
        [view(2, viewed_at)],
        [like(1, liked_at)],
    ):
        buckets_df = stream_view_conversion(
            spark, append_input_files(inbox, feed_actions=batch), output
        )
    assert values(buckets_df, "period", "views", "converted") == [(at(viewed_at), 3, 2)]


def test_rejected_message_exports_are_quarantined(spark, inbox, output):
    # These malformed exports are synthetic test data.
    bodies = [
        "time\tuser_id\n",
        "reciever_id\ttime\tuser_id\n2\t2024-01-25 12:00:00\t1\n\n2\tnoon\t1\n",
    ]
    exports = [
        {"export_id": index, "fetched_at": at("2024-01-26"), "body": body}
        for index, body in enumerate(bodies)
    ]
    messages_df = stream_message_tsv_ingest(
        spark, append_input_files(inbox, message_exports=exports), output
    )
    assert values(messages_df, "user_id", "receiver_id", "os") == [(1, 2, None)]
    quarantine_df = spark.read.parquet(f"{output}/exported_messages/quarantine")
    assert values(quarantine_df, "export_id", "line_no", "reason") == [
        (0, 1, "bad_header"),
        (1, 4, "bad_time"),
    ]


def test_running_stream_ingests_new_files(spark, inbox, output):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            output, f"clean_messages/checkpoints/main/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    append_input_files(inbox, message_actions=[message(1, 2)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_message_dedup, spark, str(inbox), output, every="200 milliseconds"
        )
        try:
            wait_for_batch(0)
            append_input_files(
                inbox,
                message_actions=[message(1, 2, arrived_at="2024-01-29"), message(2, 1)],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result(), "user_id") == [(1,), (2,)]
