"""Streaming feed sessionization and view-to-like conversion."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, HOUR
from appgauge.functions.periods import (
    bucket_start,
    shift_timestamp,
    slot_number,
    utc_day,
)
from appgauge.functions.ratios import percent
from appgauge.operators.asof import distinct_timestamps, asof_match_forward
from appgauge.operators.calendar import explode_range
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import broadcast_if_small
from appgauge.operators.spans import merge_sessions, build_partial_sessions
from appgauge.plans.behaviour.journeys import SESSION_GAP
from appgauge.sinks.switched import SwitchedTable
from appgauge.sizing import bounded_tasks
from appgauge.sources.events import feed_events, is_like, is_view
from appgauge.sources.logs import stream_table
from appgauge.streaming.journal import BatchPartitionedTable
from appgauge.streaming.runner import for_each_batch
from appgauge.workspace import materialize, resolve_output_dir

SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, events bigint, views bigint, likes bigint, "
    "is_current boolean, batch_id bigint, end_day date"
)
ACTIONS_SCHEMA = "ts timestamp, user_id bigint, post_id bigint, action string, day date"
CONVERSIONS_SCHEMA = (
    "period timestamp, views bigint, converted bigint, conversion_pct double, day date"
)

CONVERSION_WINDOW = timedelta(minutes=30)


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pause: timedelta = SESSION_GAP,
    every: str | None = None,
) -> DataFrame:
    """Sessionize the feed event stream, merging sessions when a late event fills the gap between them.

    The table stores session versions partitioned by end date; read it with `get_current_sessions`. Each batch merges
    its events only with nearby sessions of the users in that batch. It appends the new sessions and tombstones
    for the ones they supersede. A partition is compacted once it has accumulated many such changes.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_feed_sessions"
    table = SwitchedTable(
        spark, f"{job_dir}/sessions", SESSIONS_SCHEMA, "end_day", ("user_id",)
    )
    count_columns = ("events", "views", "likes")

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        def get_prior_versions(versions: DataFrame) -> DataFrame:
            return _get_latest_versions(versions.filter(F.col("batch_id") < batch_id))

        partial_sessions = materialize(
            build_partial_sessions(batch, ["user_id"], pause, count_columns)
        )
        affected_days = _find_affected_days(table, partial_sessions, pause)
        table.compact(affected_days, get_prior_versions)
        user_versions = table.read(affected_days).join(
            broadcast_if_small(partial_sessions.select("user_id").distinct()),
            "user_id",
            "left_semi",
        )
        existing_sessions = materialize(
            get_prior_versions(user_versions).select(*partial_sessions.columns)
        )
        merged_sessions = merge_sessions(
            existing_sessions.unionByName(partial_sessions),
            ["user_id"],
            pause,
            count_columns,
        )
        changes = (
            merged_sessions.withColumn("sign", F.lit(1))
            .unionByName(existing_sessions.withColumn("sign", F.lit(-1)))
            .groupBy(*partial_sessions.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )
        version_columns = {
            "is_current": F.col("sign") > 0,
            "batch_id": F.lit(batch_id),
            "end_day": utc_day("session_end"),
        }
        table.append(changes.withColumns(version_columns))

    events = feed_events(stream_table(spark, data_dir, "feed_actions")).select(
        "ts", "user_id", *count_columns
    )
    for_each_batch(events, job_dir, update_sessions, every)
    return get_current_sessions(table.read())


def get_current_sessions(versions: DataFrame) -> DataFrame:
    """Return the current sessions from the stored versions, without the versioning columns."""
    return _get_latest_versions(versions).drop("is_current", "batch_id", "end_day")


def compute_view_conversions(
    actions: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Count distinct views per 15-minute bucket, and how many the viewer followed with a like within `window`."""
    join_keys = ["user_id", "post_id"]
    views = asof_match_forward(
        distinct_timestamps(
            actions, join_keys, is_probe=is_view(), is_target=is_like()
        ),
        join_keys,
        window,
    )
    return (
        views.groupBy(bucket_start().alias("period"))
        .agg(F.count("*").alias("views"), F.count("matched_ts").alias("converted"))
        .withColumn("conversion_pct", percent("converted", "views"))
    )


def stream_view_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: timedelta = CONVERSION_WINDOW,
    greatest_lag: timedelta = HOUR,
    every: str | None = None,
) -> DataFrame:
    """Monitor the true click-through rate, attributing each like to the bucket of its view.

    Rows that arrive more than `greatest_lag` late are dropped, so a batch can change only the buckets
    of the last hour or two. Those are recomputed and upserted. A stream-stream join would delay
    the newest buckets until later events arrived.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_view_conversion"
    actions_table = BatchPartitionedTable(spark, f"{job_dir}/journal", ACTIONS_SCHEMA)
    conversions_table = SwitchedTable(
        spark, f"{job_dir}/buckets", CONVERSIONS_SCHEMA, "day"
    )

    def upsert_conversions(batch: DataFrame, batch_id: int) -> None:
        first_affected_bucket = F.min(
            F.unix_seconds(bucket_start(shift_timestamp("ts", -window)))
        )
        write_metrics = actions_table.add(
            batch, batch_id, regroup=False, since=first_affected_bucket
        )
        if not write_metrics["days"]:
            return
        since = datetime.fromtimestamp(write_metrics["since"], timezone.utc)
        actions = actions_table.read(
            day for day in actions_table.days() if day >= since.date()
        )
        buckets = compute_view_conversions(actions.filter(F.col("ts") >= since), window)
        with bounded_tasks(spark, actions):
            conversions_table.upsert(
                buckets.withColumn("day", utc_day("period")), ["period"]
            )

    is_on_time = F.col("arrived_at") <= shift_timestamp("ts", greatest_lag)
    is_valid = F.col("post_id").isNotNull() & (is_view() | is_like())
    feed = stream_table(spark, data_dir, "feed_actions").filter(is_on_time & is_valid)
    feed = feed.select("ts", "user_id", "post_id", "action", utc_day().alias("day"))
    with bounded_tasks(spark):
        for_each_batch(feed, job_dir, upsert_conversions, every)
    return conversions_table.read().drop("day")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each session's latest version unless it is a tombstone. Duplicates from a replayed batch have no effect."""
    newest_first = [F.desc("batch_id"), F.desc("is_current")]
    return first_per_group(
        versions, ["user_id", "session_start", "session_end"], newest_first
    ).filter("is_current")


def _find_affected_days(
    table: SwitchedTable, partial_sessions: DataFrame, pause: timedelta
) -> list[date]:
    """Return the days within `pause` of any partial session, plus later partitions with a session overlapping them."""
    first_day = slot_number(shift_timestamp("session_start", -pause), DAY)
    last_day = slot_number(shift_timestamp("session_end", pause), DAY)
    days_df = explode_range(partial_sessions, "number", first_day, last_day).select(
        F.date_from_unix_date(F.col("number").cast("int"))
    )
    nearby_days = {day for (day,) in days_df.distinct().collect()}
    later_versions = table.read(
        day
        for day in table.days()
        if day not in nearby_days and day > min(nearby_days, default=day)
    )
    date_ranges = (
        later_versions.groupBy("end_day").agg(utc_day(F.min("session_start"))).collect()
    )
    return sorted(
        nearby_days
        | {
            end
            for end, start in date_ranges
            if any(start <= day <= end for day in nearby_days)
        }
    )
