"""Measure the impact of late-arriving data and automated accounts on the feed report's four metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, REPORT_DELAY
from appgauge.functions.counts import count_distinct_small_ints, sum_if, sums
from appgauge.functions.periods import (
    bucket_start,
    minute_of_day,
    shift_timestamp,
    utc_day,
)
from appgauge.plans.reports.feed import feed_ctr
from appgauge.sources.events import feed_events
from appgauge.sources.logs import read_feed


def feed_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's final feed metrics with those reported from rows that arrived before 11:00 the next day."""
    is_on_time = F.col("arrived_at") < shift_timestamp(
        bucket_start("ts", DAY), REPORT_DELAY
    )
    reported_counts = (
        sum_if(is_on_time, name) for name in ("events", "views", "likes")
    )
    return _compare_subset_to_total(
        read_feed(spark, data_dir), "reported", *reported_counts
    )


def automated_account_impact(
    spark: SparkSession, data_dir: str, *, sleepless_hours: int = 20
) -> DataFrame:
    """Compare daily feed metrics with and without accounts active in at least `sleepless_hours` hours of that day."""
    is_human = (
        count_distinct_small_ints((minute_of_day("ts") / 60).cast("int"))
        < sleepless_hours
    )
    human_counts = (
        F.when(is_human, F.sum(name)).otherwise(0)
        for name in ("events", "views", "likes")
    )
    return _compare_subset_to_total(read_feed(spark, data_dir), "human", *human_counts)


def _compare_subset_to_total(
    feed: DataFrame, prefix: str, events: Column, views: Column, likes: Column
) -> DataFrame:
    """Compute daily metrics for all rows and for a subset defined by aggregate expressions per user and day."""
    views_col = f"{prefix}_views"
    likes_col = f"{prefix}_likes"
    return (
        feed_events(feed)
        .groupBy(utc_day().alias("day"), "user_id")
        .agg(
            *sums("views", "likes"),
            (events > 0).alias("in_part"),
            views.alias(views_col),
            likes.alias(likes_col),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("dau"),
            F.count_if("in_part").alias(f"{prefix}_dau"),
            *sums("views", views_col, "likes", likes_col),
        )
        .withColumns(
            {"ctr": feed_ctr(), f"{prefix}_ctr": feed_ctr(likes_col, views_col)}
        )
    )
