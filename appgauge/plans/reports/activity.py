"""Feed and messenger activity per feed user and day: the base table for the app reports.

The grain is one row per user, day, operating system, gender, country and source. The app reports
count these rows, so a user who switches devices during a day is counted twice.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE
from appgauge.functions.periods import month_start, utc_day
from appgauge.functions.ratios import ratio, round_half_even
from appgauge.operators.credit import credit_to_first
from appgauge.sources.by_user import read_user_logs
from appgauge.sources.events import is_like, is_view
from appgauge.sources.logs import days_before, read_logs

ACTIVITY_DIMENSIONS = ("os", "gender", "country", "source")
REPORT_DAYS = 15


def daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate activity by user, day and `ACTIVITY_DIMENSIONS`, excluding user-days with only messages.

    `views` and `likes` require a `post_id`. `views_per_user` and `likes_per_user` count actions with or
    without one, and are null instead of zero, so their means are per viewer and per liker. All of a
    user's messages for the day are attributed to their first row.
    """
    events = feed.withColumn("in_feed", F.lit(True)).unionByName(
        messages.select("ts", "user_id", F.lit(False).alias("in_feed")),
        allowMissingColumns=True,
    )
    has_post = F.col("post_id").isNotNull()
    counts = events.groupBy(
        utc_day().alias("day"), "user_id", "in_feed", *ACTIVITY_DIMENSIONS
    ).agg(
        F.count_if(is_view() & has_post).alias("views"),
        F.count_if(is_like() & has_post).alias("likes"),
        F.count_if(is_view()).alias("view_actions"),
        F.count_if(is_like()).alias("like_actions"),
        F.count_if(~F.col("in_feed")).alias("messages"),
    )
    order_by = [F.desc("in_feed"), *map(F.asc_nulls_last, ACTIVITY_DIMENSIONS)]
    activity = credit_to_first(
        counts, ["day", "user_id"], order_by, ["messages"]
    ).filter("in_feed")
    return activity.select(
        "day",
        month_start("day").alias("month"),
        "user_id",
        "country",
        "source",
        "views",
        "likes",
        round_half_even(ratio("likes", "views"), 2).alias("ctr"),
        F.nullifzero("view_actions").cast("double").alias("views_per_user"),
        F.nullifzero("like_actions").cast("double").alias("likes_per_user"),
        "messages",
        F.col("messages").cast("double").alias("messages_per_user"),
    )


def read_activity(
    spark: SparkSession,
    data_dir: str,
    time_filter: Callable[[DataFrame], DataFrame] = lambda log: log,
) -> DataFrame:
    """Read the logs and compute `daily_activity` for the rows selected by `time_filter`."""
    parts = read_user_logs(spark, data_dir, time_filter)
    return reduce(
        DataFrame.union, (daily_activity(part.feed, part.messages) for part in parts)
    )


def read_report_logs(
    spark: SparkSession, data_dir: str, run_date: date, days: int = REPORT_DAYS
) -> list[DataFrame]:
    """Read both logs for the app reporting window: the last `days` complete days before the run date."""
    return [days_before(log, run_date, days) for log in read_logs(spark, data_dir)]


def latest_feed_day(feed: DataFrame, run_date: date) -> date:
    """Return the app report date: the latest day with rows in `feed`, or the day before the run date if empty."""
    if days_before(feed, run_date).isEmpty():
        (latest_day,) = feed.agg(utc_day(F.max("ts"))).first()
        if latest_day:
            return latest_day
    return run_date - DAY


def user_day_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = REPORT_DAYS
) -> DataFrame:
    """Return feed and messenger activity per feed user and day, for the `days` days before the run date."""
    return read_activity(spark, data_dir, lambda log: days_before(log, run_date, days))
