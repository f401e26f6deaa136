"""Monitored metrics. Only the first aggregation scans raw events; downstream steps process 96 rows per day."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL
from appgauge.functions.periods import bucket_start, format_hour_minute
from appgauge.functions.ratios import percent
from appgauge.operators.audience import count_users
from appgauge.operators.calendar import explode_periods
from appgauge.sources.events import (
    ACTIVITY_COUNTS,
    FEED,
    MESSENGER,
    PRODUCTS,
    feed_events,
    message_events,
)
from appgauge.sources.logs import read_feed, read_messages
from appgauge.workspace import materialize

SERIES_KEY = ("product", "metric")
BUCKET_COUNTS = ("events", *ACTIVITY_COUNTS)

# For each product, maps the published metric name to its source column in the bucket aggregates.
METRICS = {
    FEED: {
        "views": "views",
        "likes": "likes",
        "active_users": "active_users",
        "CTR": "ctr",
    },
    MESSENGER: {"Active_users": "active_users", "Messages": "messages"},
}


def bucket_ctr() -> Column:
    """Return the monitored click-through rate: likes as a percentage of views, unrounded."""
    return percent("likes", "views").alias("ctr")


def bucket_counts(events: DataFrame) -> DataFrame:
    """Compute exact distinct users and all counters per product and non-empty bucket. `period` is the bucket start."""
    return count_users(
        events.withColumn("period", bucket_start()),
        ["product", "period"],
        BUCKET_COUNTS,
    )


def fill_empty_buckets(
    buckets: DataFrame,
    first: Column | None = None,
    last: Column | None = None,
    interval: timedelta = BUCKET_INTERVAL,
) -> DataFrame:
    """Return a row for both products in every bucket from `first` to `last`, zero-filling missing buckets.

    The bounds default to the first and the last bucket in which either product has rows.
    """
    buckets = materialize(buckets)
    time_range = buckets.agg(
        (F.min("period") if first is None else first).alias("first"),
        (F.max("period") if last is None else last).alias("last"),
    )
    grid = explode_periods(time_range, F.col("first"), F.col("last"), interval).select(
        F.explode(F.lit(list(PRODUCTS))).alias("product"), "period"
    )
    return grid.join(buckets, ["product", "period"], "left").fillna(0)


def unpivot_metrics(
    buckets: DataFrame,
    keep_cols: Sequence[str] = (),
    metrics: Mapping[str, Mapping[str, str]] = METRICS,
) -> DataFrame:
    """Unpivot each bucket into one row per metric of its product, with `product`, `metric`, `period` and `value`."""

    def build_metric_array(product: str) -> Column:
        metric_structs = (
            F.struct(
                F.lit(name).alias("metric"), F.col(column).cast("double").alias("value")
            )
            for name, column in metrics[product].items()
        )
        return F.when(F.col("product") == product, F.array(*metric_structs))

    return (
        buckets.select("*", bucket_ctr())
        .select(
            "product",
            "period",
            *keep_cols,
            F.inline(F.coalesce(*map(build_metric_array, metrics)))
        )
        .select(*SERIES_KEY, "period", "value", *keep_cols)
    )


def select_feed_buckets(buckets: DataFrame) -> DataFrame:
    """Select the output columns for feed buckets."""
    return buckets.select(
        "period",
        format_hour_minute("period").alias("hm"),
        "views",
        "likes",
        "active_users",
        bucket_ctr(),
    )


def select_message_buckets(buckets: DataFrame) -> DataFrame:
    """Select the output columns for messenger buckets."""
    return buckets.select(
        "period", format_hour_minute("period").alias("hm"), "active_users", "messages"
    )


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed views, likes, active users and click-through rate per 15-minute bucket over the full history."""
    return select_feed_buckets(bucket_counts(feed_events(read_feed(spark, data_dir))))


def message_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senders and messages per 15-minute bucket over the full history."""
    return select_message_buckets(
        bucket_counts(message_events(read_messages(spark, data_dir)))
    )
