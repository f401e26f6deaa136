"""Anomaly detection over the full history, with variants for cases that the basic alert rule misses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import DAY
from appgauge.functions.counts import sums
from appgauge.functions.periods import bucket_start, minute_of_day, slot_number, utc_day
from appgauge.operators.audience import count_users
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    IQR_MULTIPLIER,
    is_outlier,
    with_iqr_bounds,
    with_rolling_iqr_bounds,
)
from appgauge.operators.reshape import by_dimension, by_metric
from appgauge.operators.spans import assign_span_ids
from appgauge.plans.alerts.metrics import (
    SERIES_KEY,
    bucket_counts,
    fill_empty_buckets,
    unpivot_metrics,
)
from appgauge.sizing import estimate_shuffle_partitions
from appgauge.sources.events import read_events

MONITORED_DIMENSIONS = ("os", "country", "source")
EPISODE_GAP = timedelta(minutes=30)


def metric_fence_history(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return every data point of the six metrics with its IQR bounds and anomaly flag."""
    points = unpivot_metrics(bucket_counts(read_events(spark, data_dir)))
    return with_rolling_iqr_bounds(
        points, SERIES_KEY, baseline_length, factor
    ).withColumn("is_anomaly", is_outlier())


def gap_filled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous and empty points after zero-filling missing buckets, so that outages are detected."""
    buckets = fill_empty_buckets(bucket_counts(read_events(spark, data_dir)))
    return (
        with_rolling_iqr_bounds(unpivot_metrics(buckets, ["events"]), SERIES_KEY)
        .withColumns({"is_anomaly": is_outlier(), "is_empty": F.col("events") == 0})
        .filter(F.col("is_anomaly") | F.col("is_empty"))
        .drop("events")
    )


def seasonal_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return points that are outliers relative to the same time of day on previous days."""
    seasonal_window = (
        Window.partitionBy(*SERIES_KEY, minute_of_day("period"))
        .orderBy(slot_number("period", DAY))
        .rangeBetween(-baseline_length, -1)
    )
    points = unpivot_metrics(bucket_counts(read_events(spark, data_dir)))
    return with_iqr_bounds(points, seasonal_window, baseline_length, factor).filter(
        is_outlier()
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, *, pause: timedelta = EPISODE_GAP
) -> DataFrame:
    """Merge each product's alerts that are at most `pause` apart, returning one row per episode."""
    alerts = metric_fence_history(spark, data_dir).filter("is_anomaly")
    return (
        assign_span_ids(alerts, ["product"], pause, "period", "period")
        .groupBy("product", "span")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("alerts"),
            F.count_if(F.col("value") < F.col("lower_border")).alias("alerts_below"),
            F.count_distinct("metric").alias("metrics"),
        )
        .drop("span")
    )


def segment_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = MONITORED_DIMENSIONS
) -> DataFrame:
    """Detect anomalies in event or user counts per operating system, country or source, which totals can mask."""
    events = read_events(spark, data_dir)
    # Co-locate each user's rows for a bucket, so deduplicating users per dimension needs no further shuffle.
    user_counts = (
        events.groupBy(
            "product", bucket_start().alias("period"), "user_id", *dimensions
        )
        .agg(*sums("events"))
        .repartition(
            estimate_shuffle_partitions(events), "product", "period", "user_id"
        )
    )
    segment_key = ["product", "dimension", "dimension_value"]
    segment_users = by_dimension(
        user_counts, dimensions, ["product", "period", "user_id", "events"]
    )
    buckets = count_users(
        segment_users.dropna(subset="dimension_value"),
        [*segment_key, "period"],
        ["events"],
    )
    points = by_metric(
        buckets, ["events", "active_users"], [*segment_key, "period"]
    ).select(*segment_key, "metric", "period", F.col("value").cast("double"))
    return with_rolling_iqr_bounds(points, [*segment_key, "metric"]).filter(
        is_outlier()
    )


def user_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a user's activity far exceeded their previous active days, a sign of account takeover."""
    daily_counts = (
        read_events(spark, data_dir)
        .groupBy("product", "user_id", utc_day().alias("day"))
        .agg(*sums("events"))
    )
    return (
        with_rolling_iqr_bounds(
            daily_counts, ["product", "user_id"], order="day", value="events"
        )
        .filter(F.col("events") > F.col("upper_border"))
        .drop("lower_border")
    )
