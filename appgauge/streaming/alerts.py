"""Alert on metric outliers and product outages as time buckets close.

Each micro-batch evaluates its buckets against a small state from the previous batch: each metric's recent points and
each product's last activity. It never rereads earlier buckets, no matter how long a product has been inactive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL
from appgauge.functions.counts import sum_if
from appgauge.functions.periods import (
    seconds_between,
    shift_timestamp,
    utc_day,
    format_utc_timestamp,
)
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    IQR_MULTIPLIER,
    is_outlier,
    with_rolling_iqr_bounds,
)
from appgauge.operators.ranking import top_n_per_group
from appgauge.plans.alerts.metrics import SERIES_KEY, unpivot_metrics
from appgauge.plans.alerts.poll import (
    CHART_POINTS,
    CHART_SCHEMA,
    sync_alerts,
    with_charts,
)
from appgauge.sinks.outbox import Outbox
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.events import PRODUCTS
from appgauge.streaming.closing import GRACE, NO_LAG, ClosedBucketBatch, close_buckets
from appgauge.streaming.journal import BatchPartitionedTable
from appgauge.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_dir,
)

ALERTS_SCHEMA = "product string, metric string, period timestamp, value double, lower_border double, upper_border double, day date"
OUTAGES_SCHEMA = (
    "product string, first_period timestamp, last_period timestamp, silent_buckets bigint, other_events bigint, "
    "recovered boolean, day date"
)
_RECENT_POINTS_SCHEMA = "product string, metric string, recent array<struct<period: timestamp, value: double>>"
_LAST_ACTIVITY_SCHEMA = "product string, last_heard timestamp, other_events bigint"


def collect_recent_points(points: DataFrame, count: int) -> DataFrame:
    """Collect the latest `count` points of each metric into the sorted array `recent`."""
    latest = top_n_per_group(points, SERIES_KEY, [F.desc("period")], count)
    return latest.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("period", "value"))).alias("recent")
    )


def stream_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace: timedelta = GRACE,
    max_lag: timedelta = NO_LAG,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
    every: str | None = None,
) -> DataFrame:
    """Evaluate each bucket of both products once, as it closes, and publish each outlier with its chart data.

    Buckets wait for a log whose files land up to `max_lag` behind the other's, to avoid evaluating incomplete data.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dir = f"{output_dir}/live_alerts"
    alerts = BatchPartitionedTable(spark, f"{job_dir}/alerts", ALERTS_SCHEMA)
    outbox = Outbox(spark, output_dir)

    def process_batch(batch: ClosedBucketBatch) -> None:
        history = batch.carried(_RECENT_POINTS_SCHEMA).select(
            *SERIES_KEY, F.inline("recent")
        )
        points = with_rolling_iqr_bounds(
            history.union(unpivot_metrics(batch.buckets)),
            SERIES_KEY,
            baseline_length,
            factor,
        )
        is_new_outlier = (F.col("period") >= batch.start) & is_outlier()
        evaluated, metrics = materialize_with_metrics(
            with_charts(points), alerts=F.count_if(is_new_outlier)
        )
        batch.carry(collect_recent_points(evaluated, baseline_length + CHART_POINTS))
        if metrics["alerts"]:
            outliers = evaluated.filter(is_new_outlier)
            alerts.add(
                outliers.drop("points").withColumn("day", utc_day("period")),
                batch.batch_id,
            )
            sync_alerts(outbox, outliers, f"batch-{batch.batch_id}")

    close_buckets(
        spark, data_dir, job_dir, PRODUCTS, grace, every, process_batch, max_lag
    )
    return alerts.read().drop("day")


def stream_alert_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_lag: timedelta = NO_LAG,
    every: str | None = None,
) -> DataFrame:
    """Run `stream_metric_alerts` and return each alert's chart data, read back from the outbox."""
    output_dir = resolve_output_dir(spark, output_dir)
    alerts = stream_metric_alerts(
        spark, data_dir, output_dir, max_lag=max_lag, every=every
    )
    charts = Outbox(spark, output_dir).charts("alert", CHART_SCHEMA).drop("chart")
    return charts.join(
        alerts.withColumnRenamed("period", "alert_period"),
        [*SERIES_KEY, "alert_period"],
        "left_semi",
    )


def compute_activity_gaps(buckets: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return each product's active buckets (`last_heard`), the next one (`resumed`), and the `other_events` in between.

    `previous_state` holds each product's last active bucket before `buckets`, with the other product's events since.
    """
    product_window = Window.partitionBy("product").orderBy("period")
    period = F.col("period")
    product_pairs = buckets.select(
        F.explode(F.lit(list(PRODUCTS))).alias("watched"), "product", "period", "events"
    )
    is_same_product = F.col("product") == F.col("watched")
    return (
        previous_state.select(
            "product",
            F.col("last_heard").alias("period"),
            F.lit(True).alias("is_own"),
            "other_events",
        )
        .union(
            product_pairs.select(
                "watched",
                "period",
                is_same_product,
                F.when(is_same_product, 0).otherwise(F.col("events")),
            )
        )
        .withColumn(
            "last_heard", F.max(F.when(F.col("is_own"), period)).over(product_window)
        )
        .dropna(subset="last_heard")
        .groupBy("product", "last_heard")
        .agg(
            sum_if(
                F.col("is_own") | (period > F.col("last_heard")), "other_events"
            ).alias("other_events")
        )
        .withColumn(
            "resumed",
            F.lead("last_heard").over(
                Window.partitionBy("product").orderBy("last_heard")
            ),
        )
    )


def detect_outages(activity_gaps: DataFrame, end: Column) -> DataFrame:
    """Return each run of empty buckets in the output of `compute_activity_gaps`. Ongoing outages extend to `end`."""
    gap_start = shift_timestamp("last_heard", BUCKET_INTERVAL)
    gap_end = F.coalesce("resumed", end)
    return activity_gaps.select(
        "product",
        gap_start.alias("first_period"),
        shift_timestamp(gap_end, -BUCKET_INTERVAL).alias("last_period"),
        (seconds_between(gap_start, gap_end) / BUCKET_INTERVAL.total_seconds())
        .cast("long")
        .alias("silent_buckets"),
        "other_events",
        F.isnotnull("resumed").alias("recovered"),
    ).filter(F.col("silent_buckets") > 0)


def stream_outage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace: timedelta = GRACE,
    max_lag: timedelta = NO_LAG,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of product outages, and alert once per outage when its first empty bucket closes.

    Arrivals from either product advance the watermark. `other_events` shows whether the other product stayed active.
    A log whose files land up to `max_lag` behind the other's is not treated as an outage.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dir = f"{output_dir}/live_outages"
    table = SwitchedTable(spark, f"{job_dir}/outages", OUTAGES_SCHEMA, "day")
    outbox = Outbox(spark, output_dir)

    def process_batch(batch: ClosedBucketBatch) -> None:
        activity_gaps = compute_activity_gaps(
            batch.buckets, batch.carried(_LAST_ACTIVITY_SCHEMA)
        )
        batch.carry(activity_gaps.filter(F.isnull("resumed")).drop("resumed"))
        outages = detect_outages(activity_gaps, batch.end)
        updates, count = materialize_with_count(
            outages.filter(
                shift_timestamp("last_period", BUCKET_INTERVAL) >= batch.start
            )
        )
        if count:
            table.upsert(
                updates.withColumn("day", utc_day("first_period")),
                ["product", "first_period"],
            )
            new_outages = updates.filter(
                F.col("first_period") >= batch.start
            ).withColumnRenamed("first_period", "period")
            text = F.format_string(
                "Alert for %s: no events since %s",
                "product",
                format_utc_timestamp("period"),
            )
            outbox.publish_alerts(
                "outage",
                new_outages.withColumns({"metric": F.lit("outage"), "text": text}),
            )

    table.create_if_absent()
    close_buckets(
        spark, data_dir, job_dir, PRODUCTS, grace, every, process_batch, max_lag
    )
    return table.read().drop("day")
