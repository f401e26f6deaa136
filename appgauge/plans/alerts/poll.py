"""The 15-minute alert poll: check each metric's latest completed bucket and publish alerts for outliers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_CLOCK,
    start_of_day,
    current_bucket_start,
)
from appgauge.functions.periods import format_hour_minute, format_utc_timestamp
from appgauge.functions.ratios import ratio, round_half_even
from appgauge.functions.text import format_labelled_lines, number_label, percent_label
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    IQR_MULTIPLIER,
    is_outlier,
    with_rolling_iqr_bounds,
)
from appgauge.operators.ranking import first_per_group
from appgauge.plans.alerts.metrics import (
    SERIES_KEY,
    bucket_counts,
    fill_empty_buckets,
    unpivot_metrics,
)
from appgauge.sinks.outbox import Attachment, Outbox, alert_chart_name
from appgauge.sources.events import app_events
from appgauge.sources.logs import filter_time_range, read_logs
from appgauge.workspace import materialize, resolve_output_dir

CHART_POINTS = 28
CHART_SCHEMA = (
    "chart string, product string, metric string, alert_period timestamp, period timestamp, value double, "
    "lower_border double, upper_border double"
)


def poll_range(clock: datetime) -> tuple[datetime, datetime]:
    """Return the time range a poll reads: from the start of yesterday to the start of the current bucket."""
    end = current_bucket_start(clock)
    return start_of_day(end.date() - DAY), end


def poll_name(clock: datetime) -> str:
    """Return the name under which a poll's charts are stored."""
    return f"{current_bucket_start(clock):%Y-%m-%dT%H%M}"


def poll_points(
    feed: DataFrame,
    messages: DataFrame,
    clock: datetime,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return the metric points in a poll's time range, with their rolling IQR bounds.

    Empty buckets are omitted unless `fill_gaps` fills them with zeros, which lets a poll detect a total outage.
    """
    start, end = poll_range(clock)
    buckets = bucket_counts(
        app_events(*(filter_time_range(log, start, end) for log in (feed, messages)))
    )
    if fill_gaps:
        buckets = fill_empty_buckets(
            buckets, F.lit(start), F.lit(end - BUCKET_INTERVAL)
        )
    return with_rolling_iqr_bounds(
        unpivot_metrics(buckets), SERIES_KEY, baseline_length, factor
    )


def describe_alerts(alerts: DataFrame) -> DataFrame:
    """Add `deviation_pct`, the percentage deviation from the breached bound, and the alert message `text`."""
    breached_bound = F.when(
        F.col("value") > F.col("upper_border"), F.col("upper_border")
    ).otherwise(F.col("lower_border"))
    text = format_labelled_lines(
        F.format_string(
            "Alert for %s: the metric %s is outside its recent range",
            "product",
            "metric",
        ),
        {
            "Bucket": format_utc_timestamp("period"),
            "Current value": number_label("value"),
            "Expected": F.concat_ws(
                " to ", number_label("lower_border"), number_label("upper_border")
            ),
            "Deviation": percent_label("deviation_pct"),
        },
    )
    deviation = round_half_even((ratio("value", breached_bound) - 1) * 100, 2)
    return alerts.withColumn("deviation_pct", deviation).withColumn("text", text)


def latest_points(points: DataFrame) -> DataFrame:
    """Return the latest point for each metric."""
    return first_per_group(points, SERIES_KEY, [F.desc("period")])


def current_alerts(points: DataFrame) -> DataFrame:
    """Return an alert for each metric whose latest point is an outlier."""
    return describe_alerts(latest_points(points).filter(is_outlier()))


def with_charts(points: DataFrame, count: int = CHART_POINTS) -> DataFrame:
    """Add a `points` array to each outlier with its metric's last `count` points, including the outlier itself."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("period").rowsBetween(1 - count, 0)
    )
    chart = F.collect_list(
        F.struct("period", "value", "lower_border", "upper_border")
    ).over(trailing_window)
    return points.withColumn("points", F.when(is_outlier(), chart))


def attach_charts(
    outbox: Outbox, scored_points: DataFrame, subject: str, kind: str = "alert"
) -> Attachment:
    """Write the chart data from `with_charts` to the outbox as an attachment."""
    charts = scored_points.select(
        alert_chart_name().alias("chart"),
        *SERIES_KEY,
        F.col("period").alias("alert_period"),
        F.inline("points"),
    )
    return outbox.attach(f"{kind}_charts", subject, charts, ["chart", "period"])


def sync_alerts(
    outbox: Outbox, scored_points: DataFrame, subject: str, kind: str = "alert"
) -> None:
    """Publish alerts for outliers in the output of `with_charts` and withdraw any alerts for its other points."""
    alert_updates = describe_alerts(scored_points).withColumn(
        "text", F.when(is_outlier(), F.col("text"))
    )
    outbox.publish_alerts(
        kind, alert_updates, attach_charts(outbox, scored_points, subject, kind).folder
    )


def metric_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = DEFAULT_CLOCK,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
    fill_gaps: bool = False,
) -> DataFrame:
    """Publish an alert with chart data for each metric whose latest bucket is outside its rolling IQR bounds.

    An earlier alert for the same bucket is withdrawn if it no longer fires, e.g. because of late-arriving rows.
    """
    points = poll_points(
        *read_logs(spark, data_dir), clock, baseline_length, factor, fill_gaps
    )
    latest = materialize(latest_points(with_charts(points)))
    sync_alerts(
        Outbox(spark, resolve_output_dir(spark, output_dir)), latest, poll_name(clock)
    )
    return describe_alerts(latest.drop("points").filter(is_outlier()))


def alert_chart_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = DEFAULT_CLOCK,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
    fill_gaps: bool = False,
) -> DataFrame:
    """Write and return chart data for each current alert: its metric's last 28 points with lower and upper bounds."""
    points = poll_points(
        *read_logs(spark, data_dir), clock, baseline_length, factor, fill_gaps
    )
    outbox = Outbox(spark, resolve_output_dir(spark, output_dir))
    charts = attach_charts(
        outbox, latest_points(with_charts(points)), poll_name(clock)
    ).rows
    return charts.select(
        *SERIES_KEY,
        "period",
        format_hour_minute("period").alias("hm"),
        "value",
        "lower_border",
        "upper_border",
    )
