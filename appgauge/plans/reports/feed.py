"""Daily feed report: the previous day's DAU, views, likes and CTR, with their trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE
from appgauge.functions.periods import utc_day
from appgauge.functions.ratios import ratio, round_half_even
from appgauge.functions.text import format_labelled_lines, number_label
from appgauge.operators.audience import count_users
from appgauge.sinks.outbox import Outbox
from appgauge.sinks.tables import store
from appgauge.sources.events import feed_events, is_like, is_view
from appgauge.sources.logs import days_before, read_feed
from appgauge.workspace import materialize, resolve_output_dir

TREND_DAYS = 7
CHART_METRICS = {"Views": "views", "Likes": "likes", "DAU": "dau", "CTR": "ctr"}


def feed_ctr(likes: str = "likes", views: str = "views") -> Column:
    """Return the pooled click-through rate (total likes / total views), rounded to three decimals."""
    return round_half_even(ratio(likes, views), 3)


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """Compute distinct users (`dau`), views, likes and CTR for each day with feed events."""
    events = feed_events(feed).withColumn("day", utc_day())
    return count_users(events, ["day"], ["views", "likes"], "dau").withColumn(
        "ctr", feed_ctr()
    )


def feed_report(
    feed: DataFrame, run_date: date, with_charts: bool = False
) -> DataFrame:
    """Return one row with the previous day's metrics and message text, even if that day has no events."""
    day = run_date - DAY
    trend_from = run_date - TREND_DAYS * DAY
    metrics = days_before(feed, run_date).agg(
        F.lit(day).alias("day"),
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
    )
    text = format_labelled_lines(
        F.lit(f"Feed report for {day}"),
        {
            "DAU": number_label("dau"),
            "Views": number_label("views"),
            "Likes": number_label("likes"),
            "CTR": number_label(feed_ctr(), 3),
            "Trend attached" if with_charts else "Trend period": F.lit(
                f"{trend_from} to {day}"
            ),
        },
    )
    return metrics.withColumns(
        {"ctr": feed_ctr(), "trend_from": F.lit(trend_from), "text": text}
    )


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    with_charts: bool = True,
) -> DataFrame:
    """Publish the previous day's daily active users, views, likes and click-through rate.

    If `with_charts` is true, attach a seven-day time series per metric. Otherwise, read only the previous day.
    """
    feed = read_feed(spark, data_dir)
    outbox = Outbox(spark, resolve_output_dir(spark, output_dir))
    charts = {}
    if with_charts:
        trend = daily_feed_metrics(days_before(feed, run_date, TREND_DAYS))
        metric_cols = [
            F.col(column).cast("double").alias(name)
            for name, column in CHART_METRICS.items()
        ]
        series = trend.unpivot("day", metric_cols, "chart", "value")
        attachment_dir, _ = outbox.attach(
            "feed_charts", run_date - DAY, series, ["chart", "day"]
        )
        charts = {name: f"{attachment_dir}#{name}" for name in CHART_METRICS}
    report = materialize(feed_report(feed, run_date, with_charts))
    outbox.publish_report("feed_report", run_date - DAY, report, charts)
    return report


def feed_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Write the feed report's chart data as one table: daily metrics for the `days` days before `run_date`."""
    trend = daily_feed_metrics(days_before(read_feed(spark, data_dir), run_date, days))
    attachment_dir = f"{resolve_output_dir(spark, output_dir)}/attachments/feed_trend/{run_date - DAY}"
    return store(trend.coalesce(1).sortWithinPartitions("day"), attachment_dir)
