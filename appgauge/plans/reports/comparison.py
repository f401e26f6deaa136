"""Compare the week to date with the same weekdays of the previous week, so partial weeks are like for like."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY, DEFAULT_RUN_DATE, WEEK, start_of_day, start_of_week
from appgauge.functions.counts import alias_columns
from appgauge.functions.ratios import ratio, round_half_even
from appgauge.functions.text import format_labelled_lines, percent_label
from appgauge.plans.reports.activity import (
    daily_activity,
    latest_feed_day,
    read_report_logs,
)
from appgauge.plans.reports.kpis import kpi_aggregates
from appgauge.sinks.outbox import Outbox
from appgauge.sources.logs import filter_date_range
from appgauge.workspace import resolve_output_dir

PREVIOUS = "Previous_week"
CURRENT = "This_week"
DIFFERENCE = "Difference"


def compare_weeks(feed: DataFrame, messages: DataFrame, last_day: date) -> DataFrame:
    """Compare the eight KPIs from Monday through `last_day` with the same days of the previous week.

    Always return three rows, in order: previous week, current week, difference. A week without feed rows has
    null metrics.
    """
    week_start = start_of_week(last_day)
    is_compared = (F.col("ts") < start_of_day(last_day + DAY - WEEK)) | (
        F.col("ts") >= start_of_day(week_start)
    )
    filtered_logs = (
        filter_date_range(log, week_start - WEEK, last_day).filter(is_compared)
        for log in (feed, messages)
    )
    metrics = kpi_aggregates()
    weekly_metrics = (
        daily_activity(*filtered_logs)
        .groupBy(
            F.when(F.col("day") < week_start, PREVIOUS)
            .otherwise(CURRENT)
            .alias("period_label")
        )
        .agg(*alias_columns(metrics))
    )
    rows = {
        label: {name: _metric_for_period(label, name) for name in metrics}
        for label in (PREVIOUS, CURRENT)
    }
    rows[DIFFERENCE] = {
        name: rows[CURRENT][name] - rows[PREVIOUS][name] for name in metrics
    }
    rows_array = F.array(
        *(
            F.struct(F.lit(label).alias("period_label"), *alias_columns(row))
            for label, row in rows.items()
        )
    )
    return weekly_metrics.agg(rows_array.alias("rows")).select(F.inline("rows"))


def relative_changes(comparison: DataFrame) -> DataFrame:
    """Return one row per `compare_weeks` metric, with its percentage change from the previous week."""
    return comparison.agg(*alias_columns(_relative_change_columns())).unpivot(
        [], None, "metric", "change_pct"
    )


def week_over_week_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the weekly comparison, with a CSV file of its three rows and the data for its bar chart."""
    feed, messages = read_report_logs(spark, data_dir, run_date)
    last_day = latest_feed_day(feed, run_date)
    report_date = run_date - DAY
    outbox = Outbox(spark, resolve_output_dir(spark, output_dir))
    table_attachment, comparison = outbox.attach_csv(
        "week_comparison", report_date, compare_weeks(feed, messages, last_day)
    )
    change_attachment, _ = outbox.attach(
        "week_changes", report_date, relative_changes(comparison), ["metric"]
    )

    title = F.lit(
        f"{start_of_week(last_day)} to {last_day} against the same days a week earlier"
    )
    text = format_labelled_lines(
        title,
        {
            label: percent_label(change)
            for label, change in _relative_change_columns().items()
        },
    )
    message = comparison.agg(text.alias("text"))
    outbox.publish_report(
        "week_comparison",
        report_date,
        message,
        {"table": table_attachment, "change": change_attachment},
    )
    return comparison


def week_over_week_pct(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the percentage change in the eight KPIs from the same weekdays of the previous week."""
    feed, messages = read_report_logs(spark, data_dir, run_date)
    return relative_changes(
        compare_weeks(feed, messages, latest_feed_day(feed, run_date))
    )


def _metric_for_period(period_label: str, metric: str) -> Column:
    return F.max(F.when(F.col("period_label") == period_label, F.col(metric)))


def _relative_change_columns() -> dict[str, Column]:
    """Return aggregate expressions for each metric's percentage change in a comparison, keyed by chart label."""
    chart_labels = {"active_users": "Active_users", "ctr": "CTR"}
    changes = {
        name: ratio(
            _metric_for_period(DIFFERENCE, name), _metric_for_period(PREVIOUS, name)
        )
        for name in kpi_aggregates()
    }
    return {
        chart_labels.get(name, name): round_half_even(change, 4) * 100
        for name, change in changes.items()
    }
