"""Orchestration of the scheduled jobs: the segment load, reports and alerts.

The scheduler (e.g. cron) only needs to pass the run timestamp and retry on failure. Writes are idempotent:
each overwrites any earlier attempt's output, so a retry completes the run without creating duplicates.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from appgauge.clock import DEFAULT_CLOCK, as_utc
from appgauge.plans.alerts.poll import metric_alerts
from appgauge.plans.reports.comparison import week_over_week_export
from appgauge.plans.reports.feed import feed_daily_report
from appgauge.plans.reports.kpis import app_daily_report
from appgauge.plans.segments.load import segment_etl_daily
from appgauge.session import side_by_side
from appgauge.sinks.outbox import Outbox
from appgauge.sources.checks import validate_table_schemas
from appgauge.workspace import resolve_output_dir, scratch_space

ScheduledJob = Callable[[SparkSession, str, str, datetime], None]


def _load_segments(
    spark: SparkSession, data_dir: str, output_dir: str, clock: datetime
) -> None:
    segment_etl_daily(spark, data_dir, output_dir, run_date=clock.date())


def _send_feed_report(
    spark: SparkSession, data_dir: str, output_dir: str, clock: datetime
) -> None:
    feed_daily_report(
        spark, data_dir, output_dir, run_date=clock.date(), with_charts=True
    )


def _send_app_report(
    spark: SparkSession, data_dir: str, output_dir: str, clock: datetime
) -> None:
    app_daily_report(spark, data_dir, output_dir, run_date=clock.date())


def _send_week_comparison(
    spark: SparkSession, data_dir: str, output_dir: str, clock: datetime
) -> None:
    week_over_week_export(spark, data_dir, output_dir, run_date=clock.date())


def _send_alerts(
    spark: SparkSession, data_dir: str, output_dir: str, clock: datetime
) -> None:
    metric_alerts(spark, data_dir, output_dir, clock=clock)


SCHEDULED_JOBS: dict[str, ScheduledJob] = {
    "segments": _load_segments,
    "feed_report": _send_feed_report,
    "app_report": _send_app_report,
    "week_comparison": _send_week_comparison,
    "alerts": _send_alerts,
}


def run_scheduled_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    clock: datetime,
    job_names: Sequence[str] = tuple(SCHEDULED_JOBS),
) -> None:
    """Validate the schemas of both logs, then run the named jobs concurrently.

    Each job writes its attachments before its message. If one job fails, the others still finish.
    """

    def run_job(job: ScheduledJob) -> None:
        with scratch_space(spark):
            job(spark, data_dir, output_dir, as_utc(clock))

    validate_table_schemas(spark, data_dir)
    side_by_side(
        spark,
        [partial(run_job, SCHEDULED_JOBS[name]) for name in dict.fromkeys(job_names)],
    )


def scheduled_run_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = DEFAULT_CLOCK,
    runs: int = 2
) -> DataFrame:
    """Run all scheduled jobs and return the outbox. By default, run twice to simulate a scheduler retry."""
    output_dir = resolve_output_dir(spark, output_dir)
    for _ in range(runs):
        run_scheduled_jobs(spark, data_dir, output_dir, clock)
    return Outbox(spark, output_dir).read()


def outbox_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Publish the reports and alerts, then count the data points in each message's attachments."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_scheduled_jobs(
        spark,
        data_dir,
        output_dir,
        clock,
        [name for name in SCHEDULED_JOBS if name != "segments"],
    )
    return Outbox(spark, output_dir).attachment_sizes()
