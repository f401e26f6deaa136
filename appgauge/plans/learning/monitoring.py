"""Monitoring models: a week-ahead traffic forecast and an incident classifier for time buckets."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from appgauge.clock import (
    BUCKET_INTERVAL,
    DAY,
    DEFAULT_RUN_DATE,
    HOUR,
    WEEK,
    start_of_day,
    start_of_week,
)
from appgauge.functions.counts import sum_if
from appgauge.functions.periods import (
    bucket_start,
    day_start,
    minute_of_day,
    shift_timestamp,
    utc_day,
)
from appgauge.functions.ratios import ratio
from appgauge.operators.calendar import explode_periods
from appgauge.plans.alerts.backtest import explode_incident_buckets
from appgauge.plans.alerts.metrics import bucket_counts, fill_empty_buckets
from appgauge.plans.learning.classifier import train_and_score
from appgauge.sinks.tables import store
from appgauge.sources.events import PRODUCTS, app_events, read_events
from appgauge.sources.logs import read_logs, read_table
from appgauge.workspace import materialize, resolve_output_dir

RHYTHM_HALF_LIFE, LEVEL_HALF_LIFE = 4 * WEEK, WEEK
BASELINE_SPAN = 4 * WEEK

MONITORED_COUNTS = ("events", "active_users", "likes")
BASELINE_DAYS = 14
LEVEL_BUCKETS = 6 * HOUR // BUCKET_INTERVAL
# Added to counts before comparing them, so that noise in low-traffic buckets does not look like an anomaly.
SMOOTHING_COUNT = 5


def forecast_week(feed: DataFrame, messages: DataFrame, week_start: date) -> DataFrame:
    """Return the week's `actual` event count, `forecast` and constant `baseline` per product and hour.

    The forecast is the hour-of-day mean times the weekday factor times the recent level. It is fitted on all
    days with data before `week_start`, using exponential decay weights. Counts are winsorized per hour of day so
    that spikes and outages do not bias the fit. The baseline is the mean hourly count of the previous four weeks.
    """
    start = start_of_day(week_start)
    events = app_events(feed, messages).filter(F.col("ts") < start + WEEK)
    hourly_counts = materialize(
        events.groupBy("product", bucket_start("ts", HOUR).alias("period")).count()
    )
    forecast_days = F.lit([week_start + offset * DAY for offset in range(7)])
    days = hourly_counts.agg(
        F.array_union(F.collect_set(utc_day("period")), forecast_days).alias("days")
    )
    days = days.select(F.explode("days").alias("day")).withColumn(
        "product", F.explode(F.lit(list(PRODUCTS)))
    )
    grid = explode_periods(
        days, day_start("day"), shift_timestamp(day_start("day"), DAY - HOUR), HOUR
    )
    hours = grid.join(hourly_counts, ["product", "period"], "left").withColumn(
        "actual", F.zeroifnull("count")
    )

    product_window = Window.partitionBy("product")
    hour_window = Window.partitionBy("product", minute_of_day("period"))
    weekday_window = Window.partitionBy("product", F.weekday("day"))
    is_past = F.col("period") < start
    age_days = F.datediff(F.lit(week_start), "day")

    def ewma(window: WindowSpec, half_life: timedelta = RHYTHM_HALF_LIFE) -> Column:
        weight = F.when(is_past, F.pow(0.5, age_days / half_life.days))
        ordered_window = window.orderBy("period").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return ratio(
            F.sum(weight * F.col("clipped")).over(ordered_window),
            F.sum(weight).over(ordered_window),
        )

    low, high = (
        F.percentile_approx("past", quantile).over(hour_window)
        for quantile in (0.1, 0.9)
    )
    weekday_mean = F.coalesce(ewma(weekday_window), ewma(product_window))
    forecast = ewma(hour_window) * ratio(
        weekday_mean * ewma(product_window, LEVEL_HALF_LIFE), ewma(product_window) ** 2
    )
    baseline = sum_if(age_days.between(1, BASELINE_SPAN.days), "actual").over(
        product_window
    ) / (BASELINE_SPAN // HOUR)
    return (
        hours.withColumns(
            {"past": F.when(is_past, F.col("actual")), "baseline": baseline}
        )
        .withColumn("clipped", F.when(is_past, F.greatest(low, F.least("past", high))))
        .withColumn("forecast", F.coalesce(forecast, F.lit(0.0)))
        .filter(~is_past)
        .select(
            "product",
            F.col("period").alias("hour_start"),
            "actual",
            "forecast",
            "baseline",
        )
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write an hourly traffic forecast for the run date's week, plus the forecast and baseline absolute errors."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/traffic_forecast"
    hours = store(
        forecast_week(*read_logs(spark, data_dir), start_of_week(run_date)),
        f"{job_dir}/forecast",
    )
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    store(hours.groupBy("product").agg(*errors), f"{job_dir}/quality")
    return hours.drop("baseline")


def with_log_residuals(buckets: DataFrame) -> DataFrame:
    """Add a residual for each monitored count: the log ratio of the actual value to the expected value.

    The expected value is the median for the same time on previous days, adjusted to the level of recent hours.
    """
    product_window = Window.partitionBy("product").orderBy("period")
    seasonal_window = (
        Window.partitionBy("product", minute_of_day("period"))
        .orderBy("period")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    medians = {
        name: F.coalesce(F.percentile(name, 0.5).over(seasonal_window), F.col(name))
        for name in MONITORED_COUNTS
    }
    residuals = {
        f"{name}_surprise": F.log(
            (F.col(name) + SMOOTHING_COUNT) / (medians[name] + SMOOTHING_COUNT)
        )
        for name in medians
    }
    level_window = product_window.rowsBetween(-LEVEL_BUCKETS, -1)
    day_window = product_window.rowsBetween(1 - DAY // BUCKET_INTERVAL, 0)
    return (
        buckets.withColumns({**residuals, "usual": medians["events"] + 1})
        .withColumns(
            {
                name: F.col(name)
                - F.zeroifnull(F.percentile(name, 0.5).over(level_window))
                for name in residuals
            }
        )
        .withColumn(
            "previous_surprise", F.lag("events_surprise", 1, 0.0).over(product_window)
        )
        .withColumn("busyness", F.log(F.col("usual") / F.avg("usual").over(day_window)))
    )


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict the incident probability for each bucket in the run date's week and the previous week.

    The model is trained on incidents recorded for earlier buckets, as an alternative to fixed thresholds.
    """
    holdout_start, end = (
        start_of_day(start_of_week(run_date) + offset) for offset in (-WEEK, WEEK)
    )
    buckets = fill_empty_buckets(
        bucket_counts(read_events(spark, data_dir)),
        F.least(F.min("period"), F.lit(holdout_start)),
        F.lit(end - BUCKET_INTERVAL),
    )
    incident_buckets = (
        explode_incident_buckets(read_table(spark, data_dir, "incidents"), buckets)
        .groupBy("product", "period")
        .count()
    )
    examples = materialize(
        with_log_residuals(buckets)
        .join(incident_buckets, ["product", "period"], "left")
        .withColumn("in_incident", F.col("count").isNotNull())
    )
    residuals = [F.col(f"{name}_surprise") for name in MONITORED_COUNTS]
    hinge_features = [
        F.greatest(sign * residual, F.lit(0))
        for residual in residuals
        for sign in (1, -1)
    ]
    is_held_out = F.col("period") >= holdout_start
    return train_and_score(
        examples.filter(~is_held_out),
        examples.filter(is_held_out),
        features=[*hinge_features, F.abs("previous_surprise"), F.col("busyness")],
        label="in_incident",
        keep=["product", "period", "events"],
        job_dir=f"{resolve_output_dir(spark, output_dir)}/incident_classifier",
    )
