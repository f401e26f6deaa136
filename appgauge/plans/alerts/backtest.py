"""Backtest alert rule parameters against manually reported incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL
from appgauge.functions.counts import alias_columns
from appgauge.functions.periods import MICROSECOND, shift_timestamp
from appgauge.operators.calendar import explode_periods
from appgauge.operators.fences import (
    iqr_bounds,
    is_outlier,
    trailing_window,
    sorted_baseline,
)
from appgauge.plans.alerts.metrics import (
    METRICS,
    SERIES_KEY,
    bucket_counts,
    unpivot_metrics,
)
from appgauge.sources.events import read_events
from appgauge.sources.logs import read_table
from appgauge.workspace import materialize

TRIAL_KEY = (*SERIES_KEY, "baseline_length", "factor")


def explode_incident_buckets(incidents: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per incident and overlapping `period`, clipped to the time range of `buckets`.

    Incidents with no end time are assumed to last 15 minutes. Exploding into buckets turns the range join into
    an equi-join.
    """
    time_ranges = buckets.groupBy("product").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    end = F.coalesce("ended_at", shift_timestamp("started_at", BUCKET_INTERVAL))
    valid_incidents = incidents.filter(end > F.col("started_at")).join(
        time_ranges, "product"
    )
    first = F.greatest("started_at", "first")
    last = F.least(shift_timestamp(end, -MICROSECOND), "last")
    return explode_periods(valid_incidents, first, last).select(
        "product", "period", "incident_id"
    )


def backtest(
    buckets: DataFrame,
    incidents: DataFrame,
    lengths: Sequence[int],
    factors: Sequence[float],
) -> DataFrame:
    """Count scored points, alerts, true positives and detected incidents per metric, baseline length and factor."""
    buckets = materialize(buckets)
    scored = _score_points(unpivot_metrics(buckets), lengths, factors)
    alert_counts = scored.groupBy(*TRIAL_KEY).agg(
        F.count("*").alias("judged"), F.count_if(is_outlier()).alias("alerts")
    )
    true_positives = (
        scored.filter(is_outlier())
        .join(explode_incident_buckets(incidents, buckets), ["product", "period"])
        .groupBy(*TRIAL_KEY)
        .agg(
            F.count_distinct("period").alias("true_alerts"),
            F.count_distinct("incident_id").alias("incidents_caught"),
        )
    )
    grid = _build_parameter_grid(buckets.sparkSession, lengths, factors)
    return (
        grid.join(alert_counts, list(TRIAL_KEY), "left")
        .join(true_positives, list(TRIAL_KEY), "left")
        .fillna(0)
    )


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: Sequence[int] = (5, 9, 17),
    factors: Sequence[float] = (2, 3, 5),
) -> DataFrame:
    """Compare baseline lengths and IQR multipliers by alert volume and number of incidents detected."""
    buckets = bucket_counts(read_events(spark, data_dir))
    return backtest(buckets, read_table(spark, data_dir, "incidents"), lengths, factors)


def _score_points(
    points: DataFrame, lengths: Sequence[int], factors: Sequence[float]
) -> DataFrame:
    """Add IQR bounds for every parameter combination in a single sort, dropping rows with no value or bounds."""
    baselines = {
        f"last_{length}": sorted_baseline(trailing_window(SERIES_KEY, "period", length))
        for length in lengths
    }
    bounds = (
        F.struct(
            F.lit(length).alias("baseline_length"),
            *alias_columns(iqr_bounds(F.col(baseline), length, F.col("factor"))),
        )
        for length, baseline in zip(lengths, baselines)
    )
    return (
        points.withColumns(baselines)
        .withColumn("factor", F.explode(F.lit(list(factors))))
        .select(*points.columns, "factor", F.inline(F.array(*bounds)))
        .dropna(subset=["value", "lower_border"])
    )


def _build_parameter_grid(
    spark: SparkSession, lengths: Sequence[int], factors: Sequence[float]
) -> DataFrame:
    """Build all metric and parameter combinations, so those with no scored points still appear in the output."""
    series = [
        F.struct(F.lit(product).alias("product"), F.lit(metric).alias("metric"))
        for product, metrics in METRICS.items()
        for metric in metrics
    ]
    return (
        spark.tvf.inline(F.array(*series))
        .withColumn("baseline_length", F.explode(F.lit(list(lengths))))
        .withColumn("factor", F.explode(F.lit(list(factors))))
    )
