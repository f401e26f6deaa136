"""Root cause analysis: find the segment that drove an alert on views, likes or messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sum_if, sums
from appgauge.functions.periods import bucket_start
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    is_outlier,
    trailing_window,
    with_iqr_bounds,
)
from appgauge.operators.ranking import first_per_group
from appgauge.operators.reshape import by_dimension
from appgauge.plans.alerts.history import MONITORED_DIMENSIONS
from appgauge.plans.alerts.metrics import METRICS, SERIES_KEY, unpivot_metrics
from appgauge.sources.events import ACTIVITY_COUNTS, read_events
from appgauge.workspace import materialize

# Only additive counts can be broken down into segment contributions; distinct users and rates cannot.
VOLUME_METRICS = {
    product: {
        name: column for name, column in metrics.items() if column in ACTIVITY_COUNTS
    }
    for product, metrics in METRICS.items()
}


def find_root_causes(
    events: DataFrame, dimensions: Sequence[str] = MONITORED_DIMENSIONS
) -> DataFrame:
    """For each volume alert and dimension, return the segment that deviated most in the alert's `direction`.

    `excess` is the segment's count in the alert's bucket minus its mean over the baseline buckets.
    """
    segment_counts = materialize(
        events.groupBy("product", bucket_start().alias("period"), *dimensions).agg(
            *sums(*ACTIVITY_COUNTS)
        )
    )
    points = unpivot_metrics(segment_counts, dimensions, VOLUME_METRICS).filter(
        F.col("value") > 0
    )
    alert_points = _explode_alert_buckets(segment_counts).join(
        points.withColumnRenamed("period", "bucket"), [*SERIES_KEY, "bucket"]
    )

    alert_key = [*SERIES_KEY, "period"]
    is_alert_bucket = F.col("bucket") == F.col("period")
    segments = (
        by_dimension(
            alert_points, dimensions, [*alert_key, "direction", "bucket", "value"]
        )
        .groupBy(*alert_key, "dimension", "direction", "dimension_value")
        .agg(
            sum_if(is_alert_bucket, "value").alias("now"),
            sum_if(~is_alert_bucket, "value").alias("before"),
        )
    )
    # Rank on whole numbers so that floating-point error cannot break ties between equal excesses.
    scaled_excess = F.col("now") * BASELINE_LENGTH - F.col("before")
    order_by = [
        F.when(F.col("direction") == "up", -scaled_excess).otherwise(scaled_excess),
        F.asc_nulls_last("dimension_value"),
    ]
    return (
        first_per_group(segments, [*alert_key, "dimension"], order_by)
        .withColumn("excess", F.col("now") - F.col("before") / BASELINE_LENGTH)
        .drop("now", "before")
    )


def alert_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating system, country and source that contributed most to each volume alert."""
    return find_root_causes(read_events(spark, data_dir))


def _explode_alert_buckets(segment_counts: DataFrame) -> DataFrame:
    """Return one row per alert and `bucket`, covering the alert's own bucket and its baseline buckets."""
    totals = segment_counts.groupBy("product", "period").agg(*sums(*ACTIVITY_COUNTS))
    baseline_window = trailing_window(SERIES_KEY, "period", BASELINE_LENGTH)
    return (
        with_iqr_bounds(
            unpivot_metrics(totals, metrics=VOLUME_METRICS), baseline_window
        )
        .withColumn(
            "buckets",
            F.array_append(
                F.collect_list("period").over(baseline_window), F.col("period")
            ),
        )
        .filter(is_outlier())
        .withColumn(
            "direction",
            F.when(F.col("value") > F.col("upper_border"), "up").otherwise("down"),
        )
        .select(
            *SERIES_KEY, "period", "direction", F.explode("buckets").alias("bucket")
        )
    )
