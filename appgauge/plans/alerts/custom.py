"""Alerts on user-defined products and metrics."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DEFAULT_CLOCK
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    IQR_MULTIPLIER,
    is_outlier,
    with_rolling_iqr_bounds,
)
from appgauge.plans.alerts.defined import Product, refresh_metric_points
from appgauge.plans.alerts.metrics import SERIES_KEY
from appgauge.plans.alerts.poll import (
    CHART_SCHEMA,
    describe_alerts,
    latest_points,
    poll_name,
    poll_range,
    sync_alerts,
    with_charts,
)
from appgauge.sinks.outbox import Outbox, alert_key
from appgauge.sources.events import FEED, MESSENGER
from appgauge.sources.logs import LOGS
from appgauge.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_dir,
    release,
)

ALERT_KIND = "custom_alert"
ENGAGEMENT_METRICS = {
    FEED: {
        "logs": ["feed_actions"],
        "sums": {"views": "if(action = 'view', 1, 0)"},
        "distinct": {
            "posts": "if(action = 'view', post_id, NULL)",
            "viewers": "if(action = 'view', user_id, NULL)",
        },
        "metrics": {
            "posts_viewed": "posts",
            "views_per_user": "try_divide(views, viewers)",
        },
    },
    MESSENGER: {
        "logs": ["message_actions"],
        "sums": {"messages": "1"},
        "distinct": {"receivers": "receiver_id", "senders": "user_id"},
        "metrics": {
            "receivers": "receivers",
            "messages_per_user": "messages / senders",
        },
    },
    "App": {
        "logs": LOGS,
        "distinct": {"users": "user_id"},
        "metrics": {"active_users": "users"},
    },
}


def custom_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    products: Mapping[str, Mapping] = ENGAGEMENT_METRICS,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
    poll: bool = False,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Detect outliers over the full history of the given products' metrics, and publish each with its chart points.

    `products` maps each name to its `Product` fields. Every metric is an independent series, so adding one does not
    affect other alerts. A rerun publishes only the alerts that changed, and retracts those that no longer fire.
    With `poll`, only the latest complete bucket as of `clock` is scored, as `metric_alerts` does for built-in metrics.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    definitions = [Product(name, **products[name]) for name in products]
    points = refresh_metric_points(
        spark, data_dir, f"{output_dir}/defined_metrics", definitions
    )
    if poll:
        start, end = poll_range(clock)
        points = points.filter((F.col("period") >= start) & (F.col("period") < end))
    scored = with_charts(
        with_rolling_iqr_bounds(points, SERIES_KEY, baseline_length, factor)
    )
    scored = materialize(latest_points(scored) if poll else scored.filter(is_outlier()))

    outbox = Outbox(spark, output_dir)
    joined = scored.join(
        _read_published_points(outbox, definitions),
        [*SERIES_KEY, "period"],
        "left" if poll else "full",
    )
    changed, changed_count = materialize_with_count(
        joined.filter(~F.col("points").eqNullSafe(F.col("published")))
    )
    if changed_count:
        sync_alerts(
            outbox, changed, poll_name(clock) if poll else "history", ALERT_KIND
        )
    release(changed)
    return describe_alerts(scored.filter(is_outlier())).drop("points", "deviation_pct")


def _read_published_points(outbox: Outbox, products: Sequence[Product]) -> DataFrame:
    """Read the `published` chart points of each alert on these products' metrics. They determine the alert text."""
    keys = [
        f"{product.name}_{metric}" for product in products for metric in product.metrics
    ]
    points = F.sort_array(
        F.collect_list(F.struct("period", "value", "lower_border", "upper_border"))
    )
    charts = (
        outbox.charts(ALERT_KIND, CHART_SCHEMA)
        .filter(alert_key().isin(keys))
        .groupBy(*SERIES_KEY, "alert_period")
    )
    return charts.agg(points.alias("published")).withColumnRenamed(
        "alert_period", "period"
    )
