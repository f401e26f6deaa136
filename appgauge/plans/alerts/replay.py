"""Point-in-time replay of past polls, using only the rows that had arrived before each poll.

Rerunning the poll for every 15-minute interval would read each event up to 192 times. Instead, a single pass
computes each bucket's revisions: its cumulative totals as of each poll at which new rows became visible.
Polls and buckets are indexed by the number of 15-minute intervals since the epoch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import BUCKET_INTERVAL, DAY
from appgauge.functions.periods import slot_number, slot_start
from appgauge.operators.audience import count_incremental_users
from appgauge.operators.calendar import explode_range
from appgauge.operators.fences import (
    BASELINE_LENGTH,
    IQR_MULTIPLIER,
    is_outlier,
    with_rolling_iqr_bounds,
)
from appgauge.plans.alerts.metrics import SERIES_KEY, unpivot_metrics
from appgauge.sources.events import ACTIVITY_COUNTS, read_events

_COUNT_COLUMNS = ("active_users", *ACTIVITY_COUNTS)


def replay_polls(
    events: DataFrame,
    baseline_length: int = BASELINE_LENGTH,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per poll and metric whose latest visible bucket was an outlier at poll time."""
    snapshots = _snapshot_buckets_by_poll(
        _build_bucket_revisions(events), baseline_length + 1
    )
    series_key = ["poll_at", *SERIES_KEY]
    is_last = (
        F.lead("period")
        .over(Window.partitionBy(*series_key).orderBy("period"))
        .isNull()
    )
    return (
        with_rolling_iqr_bounds(
            unpivot_metrics(snapshots, ["poll_at"]), series_key, baseline_length, factor
        )
        .withColumn("is_last", is_last)
        .filter(F.col("is_last") & is_outlier())
        .select(*series_key, "period", "value", "lower_border", "upper_border")
    )


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts each 15-minute poll would have raised from the rows available at poll time."""
    return replay_polls(read_events(spark, data_dir))


def _bucket_expiry() -> Column:
    """Return the index of the first poll that no longer reads a bucket, at the second midnight after its start."""
    buckets_per_day = DAY // BUCKET_INTERVAL
    return (F.floor(F.col("bucket") / buckets_per_day) + 2) * buckets_per_day


def _build_bucket_revisions(events: DataFrame) -> DataFrame:
    """Collect up to 192 `revisions` per bucket, each holding the totals valid for polls in [`since`, `until`)."""
    visible_events = (
        events.withColumn("bucket", slot_number("ts", BUCKET_INTERVAL))
        .withColumn(
            "since",
            F.greatest("bucket", slot_number("arrived_at", BUCKET_INTERVAL)) + 1,
        )
        .filter(F.col("since") < _bucket_expiry())
    )
    revision_window = Window.partitionBy("product", "bucket").orderBy("since")
    revision = F.struct(
        "since",
        F.lead("since").over(revision_window).alias("until"),
        *(F.sum(name).over(revision_window).alias(name) for name in _COUNT_COLUMNS),
    )
    return (
        count_incremental_users(
            visible_events, ["product", "bucket"], "since", ACTIVITY_COUNTS
        )
        .withColumn("revision", revision)
        .groupBy("product", "bucket")
        .agg(
            F.min("since").alias("first_seen"),
            F.collect_list("revision").alias("revisions"),
        )
    )


def _snapshot_buckets_by_poll(buckets: DataFrame, window_size: int) -> DataFrame:
    """Return a snapshot of each bucket for every poll at which it could be among the last `window_size` buckets."""
    following_window = (
        Window.partitionBy("product").orderBy("bucket").rowsBetween(1, window_size)
    )
    evicted_at = F.when(
        F.count("*").over(following_window) == window_size,
        F.max("first_seen").over(following_window),
    )
    revisions = buckets.withColumn(
        "needless_at", F.least(evicted_at, _bucket_expiry())
    ).select("product", "bucket", "needless_at", F.inline("revisions"))
    return explode_range(
        revisions, "poll", F.col("since"), F.least("until", "needless_at") - 1
    ).withColumns(
        {
            "poll_at": slot_start(F.col("poll"), BUCKET_INTERVAL),
            "period": slot_start(F.col("bucket"), BUCKET_INTERVAL),
        }
    )
