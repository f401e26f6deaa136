"""Bootstrap confidence intervals for daily click-through rate, resampling users rather than events.

Users with the same (views, likes) pair are interchangeable, so each day is reduced to a histogram of those pairs
before sampling. The histogram is hashed into buckets (`lane`) to limit group size. Every bucket draws the same sample
sizes per bucket from a shared seed, then samples its own rows. Together, the two stages are an exact multinomial draw.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day
from appgauge.functions.ratios import ratio
from appgauge.sources.events import feed_events, is_like, is_view
from appgauge.sources.logs import read_feed
from appgauge.workspace import materialize

BOOTSTRAP_RESAMPLES = 2000
KINDS_PER_LANE = 1000


def bootstrap_totals(
    histogram: DataFrame, redraws: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute total `views` and `likes` per `day` and resample (`redraw`) from `users` counts per (views, likes) pair.

    Sampling is seeded by day and bucket, so results are deterministic regardless of row order or task retries.
    """

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("views", "ascending"), ("likes", "ascending")])
        day, bucket_id, all_buckets = (
            bucket[name][0].as_py() for name in ("day", "lane", "all_lanes")
        )
        bucket_ids, sizes = np.array(
            [(entry["lane"], entry["users"]) for entry in all_buckets]
        ).T
        sample_sizes = np.random.default_rng([0, day.toordinal()]).multinomial(
            sizes.sum(), sizes / sizes.sum(), redraws
        )
        user_counts = bucket["users"].to_numpy()
        rng = np.random.default_rng([1, day.toordinal(), bucket_id])
        weights = rng.multinomial(
            sample_sizes[:, bucket_ids.searchsorted(bucket_id)],
            user_counts / user_counts.sum(),
        )
        totals = {
            name: weights @ bucket[name].to_numpy() for name in ("views", "likes")
        }
        return pa.table(
            {"day": pa.repeat(day, redraws), "redraw": np.arange(redraws), **totals}
        )

    bucket_counts = histogram.groupBy("day").agg(
        F.ceil(F.count("*") / KINDS_PER_LANE).alias("lanes")
    )
    bucketed = histogram.join(bucket_counts, "day").withColumn(
        "lane", F.pmod(F.xxhash64("views", "likes"), F.col("lanes"))
    )
    bucket_list = F.sort_array(F.collect_list(F.struct("lane", "users"))).alias(
        "all_lanes"
    )
    bucket_sizes = (
        bucketed.groupBy("day", "lane")
        .agg(*sums("users"))
        .groupBy("day")
        .agg(bucket_list)
    )
    buckets = materialize(bucketed.join(bucket_sizes, "day")).groupBy("day", "lane")
    resampled = buckets.applyInArrow(
        resample_bucket, "day date, redraw bigint, views bigint, likes bigint"
    )
    return resampled.groupBy("day", "redraw").agg(*sums("views", "likes"))


def ctr_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    level: float = 0.95,
    redraws: int = BOOTSTRAP_RESAMPLES
) -> DataFrame:
    """Compute daily CTR (likes / views) with a percentile bootstrap interval at confidence `level`.

    Days and resamples with no views are excluded. A highly active user widens the interval, as they may be sampled
    several times or not at all.
    """
    feed = feed_events(read_feed(spark, data_dir).filter(is_view() | is_like()))
    user_totals = feed.groupBy(utc_day().alias("day"), "user_id").agg(
        *sums("views", "likes")
    )
    histogram = materialize(
        user_totals.groupBy("day", "views", "likes").agg(F.count("*").alias("users"))
    )
    weighted_sums = (
        F.sum(F.col("users") * F.col(name)).alias(name) for name in ("views", "likes")
    )
    daily_ctr = (
        histogram.groupBy("day")
        .agg(*sums("users"), *weighted_sums)
        .withColumn("ctr", ratio("likes", "views"))
    )
    bounds = F.percentile(ratio("likes", "views"), [(1 - level) / 2, (1 + level) / 2])
    intervals = (
        bootstrap_totals(histogram, redraws)
        .groupBy("day")
        .agg(bounds[0].alias("ctr_low"), bounds[1].alias("ctr_high"))
    )
    return daily_ctr.dropna(subset="ctr").join(intervals, "day")
