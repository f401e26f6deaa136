"""Approximate dwell time quantiles and heavy hitter detection."""

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import seconds_between, utc_day
from appgauge.operators.asof import asof_match_forward
from appgauge.sources.events import is_view
from appgauge.sources.logs import read_feed, read_logs

MAX_DWELL_TIME = timedelta(minutes=30)
DWELL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch with k counters has an error below 3.5 / k of the row count: here, 5% of the target share.
COUNTERS_PER_SHARE = 70
MERGE_GROUPS = 256


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of dwell time (seconds between a user's consecutive views) per day and OS."""
    views = (
        read_feed(spark, data_dir)
        .filter(is_view())
        .groupBy("user_id", "ts")
        .agg(F.min("os").alias("os"))
        .withColumns({"is_probe": F.lit(True), "is_target": F.lit(True)})
    )
    quantiles = F.percentile_approx(
        "dwell", list(DWELL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        asof_match_forward(views, ["user_id"], MAX_DWELL_TIME, strict=True)
        .withColumn("dwell", seconds_between("ts", "matched_ts"))
        .dropna(subset="dwell")
        .groupBy(utc_day().alias("day"), "os")
        .agg(
            F.count("*").alias("dwells"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ),
        )
    )


def heavy_hitters(ids: DataFrame, share: float) -> DataFrame:
    """Return every `id` with at least `share` of the rows of its `role`, and none with less than half that share.

    Each input partition is aggregated into one frequent-items sketch, so raw ids are never shuffled. The sketches
    are merged in two stages so that no single task receives all of them.
    """
    num_counters = F.lit(math.ceil(COUNTERS_PER_SHARE / share))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    ).alias("sketch")
    sketches = (
        ids.dropna(subset="id")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("role", "merge_group")
        .agg(
            F.count("*").alias("role_rows"),
            F.call_function("approx_top_k_accumulate", F.col("id"), num_counters).alias(
                "sketch"
            ),
        )
        .groupBy("role")
        .agg(*sums("role_rows"), merged_sketch)
    )
    cutoff = 0.75 * share
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return sketches.select(
        "role", F.inline(top_k).alias("id", "approx_rows"), "role_rows"
    ).filter(F.col("approx_rows") >= cutoff * F.col("role_rows"))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find accounts and posts with enough events to skew app-wide metrics, using bounded memory."""
    feed, messages = read_logs(spark, data_dir)
    roles = {
        "feed_user": (feed, "user_id"),
        "post": (feed, "post_id"),
        "sender": (messages, "user_id"),
        "receiver": (messages, "receiver_id"),
    }
    ids = (
        df.select(F.lit(role).alias("role"), F.col(column).alias("id"))
        for role, (df, column) in roles.items()
    )
    return heavy_hitters(reduce(DataFrame.unionByName, ids), share).select(
        "role", "id", "role_rows", "approx_rows"
    )
