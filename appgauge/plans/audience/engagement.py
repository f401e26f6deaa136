"""Daily user engagement: product usage segments and activity distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import sum_if, sums
from appgauge.functions.periods import utc_day
from appgauge.functions.ratios import ratio
from appgauge.operators.fences import IQR_MULTIPLIER
from appgauge.operators.quantiles import exact_quantiles, value_counts
from appgauge.operators.reshape import by_metric
from appgauge.sources.events import ACTIVITY_COUNTS, message_sides, read_events
from appgauge.sources.logs import read_logs


def engagement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users by segment: feed only, feed and messenger, send only and receive only."""
    feed, messages = read_logs(spark, data_dir)
    activity = feed.select(
        "ts", "user_id", F.lit(True).alias("reads"), F.lit(False).alias("sends")
    ).union(
        message_sides(messages).select(
            "ts", "user_id", F.lit(False), F.col("messages_sent") == 1
        )
    )
    user_days = activity.groupBy(utc_day().alias("day"), "user_id").agg(
        F.bool_or("reads").alias("reads"), F.bool_or("sends").alias("sends")
    )
    reads, sends = F.col("reads"), F.col("sends")
    return user_days.groupBy("day").agg(
        F.count_if(reads & ~sends).alias("read_only"),
        F.count_if(reads & sends).alias("feed_and_messenger"),
        F.count_if(~reads & sends).alias("send_only"),
        F.count_if(~reads & ~sends).alias("receive_only"),
        ratio(100 * F.count_if(reads & sends), F.count_if(reads)).alias(
            "messaging_pct"
        ),
    )


def user_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily quartiles of views, likes and messages per user, which are robust to a single heavy user."""
    user_days = (
        read_events(spark, data_dir)
        .groupBy(utc_day().alias("day"), "user_id")
        .agg(*sums(*ACTIVITY_COUNTS))
    )
    group_keys = ["day", "metric"]
    histogram = value_counts(
        by_metric(user_days, ACTIVITY_COUNTS, ["day"]).filter(F.col("value") > 0),
        group_keys,
        "value",
    )
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    is_heavy_user = F.col("value") > F.col("q75") + IQR_MULTIPLIER * (
        F.col("q75") - F.col("q25")
    )
    return (
        histogram.join(exact_quantiles(histogram, group_keys, quartiles), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("users"),
            ratio(F.sum(F.col("value") * F.col("weight")), F.sum("weight")).alias(
                "mean_count"
            ),
            *(F.max(name).alias(name) for name in quartiles),
            F.max("value").alias("max_count"),
            sum_if(is_heavy_user, "weight").alias("heavy_users"),
        )
    )
