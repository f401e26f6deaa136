"""Post engagement: like attribution, daily top posts and view decay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.clock import DAY, HOUR
from appgauge.functions.counts import sums
from appgauge.functions.periods import (
    seconds_between,
    shift_timestamp,
    slot_number,
    utc_day,
)
from appgauge.functions.ratios import ratio
from appgauge.operators.asof import distinct_timestamps, asof_match_backward
from appgauge.operators.ranking import top_n_per_group
from appgauge.operators.skew import broadcast_if_small
from appgauge.sinks.tables import store
from appgauge.sources.events import is_like, is_view
from appgauge.sources.logs import read_feed
from appgauge.workspace import materialize, resolve_output_dir, release

# Maps each duration column to the decile of a post's cumulative views at which it is measured.
VIEW_DECAY_DECILES = {"seconds_to_half": 5, "seconds_to_90_pct": 9}


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each like to the user's latest view of the post to get time to like, keeping unmatched likes."""
    post_events = read_feed(spark, data_dir).dropna(subset="post_id")
    join_keys = ["user_id", "post_id"]
    return asof_match_backward(
        distinct_timestamps(
            post_events, join_keys, is_probe=is_like(), is_target=is_view()
        ),
        join_keys,
    ).select(
        *join_keys,
        F.col("ts").alias("liked_at"),
        F.col("matched_ts").alias("viewed_at"),
        seconds_between("matched_ts", "ts").alias("seconds_to_like"),
    )


def top_posts_daily(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each day's most viewed posts, with their distinct viewer counts and click-through rates.

    Ranking needs only event counts. Distinct viewers are counted in a second pass for just the top posts,
    a few rows per day, which avoids shuffling the viewers of all other posts.
    """
    feed = (
        read_feed(spark, data_dir).dropna(subset="post_id").withColumn("day", utc_day())
    )
    posts = feed.groupBy("day", "post_id").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    order_by = [F.desc("views"), F.desc("likes"), "post_id"]
    top_posts = broadcast_if_small(
        top_n_per_group(posts.filter(F.col("views") > 0), ["day"], order_by, places)
    )
    return (
        feed.filter(is_view())
        .join(top_posts, ["day", "post_id"])
        .groupBy("day", "place", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def compute_view_timing(view_counts: DataFrame) -> DataFrame:
    """Compute each post's first and last view times, first-day views and decay durations from its `views` per `ts`.

    Views are pre-aggregated by hour, and only hours containing a target decile or the first day's last view are
    sorted by timestamp. This limits skew: a task sorts at most three hours of views for even the most popular post.
    """
    view_counts = view_counts.withColumn("hour", slot_number("ts", HOUR))
    post_window = Window.partitionBy("post_id")
    first_day_end = shift_timestamp("first_viewed_at", DAY)

    def contains_decile(decile: int) -> Column:
        scaled_rank = decile * F.col("total")
        return (10 * F.col("before") < scaled_rank) & (
            scaled_rank <= 10 * (F.col("before") + F.col("views"))
        )

    ts_bounds = F.min("ts").alias("first"), F.max("ts").alias("last")
    hourly_views = view_counts.groupBy("post_id", "hour").agg(
        *sums("views"), *ts_bounds
    )
    hourly_views = hourly_views.withColumns(
        {
            "before": F.sum("views").over(post_window.orderBy("hour")) - F.col("views"),
            "total": F.sum("views").over(post_window),
            "first_viewed_at": F.min("first").over(post_window),
            "last_viewed_at": F.max("last").over(post_window),
            "next": F.lead("first").over(post_window.orderBy("hour")),
        }
    )
    is_target_hour = (F.col("first") < first_day_end) & (
        F.coalesce("next", first_day_end) >= first_day_end
    )
    for decile in VIEW_DECAY_DECILES.values():
        is_target_hour |= contains_decile(decile)
    prior_views_in_hour = F.sum("views").over(
        Window.partitionBy("post_id", "hour").orderBy("ts")
    ) - F.col("views")
    target_hour_views = view_counts.join(
        hourly_views.filter(is_target_hour).drop("views"), ["post_id", "hour"]
    )
    age = seconds_between("first_viewed_at", "ts")
    return (
        target_hour_views.withColumn("before", F.col("before") + prior_views_in_hour)
        .groupBy("post_id", "first_viewed_at", "last_viewed_at")
        .agg(
            F.max(
                F.when(F.col("ts") < first_day_end, F.col("before") + F.col("views"))
            ).alias("first_day_views"),
            *(
                F.max(F.when(contains_decile(decile), age)).alias(name)
                for name, decile in VIEW_DECAY_DECILES.items()
            ),
        )
    )


def post_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each post's lifetime engagement and view decay metrics. Timing columns are null for posts with no views."""
    feed = (
        read_feed(spark, data_dir)
        .dropna(subset="post_id")
        .filter(is_view() | is_like())
    )
    views = F.count_if(is_view()).alias("views")
    likes = F.count_if(is_like()).alias("likes")
    user_counts = (
        F.count_if(F.col(name) > 0).alias(alias)
        for name, alias in (("views", "viewers"), ("likes", "likers"))
    )
    by_user = feed.groupBy("post_id", "user_id").agg(views, likes)
    post_totals = by_user.groupBy("post_id").agg(*sums("views", "likes"), *user_counts)
    view_counts = materialize(
        feed.filter(is_view()).groupBy("post_id", "ts").agg(views)
    )
    posts = post_totals.withColumn("ctr", ratio("likes", "views")).join(
        compute_view_timing(view_counts), "post_id", "left"
    )
    stored = store(
        posts.fillna(0, ["first_day_views"]),
        f"{resolve_output_dir(spark, output_dir)}/post_lifecycle",
    )
    release(view_counts)
    return stored
