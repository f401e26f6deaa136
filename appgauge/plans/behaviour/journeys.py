"""User journeys: sessionization and funnel analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.periods import seconds_between, utc_day
from appgauge.operators.skew import HotKeys
from appgauge.operators.spans import merge_sessions, build_partial_sessions
from appgauge.sources.events import ACTIVITY_COUNTS, read_events
from appgauge.workspace import materialize_with_count

SESSION_GAP = timedelta(minutes=30)


def user_sessions(
    spark: SparkSession, data_dir: str, *, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's feed and messenger events, splitting on inactivity gaps longer than `pause`."""
    count_cols = ["events", *ACTIVITY_COUNTS]
    partial_sessions = build_partial_sessions(
        read_events(spark, data_dir), ["user_id"], pause, count_cols
    )
    return merge_sessions(partial_sessions, ["user_id"], pause, count_cols)


def feed_to_messenger_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user counts for the view -> like -> message funnel and the mean time to convert.

    Each step is the earliest matching event at or after the previous step. Joins are salted for skewed user-day
    keys and aggregated immediately, so a hot key's events never all end up in a single task.
    """
    user_day = F.struct(utc_day().alias("day"), "user_id").alias("user_day")
    events, event_count = materialize_with_count(
        read_events(spark, data_dir)
        .filter(F.greatest(*ACTIVITY_COUNTS) > 0)
        .groupBy(
            user_day,
            *ACTIVITY_COUNTS,
            F.when(F.col("views") == 0, F.col("ts")).alias("unless_view")
        )
        .agg(F.min("ts").alias("ts"))
        .drop("unless_view")
    )
    hot_keys = HotKeys.find(events, "user_day", event_count)

    def find_next_step(
        prev_step: DataFrame, count_col: str, prev_ts_col: str, output_col: str
    ) -> DataFrame:
        candidates = hot_keys.join(
            events.filter(F.col(count_col) > 0), prev_step
        ).filter(F.col("ts") >= F.col(prev_ts_col))
        return candidates.groupBy("user_day", "viewed_at").agg(
            F.min("ts").alias(output_col)
        )

    viewed = events.filter(F.col("views") > 0).select(
        "user_day", F.col("ts").alias("viewed_at")
    )
    liked = find_next_step(viewed, "likes", "viewed_at", "liked_at")
    messaged = find_next_step(liked, "messages", "liked_at", "messaged_at")
    return (
        viewed.unionByName(liked, allowMissingColumns=True)
        .unionByName(messaged, allowMissingColumns=True)
        .groupBy("user_day.day")
        .agg(
            F.count_if(F.isnull(F.coalesce("liked_at", "messaged_at"))).alias("viewed"),
            F.count("liked_at").alias("liked"),
            F.count("messaged_at").alias("messaged"),
            F.avg(seconds_between("viewed_at", "messaged_at")).alias("mean_seconds"),
        )
    )
