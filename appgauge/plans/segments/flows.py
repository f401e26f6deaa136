"""Message counts between sender and receiver segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appgauge.functions.counts import sums
from appgauge.functions.periods import utc_day
from appgauge.operators.skew import HotKeys
from appgauge.plans.ingest.profiles import build_profile_history
from appgauge.plans.segments.metrics import PROFILE
from appgauge.sources.events import app_events
from appgauge.sources.logs import read_logs
from appgauge.workspace import materialize_with_count


def segment_message_flows(
    spark: SparkSession, data_dir: str, *, dimensions: Sequence[str] = PROFILE
) -> DataFrame:
    """Count messages by day, dimension, sender segment and receiver segment.

    Messages contain only the sender's attributes. The receiver's come from an as-of lookup in their profile
    history on the message date, and are null if the receiver had not yet been active.
    """
    feed, messages = read_logs(spark, data_dir)
    profile_versions = build_profile_history(app_events(feed, messages)).select(
        F.col("user_id").alias("receiver_id"),
        F.col("valid_from").alias("event_date"),
        F.struct(*dimensions).alias("receiver"),
    )
    message_counts, row_count = materialize_with_count(
        messages.dropna(subset="receiver_id")
        .groupBy(
            F.struct("receiver_id", utc_day().alias("event_date")).alias(
                "receiver_day"
            ),
            *dimensions
        )
        .agg(F.count("*").alias("messages"))
    )
    latest_version = F.last("receiver", ignorenulls=True).over(
        Window.partitionBy("receiver_id").orderBy("event_date")
    )
    receiver_profiles = (
        message_counts.select("receiver_day", "receiver_day.*")
        .distinct()
        .unionByName(profile_versions, allowMissingColumns=True)
        .select("receiver_day", latest_version.alias("receiver"))
        .dropna(subset="receiver_day")
    )
    segment_pairs = (
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("sender_value"),
            F.col("receiver")[name].cast("string").alias("receiver_value"),
        )
        for name in dimensions
    )
    return (
        HotKeys.find(message_counts, "receiver_day", row_count)
        .join(message_counts, receiver_profiles)
        .select(
            "receiver_day.event_date", F.inline(F.array(*segment_pairs)), "messages"
        )
        .groupBy("event_date", "dimension", "sender_value", "receiver_value")
        .agg(*sums("messages"))
    )
