"""Message and contact metrics per user and per pair of users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.clock import DAY
from appgauge.functions.counts import sum_if, sums
from appgauge.functions.periods import seconds_between, utc_day
from appgauge.functions.ratios import ratio
from appgauge.operators.asof import asof_match_forward
from appgauge.operators.quantiles import exact_quantiles, value_counts
from appgauge.plans.segments.metrics import PROFILE
from appgauge.sizing import bounded_tasks
from appgauge.sources.events import message_sides
from appgauge.sources.logs import read_messages


def filter_peer_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose receiver is non-null and differs from the sender."""
    return messages.filter(F.col("user_id") != F.col("receiver_id"))


def messenger_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and received messages, and distinct contacts in each direction, per user and day."""
    return (
        message_sides(read_messages(spark, data_dir))
        .groupBy(utc_day().alias("event_date"), "user_id", "peer_id")
        .agg(*sums("messages_sent", "messages_received"))
        .groupBy("event_date", "user_id")
        .agg(
            *sums("messages_sent"),
            F.count_if(
                (F.col("messages_sent") > 0) & F.col("peer_id").isNotNull()
            ).alias("users_sent"),
            *sums("messages_received"),
            F.count_if(F.col("messages_received") > 0).alias("users_received"),
        )
    )


def received_by_sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages and distinct senders per day, receiver and sender profile."""
    return (
        read_messages(spark, data_dir)
        .dropna(subset="receiver_id")
        .groupBy(utc_day().alias("event_date"), "receiver_id", *PROFILE)
        .agg(
            F.count("*").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, active days, first and last timestamps and a mutual flag per unordered user pair."""
    return (
        filter_peer_messages(read_messages(spark, data_dir))
        .withColumns(
            {
                "user_a": F.least("user_id", "receiver_id"),
                "user_b": F.greatest("user_id", "receiver_id"),
            }
        )
        .groupBy("user_a", "user_b")
        .agg(
            F.count_if(F.col("user_id") < F.col("receiver_id")).alias("a_to_b"),
            F.count_if(F.col("user_id") > F.col("receiver_id")).alias("b_to_a"),
            (F.min("user_id") < F.max("user_id")).alias("is_mutual"),
            F.count_distinct(utc_day()).alias("active_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def message_reply_times(
    spark: SparkSession, data_dir: str, *, patience: timedelta = DAY
) -> DataFrame:
    """Compute the daily reply rate and exact median reply time, counting replies within the `patience` timeout."""
    # A reply is the next message that the sender receives from the same peer.
    messages = filter_peer_messages(read_messages(spark, data_dir)).select(
        "user_id", "receiver_id", "ts"
    )
    sides = message_sides(messages.distinct()).select(
        "user_id",
        "peer_id",
        "ts",
        (F.col("messages_sent") == 1).alias("is_probe"),
        (F.col("messages_received") == 1).alias("is_target"),
    )
    sent = asof_match_forward(
        sides, ["user_id", "peer_id"], patience, strict=True
    ).withColumn("day", utc_day())
    with bounded_tasks(spark, messages):
        reply_time_counts = value_counts(
            sent, ["day"], seconds_between("ts", "matched_ts")
        )
    return (
        reply_time_counts.groupBy("day")
        .agg(
            F.sum("weight").alias("messages"),
            sum_if(F.col("value").isNotNull(), "weight").alias("replied"),
        )
        .withColumn("reply_rate", ratio("replied", "messages"))
        .join(
            exact_quantiles(reply_time_counts, ["day"], {"median_seconds": 0.5}),
            "day",
            "left",
        )
    )
