"""Normalize both logs to a common event schema, so that app-wide jobs need one aggregation and no join.

An event has `product`, `ts`, `arrived_at` (if present in its log), `user_id`, the user's attributes, and the
counters `events`, `views`, `likes` and `messages`, each 0 or 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import alias_columns, indicator
from appgauge.sources.logs import read_logs
from appgauge.sources.schemas import ATTRIBUTES

FEED = "Feednews"
MESSENGER = "Messages"
PRODUCTS = (FEED, MESSENGER)

ACTIVITY_COUNTS = ("views", "likes", "messages")


def is_view() -> Column:
    """Return whether a feed row is a view. The action must match exactly."""
    return F.col("action") == "view"


def is_like() -> Column:
    """Return whether a feed row is a like. The action must match exactly."""
    return F.col("action") == "like"


def feed_events(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the common event schema."""
    return _to_events(
        feed,
        FEED,
        views=indicator(is_view()),
        likes=indicator(is_like()),
        messages=F.lit(0),
    )


def message_events(messages: DataFrame) -> DataFrame:
    """Convert messages to the common event schema, attributing each to its sender."""
    return _to_events(
        messages, MESSENGER, views=F.lit(0), likes=F.lit(0), messages=F.lit(1)
    )


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the union of feed and message events."""
    return feed_events(feed).unionByName(message_events(messages))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs as a single DataFrame of events."""
    return app_events(*read_logs(spark, data_dir))


def message_sides(messages: DataFrame) -> DataFrame:
    """Explode each message into one row for its sender and one for its receiver, if it has one.

    `user_id` becomes that participant and `peer_id` the other party. Exactly one of `messages_sent` and
    `messages_received` is 1.
    """
    is_sender = F.col("messages_sent") == 1
    participants = messages.withColumn(
        "messages_sent", F.explode(F.lit([1, 0]))
    ).withColumns(
        {
            "user_id": F.when(is_sender, F.col("user_id")).otherwise(
                F.col("receiver_id")
            ),
            "peer_id": F.when(is_sender, F.col("receiver_id")).otherwise(
                F.col("user_id")
            ),
            "messages_received": 1 - F.col("messages_sent"),
        }
    )
    return participants.filter(F.col("user_id").isNotNull()).drop("receiver_id")


def _to_events(log: DataFrame, product: str, **counters: Column) -> DataFrame:
    return log.select(
        F.lit(product).alias("product"),
        *(name for name in ("ts", "arrived_at") if name in log.columns),
        "user_id",
        *ATTRIBUTES,
        F.lit(1).alias("events"),
        *alias_columns(counters),
    )
