"""Read the logs as splits with disjoint user-days, so that per-user jobs can process each split independently.

Unbucketed logs form one split. Logs registered in the catalog by `log_bucketing` form two. Most users are in tables
co-bucketed by user, so their feed rows and their sent and received messages can be combined without a shuffle.
The few heavy users who would skew a bucket are in unbucketed tables, and are aggregated across many tasks as usual.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.sources.events import message_sides
from appgauge.sources.logs import input_database, read_logs

# The (feed, message sides) table names for each split.
BUCKETED_TABLES = ("feed_by_user", "message_sides_by_user")
HEAVY_USER_TABLES = ("feed_of_heavy_users", "message_sides_of_heavy_users")
# Name of `user_id` in these tables. Spark detects that a union's inputs are co-bucketed only if the column is renamed.
USER_COLUMN = "user_key"


class UserLogs(NamedTuple):
    """All `feed` rows, sent `messages` and sender/receiver `sides` (see `message_sides`) for a set of user-days."""

    feed: DataFrame
    messages: DataFrame
    sides: DataFrame


def read_user_logs(
    spark: SparkSession,
    data_dir: str,
    time_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[UserLogs]:
    """Read the splits of an input, applying `time_filter` to each."""
    database = input_database(data_dir)
    if not database or not spark.catalog.tableExists(
        f"{database}.{BUCKETED_TABLES[0]}"
    ):
        feed, messages = map(time_filter, read_logs(spark, data_dir))
        return [UserLogs(feed, messages, message_sides(messages))]

    def read(table_name: str) -> DataFrame:
        return time_filter(spark.table(f"{database}.{table_name}")).withColumnRenamed(
            USER_COLUMN, "user_id"
        )

    return [
        UserLogs(read(feed), _sent_messages(read(sides)), read(sides))
        for feed, sides in (BUCKETED_TABLES, HEAVY_USER_TABLES)
    ]


def get_scans(splits: Sequence[UserLogs]) -> list[DataFrame]:
    """Return the `feed` and `sides` DataFrames of every split."""
    return [df for split in splits for df in (split.feed, split.sides)]


def _sent_messages(sides: DataFrame) -> DataFrame:
    sent = sides.filter(F.col("messages_sent") == 1).drop(
        "messages_sent", "messages_received"
    )
    return sent.withColumnRenamed("peer_id", "receiver_id")
