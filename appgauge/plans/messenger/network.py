"""Conversation graph analytics. Two users are contacts if each has sent the other a message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.operators.communities import find_communities
from appgauge.operators.graphs import connected_components, page_rank
from appgauge.operators.paths import find_nearest_sources
from appgauge.plans.messenger.contacts import filter_peer_messages
from appgauge.sources.events import app_events, message_sides
from appgauge.sources.logs import read_logs, read_messages


def messenger_users(messages: DataFrame) -> DataFrame:
    """Return the distinct users who sent or received a message."""
    return message_sides(messages).select("user_id").distinct()


def contact_edges(messages: DataFrame) -> DataFrame:
    """Return a (`user_id`, `peer_id`) edge in each direction for every pair of contacts."""
    sides_by_pair = message_sides(filter_peer_messages(messages)).groupBy(
        "user_id", "peer_id"
    )
    is_mutual = F.min("messages_sent") < F.max("messages_sent")
    return (
        sides_by_pair.agg(is_mutual.alias("is_mutual"))
        .filter("is_mutual")
        .drop("is_mutual")
    )


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph, each labelled with its minimum user ID."""
    messages = read_messages(spark, data_dir)
    return connected_components(
        messenger_users(messages), contact_edges(messages)
    ).select("user_id", "component_id", "component_size")


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities among users who have contacts, labelling each with its minimum user ID."""
    return find_communities(contact_edges(read_messages(spark, data_dir))).select(
        "user_id",
        F.col("degree").alias("contacts"),
        F.col("component_id").alias("community_id"),
        F.col("component_size").alias("community_size"),
    )


def hops_from_ads_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each messenger user's hop count to the nearest ad-acquired user, or null if none is reachable."""
    feed, messages = read_logs(spark, data_dir)
    ads_users = app_events(feed, messages).filter(F.col("source") == "ads")
    distances = find_nearest_sources(
        ads_users, contact_edges(messages)
    ).withColumnRenamed("origin_id", "nearest_ads_user")
    return messenger_users(messages).join(distances, "user_id", "left")


def messenger_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank users by PageRank over sender-to-receiver edges weighted by message count."""
    edges = filter_peer_messages(read_messages(spark, data_dir)).groupBy(
        "user_id", F.col("receiver_id").alias("peer_id")
    )
    return page_rank(edges.agg(F.count("*").alias("weight")), iterations, damping)
