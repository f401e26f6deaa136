"""Graph algorithms implemented as iterative joins.

Edges are directed from `user_id` to `peer_id`. Each iteration is materialized to the shared folder, which truncates
the lineage and limits recomputation after executor loss to the current iteration. High-degree users are salted.
User tables use sort-merge joins: their files are so small that Spark would otherwise rebroadcast them every iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize_with_count, materialize_with_metrics, release

MIN_EDGES_PER_TASK = 20_000


class Graph:
    """A materialized edge list (`links`) with its edge count (`size`) and hot keys (`hubs`).

    Use it as a context manager when calling `send`. The edges are partitioned once and cached, so only the
    user table is shuffled for the join in each iteration.
    """

    def __init__(self, edges: DataFrame):
        self.links, self.size = materialize_with_count(edges)
        self.hubs = HotKeys.find(self.links, "user_id", self.size)
        # Spark does not coalesce small partitions of a cached table, so scale the partition count with the edge count.
        max_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_key = self.hubs.join_key
        num_partitions = min(1 + self.size // MIN_EDGES_PER_TASK, max_partitions)
        self._placed = (
            self.hubs.split(self.links)
            .repartition(num_partitions, *join_key)
            .sortWithinPartitions(*join_key)
        )

    def __enter__(self) -> "Graph":
        self._placed.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._placed.unpersist()

    def send(self, users: DataFrame) -> DataFrame:
        """Send each user's row as a message along their outgoing edges, setting `user_id` to the recipient."""
        messages = self._placed.join(
            self.hubs.repeat(users).hint("merge"), self.hubs.join_key
        )
        return messages.drop(*self.hubs.join_key).withColumnRenamed(
            "peer_id", "user_id"
        )


def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` (the minimum reachable id) and `component_size` to `users`, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain of a thousand users takes ten iterations.
    """
    endpoints = edges.select(
        F.greatest("user_id", "peer_id").alias("high"),
        F.least("user_id", "peer_id").alias("low"),
    )
    star_edges, size = materialize_with_count(
        endpoints.filter(F.col("high") > F.col("low")).distinct()
    )
    changed_count = size
    while changed_count:
        previous = star_edges
        star_edges, metrics = materialize_with_metrics(
            _run_star_iteration(star_edges, size),
            size=F.count("*"),
            moved=F.count_if("moved"),
        )
        release(previous)
        size = metrics["size"]
        changed_count = metrics["moved"]

    roots = star_edges.select(
        F.col("high").alias("user_id"), F.col("low").alias("component_id")
    )
    sizes = roots.groupBy("component_id").agg(
        (F.count("*") + 1).alias("component_size")
    )
    members = users.join(roots.hint("merge"), "user_id", "left")
    members = members.withColumn("component_id", F.coalesce("component_id", "user_id"))
    return (
        HotKeys.find(roots, "component_id", size)
        .merge_join(members, sizes, "left")
        .fillna(1, ["component_size"])
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return a `score` for each user in `edges` after a fixed number of PageRank iterations, weighted by `weight`.

    Dangling nodes (users with no outgoing edges) redistribute their score uniformly, so the scores sum to 1.
    """
    graph = Graph(edges)
    endpoints = graph.links.select("user_id", "weight").union(
        graph.links.select("peer_id", F.lit(0))
    )
    users, user_count = materialize_with_count(
        endpoints.groupBy("user_id").agg(F.sum("weight").alias("outflow"))
    )
    if not user_count:
        return users.select("user_id", F.lit(0.0).alias("score"))

    previous = scores = users.withColumn("score", F.lit(1 / user_count))
    with graph:
        for _ in range(iterations):
            inflow = F.col("score") * F.col("weight") / F.col("outflow")
            contributions = graph.send(scores).select("user_id", inflow.alias("inflow"))
            totals = (
                contributions.unionByName(
                    users.withColumn("inflow", F.lit(0.0)), allowMissingColumns=True
                )
                .groupBy("user_id")
                .agg(F.sum("inflow").alias("inflow"), F.max("outflow").alias("outflow"))
            )
            totals, metrics = materialize_with_metrics(totals, passed=F.sum("inflow"))
            release(previous)
            previous = totals
            # Redistribute the teleport and dangling-node mass uniformly.
            base_score = (1 - damping * metrics["passed"]) / user_count
            scores = totals.select(
                "user_id",
                "outflow",
                (damping * F.col("inflow") + base_score).alias("score"),
            )
    return scores.drop("outflow")


def _run_star_iteration(star_edges: DataFrame, size: int) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Redirect each edge to its `low` endpoint's minimum neighbour, then connect each user's lower neighbours to
    the smallest of them.
    """
    star_edges = star_edges.select("high", "low")
    parents = (
        star_edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    large_star_edges = (
        HotKeys.find(star_edges, "low", size)
        .merge_join(star_edges, parents, "left")
        .groupBy("high", F.coalesce("parent", "low").alias("low"))
        .agg(F.bool_or(F.col("parent").isNotNull()).alias("moved"))
    )
    # The minimum per salt bucket can replace the overall minimum, but another iteration must then connect the buckets.
    hot_keys = HotKeys.find(star_edges, "high", size)
    is_min = F.col("low") == F.col("least")
    return (
        hot_keys.split(large_star_edges)
        .withColumn("least", F.min("low").over(Window.partitionBy(*hot_keys.join_key)))
        .select(
            F.when(is_min, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min | bool(hot_keys)).alias("moved"),
        )
    )
