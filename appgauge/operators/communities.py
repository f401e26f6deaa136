"""Deterministic community detection: partition a graph into densely connected groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.operators.graphs import Graph, connected_components
from appgauge.operators.ranking import first_per_group
from appgauge.operators.skew import HotKeys
from appgauge.workspace import materialize, release


def find_communities(edges: DataFrame) -> DataFrame:
    """Return `degree`, `component_id` and `component_size` for each user in `edges`, which must list both directions.

    Label propagation (Raghavan et al., 2007) finds small clusters (`circle`), iterating while modularity improves.
    Each cluster then merges with the neighbouring cluster that gives the largest positive modularity gain.
    Communities are the connected components of the edges within clusters and between merged clusters.
    """
    with Graph(edges) as graph:
        users = materialize(
            graph.links.groupBy("user_id").agg(F.count("*").alias("degree"))
        )
        labels = users.select(
            "user_id",
            F.col("user_id").alias("circle"),
            F.col("degree").alias("founder_degree"),
        )
        labelled_edges = _label_edges(graph, labels)
        modularity = _scaled_modularity(labelled_edges, graph.size)
        while True:
            votes = labelled_edges.select(
                "user_id", "peer_circle", "founder_degree"
            ).toDF(*labels.columns)
            new_labels = materialize(_select_majority_label(votes.union(labels)))
            relabelled_edges = _label_edges(graph, new_labels)
            new_modularity = _scaled_modularity(relabelled_edges, graph.size)
            if new_modularity <= modularity:
                break
            release(labels, labelled_edges)
            labels, labelled_edges, modularity = (
                new_labels,
                relabelled_edges,
                new_modularity,
            )
    release(labels, new_labels, relabelled_edges)

    internal_edges = labelled_edges.filter(
        F.col("circle") == F.col("peer_circle")
    ).select("user_id", "peer_id")
    return connected_components(
        users, internal_edges.unionByName(_best_merge_edges(labelled_edges, graph.size))
    )


def _label_edges(graph: Graph, labels: DataFrame) -> DataFrame:
    """Label each edge with its endpoints' clusters (`circle`, `peer_circle`) and the peer's `founder_degree`."""
    peers = graph.send(labels.select("user_id", F.struct("*").alias("peer"))).select(
        "user_id", "peer.*"
    )
    peers = peers.toDF("user_id", "peer_id", "peer_circle", "founder_degree")
    return materialize(graph.hubs.merge_join(peers, labels.select("user_id", "circle")))


def _scaled_modularity(labelled_edges: DataFrame, size: int) -> int:
    """Return modularity times the squared edge count, an exact integer that is independent of summation order."""
    internal_count = F.count_if(F.col("circle") == F.col("peer_circle"))
    volume = F.count("*").cast("decimal(18)")
    terms = labelled_edges.groupBy("circle").agg(
        (internal_count.cast("decimal(18)") * size - volume * volume).alias("term")
    )
    return int(terms.agg(F.sum("term")).first()[0] or 0)


def _select_majority_label(votes: DataFrame) -> DataFrame:
    """Select the most frequent label for each user.

    Ties go to the label whose seed vertex has the lowest degree, so a hub cannot absorb its neighbours.
    """
    vote_counts = votes.groupBy("user_id", "circle", "founder_degree").count()
    order = [F.desc("count"), "founder_degree", F.xxhash64("circle"), "circle"]
    return first_per_group(vote_counts, ["user_id"], order).drop("count")


def _best_merge_edges(labelled_edges: DataFrame, size: int) -> DataFrame:
    """Return one edge from each cluster to the neighbouring cluster with the largest positive modularity gain."""
    volumes = labelled_edges.groupBy("circle").agg(
        F.count("*").cast("double").alias("volume")
    )
    cluster_pairs = (
        labelled_edges.filter(F.col("circle") != F.col("peer_circle"))
        .groupBy("circle", "peer_circle")
        .agg(
            F.count("*").alias("links"),
            F.min(F.struct("user_id", "peer_id")).alias("bridge"),
        )
    )
    hot_keys = HotKeys.find(labelled_edges, "circle", size)
    with_volumes = hot_keys.merge_join(cluster_pairs, volumes)
    with_volumes = hot_keys.on("peer_circle").merge_join(
        with_volumes, volumes.toDF("peer_circle", "peer_volume")
    )
    gains = with_volumes.withColumn(
        "gain", F.col("links") - F.col("volume") * F.col("peer_volume") / F.lit(size)
    )
    best_merges = first_per_group(
        gains.filter(F.col("gain") > 0), ["circle"], [F.desc("gain"), "peer_circle"]
    )
    return best_merges.select("bridge.*")
