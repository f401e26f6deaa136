"""Multi-source shortest paths over the user graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.operators.graphs import Graph
from appgauge.workspace import materialize, materialize_with_metrics, release


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable user's `hops` to the nearest source, breaking ties by the smallest `origin_id`.

    Every edge must appear once in each direction. In each iteration, users whose shortest path improved propagate
    it to their neighbours, until convergence. Shortcut edges are added first, so traversing a chain takes two
    iterations regardless of its length.
    """
    edges = materialize(edges.select("user_id", "peer_id"))
    sources = materialize(sources.select("user_id").distinct())
    shortcuts = _build_chain_shortcuts(edges, sources)
    bidirectional_shortcuts = shortcuts.union(
        shortcuts.select("peer_id", "user_id", "length")
    )

    initial_route = F.struct(
        F.lit(0).alias("hops"), F.col("user_id").alias("origin_id")
    )
    visited = sources.withColumns({"route": initial_route, "improved": F.lit(True)})
    has_updates = True
    with Graph(
        edges.withColumn("length", F.lit(1)).union(bidirectional_shortcuts)
    ) as graph:
        while has_updates:
            extended_route = F.col("route").withField(
                "hops", F.col("route.hops") + F.col("length")
            )
            candidates = graph.send(visited.filter("improved")).select(
                "user_id", extended_route.alias("route")
            )
            best_routes = (
                candidates.unionByName(
                    visited.withColumn("known", F.col("route")),
                    allowMissingColumns=True,
                )
                .groupBy("user_id")
                .agg(
                    F.min("route").alias("route"),
                    (~F.min("route").eqNullSafe(F.min("known"))).alias("improved"),
                )
            )
            previous, (visited, metrics) = visited, materialize_with_metrics(
                best_routes, improving=F.count_if("improved")
            )
            has_updates = metrics["improving"]
            release(previous)
    release(edges, sources, graph.links)
    return visited.select("user_id", "route.*")


def _build_chain_shortcuts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build edges weighted by `length` from each interior vertex of a chain to both ends, using pointer doubling.

    An interior vertex has degree 2 and is not a source. Each walk has an entry and an exit edge, and each iteration
    appends the walk that starts at its exit. Once the number of growing walks repeats, only cycles remain.
    """
    interior_vertices = (
        edges.groupBy("user_id")
        .agg(
            F.count("*").alias("degree"),
            F.min("peer_id").alias("left"),
            F.max("peer_id").alias("right"),
        )
        .filter(F.col("degree") == 2)
        .join(sources, "user_id", "left_anti")
    )
    directions = (
        F.struct(
            F.array(prev_col, "user_id").alias("entry"),
            F.array("user_id", next_col).alias("exit"),
        )
        for prev_col, next_col in (("left", "right"), ("right", "left"))
    )
    walks = materialize(
        interior_vertices.select(
            F.inline(F.array(*directions)), F.lit(1).alias("length")
        )
    )
    seen_counts = {0}
    while True:
        next_walks = walks.select("entry", "exit", "length").toDF(
            "exit", "next_exit", "added"
        )
        doubled = (
            walks.drop("added")
            .join(next_walks, "exit", "left")
            .withColumns(
                {
                    "exit": F.coalesce("next_exit", "exit"),
                    "length": F.col("length") + F.zeroifnull("added"),
                }
            )
        )
        previous, (walks, metrics) = walks, materialize_with_metrics(
            doubled.drop("next_exit"), growing=F.count("added")
        )
        release(previous)
        if metrics["growing"] in seen_counts:
            endpoints = F.col("entry")[1].alias("user_id"), F.col("exit")[1].alias(
                "peer_id"
            )
            return walks.filter(F.col("length") > 1).select(*endpoints, "length")
        seen_counts.add(metrics["growing"])
