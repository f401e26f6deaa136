"""Tests for graph algorithms on topologies missing from the sample logs: long chains, hubs and planted cliques."""

from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from appgauge.operators import skew
from appgauge.operators.communities import find_communities
from appgauge.operators.graphs import connected_components, page_rank
from appgauge.operators.paths import find_nearest_sources
from appgauge.plans.messenger.network import contact_communities
from appgauge.plans.messenger.sql import CONTACT_COMPONENTS_SQL, CONTACT_PAIRS_SQL
from appgauge.workspace import new_workspace_path
from tests.support import run_sql, values


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Lower the salting threshold so that small hubs count as hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)


def create_bidirectional_edges(spark, pairs):
    return spark.createDataFrame(
        [*pairs, *(pair[::-1] for pair in pairs)], "user_id bigint, peer_id bigint"
    )


@pytest.mark.usefixtures("narrow_lanes")
def test_long_chain_and_hub_each_form_one_component(spark):
    chain = [(user, user + 1) for user in range(299)]
    hub = [(user, 499) for user in range(300, 499)]
    components = connected_components(
        spark.range(501).toDF("user_id"), create_bidirectional_edges(spark, chain + hub)
    )
    member_counts = Counter(values(components, "component_id", "component_size"))
    assert member_counts == {(0, 300): 300, (300, 200): 200, (500, 1): 1}


@pytest.mark.usefixtures("narrow_lanes")
def test_merges_stars_connected_only_across_salt_buckets_of_hub(spark):
    pairs = [(user, peer) for user in range(3, 203) for peer in (user % 2, 2)]
    components = connected_components(
        spark.range(203).toDF("user_id"), create_bidirectional_edges(spark, pairs)
    )
    assert values(components, "component_id", "component_size") == [(0, 203)] * 203


@pytest.mark.usefixtures("narrow_lanes")
@pytest.mark.parametrize("middle", [12, 1500])
def test_finds_nearest_source_at_any_depth_and_breaks_ties_by_lowest_id(spark, middle):
    end = 2 * middle
    chain = [(user, user + 1) for user in range(end)]
    hub = [(middle, 2**62 + user) for user in range(60)]
    sources = spark.range(0, end + 1, end).toDF("user_id")
    reached = find_nearest_sources(
        sources, create_bidirectional_edges(spark, [*chain, *hub, (9000, 9001)])
    )
    expected_chain = [
        (user, min(user, end - user), 0 if user <= middle else end)
        for user in range(end + 1)
    ]
    assert values(reached, "user_id", "hops", "origin_id") == expected_chain + [
        (user, middle + 1, 0) for _, user in hub
    ]


def test_search_terminates_on_cycles_with_or_without_source(spark):
    cycles = [
        (start + user, start + (user + 1) % 9)
        for start in (0, 100)
        for user in range(9)
    ]
    reached = find_nearest_sources(
        spark.range(1).toDF("user_id"), create_bidirectional_edges(spark, cycles)
    )
    assert values(reached, "user_id", "hops") == [
        (user, min(user, 9 - user)) for user in range(9)
    ]


def test_checkpoints_of_completed_iterations_are_deleted(spark):
    workspace_dir = Path(urlparse(new_workspace_path(spark, "step")).path).parent
    count_before = len(list(workspace_dir.glob("step-*")))
    page_rank(
        create_bidirectional_edges(spark, [(1, 2), (2, 3)]).selectExpr(
            "*", "1 AS weight"
        ),
        8,
        0.85,
    )
    assert len(list(workspace_dir.glob("step-*"))) - count_before == 3


@pytest.mark.usefixtures("narrow_lanes")
def test_salt_bucket_count_is_set_per_key_for_any_number_of_hot_keys(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id < 45000, id % 1500, -1) AS key"
    )
    salt_counts = (
        skew.HotKeys.find(skewed_df, "key")
        .repeat(spark.range(-1, 1501).toDF("key"))
        .groupBy("key")
        .count()
    )
    assert Counter(values(salt_counts, "count")) == {(750,): 1, (2,): 1500, (1,): 1}


@pytest.mark.usefixtures("narrow_lanes")
def test_page_rank_matches_power_iteration(spark):
    edges = [
        *((0, user, user % 4 + 1) for user in range(1, 80)),
        *((user, user // 2, 2) for user in range(1, 40)),
    ]
    weights = np.zeros((80, 80))
    for sender, receiver, weight in edges:
        weights[sender, receiver] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(80, 1 / 80)
    for _ in range(6):
        expected = 0.3 / 80 + 0.7 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    scores = page_rank(
        spark.createDataFrame(edges, "user_id bigint, peer_id bigint, weight bigint"),
        6,
        0.7,
    )
    assert [score for _, score in values(scores)] == pytest.approx(expected, rel=1e-12)


@pytest.mark.usefixtures("narrow_lanes")
def test_detects_planted_cliques_despite_shared_hub(spark):
    cliques = [range(start, start + 8) for start in range(10, 170, 10)]
    pairs = [
        pair
        for clique in cliques
        for pair in [*combinations(clique, 2), (999, clique[0]), (999, clique[1])]
    ]
    community_by_user = dict(
        values(
            find_communities(create_bidirectional_edges(spark, pairs)),
            "user_id",
            "component_id",
        )
    )
    assert all(
        community_by_user[user] == clique[0] for clique in cliques for user in clique
    )


def test_community_detection_never_broadcasts_user_tables(spark, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    communities = find_communities(
        create_bidirectional_edges(
            spark, [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
        )
    )
    assert values(communities, "component_id") == [(0,)] * 5 + [(5,)] * 5
    communities.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_sample_communities_are_deterministic_and_connected_with_high_modularity(
    spark, sample_dir
):
    members = values(contact_communities(spark, sample_dir))
    assert values(contact_communities(spark, sample_dir)) == members
    pairs = values(
        run_sql(sample_dir, f"FROM ({CONTACT_PAIRS_SQL}) WHERE is_mutual"),
        "user_a",
        "user_b",
    )
    component = dict(
        values(run_sql(sample_dir, CONTACT_COMPONENTS_SQL), "user_id", "component_id")
    )
    community = {user: community_id for user, _, community_id, _ in members}
    degrees = Counter(user for pair in pairs for user in pair)
    sizes = Counter(community.values())

    assert members == [
        (user, degrees[user], community[user], sizes[community[user]])
        for user in sorted(degrees)
    ]
    for user, min_user_id in community.items():
        assert (
            min_user_id <= user
            and community[min_user_id] == min_user_id
            and component[min_user_id] == component[user]
        )
    internal_edge_fraction = sum(community[a] == community[b] for a, b in pairs) / len(
        pairs
    )
    volumes = Counter(community[user] for user in degrees.elements())
    assert (
        internal_edge_fraction
        - sum((volume / (2 * len(pairs))) ** 2 for volume in volumes.values())
        > 0.8
    )
