"""Test the conversation trie against a brute-force index of all prefixes. All chat turns here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from appgauge.llm.queries import conversation_prefixes
from appgauge.llm.trie import build_prefix_trie, with_ending_digests
from tests.llm.support import sort_rows, read_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_trie_nodes(conversations):
    """Return the expected trie nodes for a mapping of conversation ID to a list of `(role, text)` turns."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_node_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = len(ids), len(children[node]), leaf_counts[node], saved_tokens[node]
        parent_conv_id = members[node[:-1]][0] if node else None
        return (
            ids[0],
            len(node),
            parent_conv_id,
            *stats,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sort_rows(build_node_row(node, ids) for node, ids in members.items())


def build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), ids_df, **options
    )


def collect_nodes(trie):
    return sort_rows(map(tuple, with_ending_digests(trie).select(*COLUMNS).collect()))


def generate_branching_conversations(seed, count):
    """Generate conversations that each extend a prefix of an earlier one.

    This makes them branch and terminate at every depth, including across depth bands.
    """
    rng, paths = random.Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(paths)[: rng.choice([0, 1, 3, 6, 7, 8, 15, 16, 40])]
        n_extra_turns = rng.choice([0, 0, 1, 2, 7, 9, 20])
        paths.append(
            prefix
            + [
                (rng.choice(["user", "bot"]), rng.choice(["", "hi", "ça 🙂"]))
                for _ in range(n_extra_turns)
            ]
        )
    return dict(zip(rng.sample(range(-500, 500), len(paths)), paths))


def test_small_trie_matches_hand_computed_result(spark):
    hello = ("user", "hello")
    yes = ("bot", "yes")
    no = ("bot", "no")
    trie = build_trie(
        spark, {10: [hello, yes], 9: [hello, yes], 3: [hello, no], 4: [hello], 1: []}
    )
    assert sort_rows(map(tuple, trie.nodes.collect())) == [
        (1, 0, None, 5, 1, 2, 18),
        (3, 1, 1, 4, 2, 2, 18),
        (3, 2, 3, 1, 0, 1, 0),
        (9, 2, 3, 2, 0, 1, 3),
    ]
    assert sort_rows(map(tuple, trie.endings.collect())) == [
        (1, 0, [1]),
        (3, 1, [4]),
        (3, 2, [3]),
        (9, 2, [9, 10]),
    ]


@pytest.mark.parametrize(
    ("seed", "shard_turns"), [(1, 1 << 18), (2, 900), (3, 150), (4, 40)]
)
def test_matches_reference_for_any_shard_count(spark, seed, shard_turns):
    conversations = generate_branching_conversations(seed, 150)
    assert collect_nodes(
        build_trie(spark, conversations, shard_turns=shard_turns)
    ) == reference_trie_nodes(conversations)


def test_duplicate_conversations_are_split_across_shards_and_merged(spark):
    duplicates = dict.fromkeys(
        range(990, 1290), [("user", "hello"), ("bot", "welcome")]
    )
    conversations = duplicates | {
        n: [("user", "hello"), ("bot", str(n))] for n in range(300)
    }
    trie = build_trie(spark, conversations, shard_turns=150)
    assert collect_nodes(trie) == reference_trie_nodes(conversations)
    assert max(len(row.members) for row in trie.endings.collect()) < 100


def test_handles_nulls_duplicates_long_conversations_and_conflicting_columns(spark):
    long_conv = [("user", str(n % 5)) for n in range(700)]
    rows = [
        (1, None, None, "first"),
        (1, -5, "", None),
        (2, 0, "", "first"),
        (2, 1, None, ""),
        (2, 1, None, ""),
    ]
    rows += [
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
        (None, 0, "user", "lost"),
        (2**63 - 1, 0, "user", "x" * 10**6),
    ]
    rows += [
        (conv_id, n, *turn)
        for conv_id, size in ((5, 700), (-(2**63), 650))
        for n, turn in enumerate(long_conv[:size])
    ]
    expected = {
        1: [("", "first"), ("", "")],
        2: [("", "first"), ("", ""), ("", "")],
        3: [("a", "b:c")],
    }
    expected |= {
        4: [("a:b", "c")],
        2**63 - 1: [("user", "x" * 10**6)],
        5: long_conv,
        -(2**63): long_conv[:650],
    }
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS step", "2 AS depth")
    assert collect_nodes(build_prefix_trie(turns_df)) == reference_trie_nodes(expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, None, "user", "b"),
        (2, None, "user", "a"),
    ]
    assert [
        node[3]
        for node in collect_nodes(
            build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    ] == [2, 2, 2]


@pytest.mark.parametrize("conversations", [{}, dict.fromkeys(range(5), [])])
def test_no_turns_yields_at_most_a_root_node(spark, conversations):
    assert collect_nodes(
        build_trie(spark, conversations, shard_turns=2)
    ) == reference_trie_nodes(conversations)


def test_query_matches_reference(spark, large_sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(
        read_rows(large_sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append(tuple(turn))
    nodes_df = conversation_prefixes(spark, large_sample_dir).select(*COLUMNS)
    assert sort_rows(map(tuple, nodes_df.collect())) == reference_trie_nodes(
        conversations
    )
