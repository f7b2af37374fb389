"""Tests for the conversation trie against a brute-force prefix dictionary. All chat turns are synthetic."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from vacancyflow.llm import prefix_trie
from vacancyflow.llm.parentheses import BalancedParentheses
from vacancyflow.llm.prefix_trie import (
    PrefixTrie,
    compute_ending_digests,
    build_turn_steps,
)
from vacancyflow.llm.queries import prefix_report
from vacancyflow.llm.sharded_trie import ShardedTrie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_random_tree(seed: int, n_nodes: int, descend_probability: float) -> np.ndarray:
    rng, bits, depth = random.Random(seed), [True], 1
    for _ in range(n_nodes - 1):
        while depth > 1 and rng.random() > descend_probability:
            bits.append(False)
            depth -= 1
        bits.append(True)
        depth += 1
    return np.array(bits + [False] * depth)


@settings(deadline=None)
@given(
    st.integers(0, 999), st.integers(1, 1500), st.sampled_from([0, 0.3, 0.5, 0.6, 1])
)
def test_balanced_parentheses_match_stack_based_reference(
    seed, n_nodes, descend_probability
):
    bits = make_random_tree(seed, n_nodes, descend_probability)
    stack = []
    closes = {}
    parents = {}
    for position, bit in enumerate(bits):
        if bit:
            parents[position] = stack[-1] if stack else None
            stack.append(position)
        else:
            closes[stack.pop()] = position
    tree = BalancedParentheses(bits)
    positions = np.arange(len(bits))
    assert tree.find_close(tree.opens).tolist() == [closes[node] for node in parents]
    assert tree.parent_close(tree.opens[1:]).tolist() == [
        closes[parent] for parent in list(parents.values())[1:]
    ]
    assert tree.excess(positions).tolist() == np.cumsum(2 * bits - 1).tolist()
    leaves = [node for node in parents if closes[node] == node + 1]
    assert (
        tree.leaf_rank(positions).tolist()
        == np.searchsorted(leaves, positions).tolist()
    )


def make_conversation_turns(seed: int, count: int) -> list[tuple]:
    """Generate turns from a small set of texts so conversations share long prefixes, prefix one another or are duplicates."""
    rng = random.Random(seed)
    conv_ids = rng.sample(range(-50, 5000), count)
    texts = ["hello there", "hello there", "one two three", ""]
    return [
        (conv_id, turn, "ab"[turn % 2], rng.choice(texts))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 6))
    ]


def collect_trie_nodes(trie: PrefixTrie) -> list[tuple]:
    nodes = (
        trie.nodes()
        .drop("tokens")
        .join(compute_ending_digests(trie.endings()), ["conv_id", "depth"], "left")
    )
    return collect_sorted(nodes.fillna(brute_force.sha256("")))


@pytest.mark.parametrize(
    ("shard_turns", "band_turns"), [(1, 100), (17, 2), (10_000, 1)]
)
def test_trie_is_independent_of_shard_and_band_size(spark, shard_turns, band_turns):
    turns = make_conversation_turns(shard_turns, 400)
    trie = PrefixTrie(
        build_turn_steps(make_df(spark, turns, TURNS_SCHEMA)), shard_turns, band_turns
    )
    assert collect_trie_nodes(trie) == brute_force.build_trie_nodes(
        brute_force.group_conversations(turns)
    )


def test_shard_boundary_paths_merge_when_broadcast_limit_is_exceeded(
    spark, little_broadcast_room
):
    turns = make_conversation_turns(3, 120) + make_conversation_turns(3, 120)[:150]
    trie = PrefixTrie(
        build_turn_steps(make_df(spark, turns, TURNS_SCHEMA)),
        shard_turns=25,
        band_turns=3,
    )
    assert collect_trie_nodes(trie) == brute_force.build_trie_nodes(
        brute_force.group_conversations(turns)
    )


def test_edge_case_turn_order_and_counts_match_brute_force(spark):
    long_text = "word\t" * 200_000
    turns = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (1, 5, "user", "a  a"),
        (1, 5, "assistant", "z"),
        (2, -1, "", ""),
        (2, 0, "assistant", "z"),
        (2, 0, "assistant", "z"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (2**62, 0, "user", long_text),
        (-7, 0, "user", long_text),
        (8, 0, "user", long_text + "😀"),
        (None, 0, "user", "lost"),
        *(
            (conv_id, turn, "user", f"turn {turn}")
            for conv_id in (10, 9)
            for turn in range(600 + conv_id)
        ),
    ]
    conflicting_columns = ("path", "count", "step", "shard", "depth", "prefix", "a.b")
    df = make_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", *(f"1 AS `{name}`" for name in conflicting_columns)
    )
    assert collect_sorted(
        prefix_report(build_turn_steps(df))
    ) == brute_force.build_trie_nodes(brute_force.group_conversations(turns))


def test_empty_conversations_end_at_root_and_empty_input_has_no_nodes(spark):
    empty_conversations_df = make_df(
        spark,
        [(conv_id, 0, None) for conv_id in (3, 10, 2)],
        "conv_id long, depth long, step binary",
    )
    assert collect_sorted(prefix_report(empty_conversations_df)) == [
        (2, 0, None, 3, 0, 1, 0, brute_force.sha256("2,3,10"))
    ]
    assert (
        prefix_report(build_turn_steps(make_df(spark, [], TURNS_SCHEMA))).count() == 0
    )


def test_duplicate_conversations_are_distributed_across_shards(spark):
    turns = [
        (conv_id, turn, "user", "same words")
        for conv_id in range(3000)
        for turn in range(2)
    ]
    trie = PrefixTrie(
        build_turn_steps(make_df(spark, turns, TURNS_SCHEMA)), shard_turns=300
    )
    parts = [row.members for row in trie.endings().orderBy("part").collect()]
    assert max(map(len, parts)) <= 100 and sum(parts, []) == list(range(3000))
    assert collect_trie_nodes(trie) == brute_force.build_trie_nodes(
        brute_force.group_conversations(turns)
    )


def test_path_length_is_bounded_for_very_long_conversations(spark, monkeypatch):
    max_path_lengths = []

    def sharded_trie_spy(paths, shard_steps):
        max_path_lengths.append(paths.selectExpr("max(length(path))").first()[0])
        return ShardedTrie(paths, shard_steps)

    monkeypatch.setattr(prefix_trie, "ShardedTrie", sharded_trie_spy)
    # Both conversations have 30,000 identical rows with a null turn number; the first has one extra row.
    df = spark.range(60_001).selectExpr(
        "id % 2 AS conv_id", "bigint(NULL) AS turn", "'user' role", "'and on' text"
    )
    actual = sorted(
        collect_sorted(
            PrefixTrie(build_turn_steps(df), shard_turns=5000).nodes().drop("tokens")
        )
    )
    shared_nodes = [
        (0, depth, 0, 2, 1, 1, 2 * (30_001 - depth)) for depth in range(1, 30_001)
    ]
    assert actual == [
        (0, 0, None, 2, 1, 1, 60_000),
        *shared_nodes,
        (0, 30_001, 0, 1, 0, 1, 0),
    ]
    assert max(max_path_lengths) == 20 * (prefix_trie.BAND_TURNS + 1)


def test_forks_match_pairwise_comparison_and_reconstruct_conversations(spark):
    turns = make_conversation_turns(5, 150)
    conversations = {9000: []}
    for conv_id, _, role, text in turns:
        conversations.setdefault(conv_id, []).append((role, text))
    empty_conversation_df = make_df(
        spark, [(9000, 0, None)], "conv_id long, depth long, step binary"
    )
    trie = PrefixTrie(
        build_turn_steps(make_df(spark, turns, TURNS_SCHEMA)).union(
            empty_conversation_df
        ),
        shard_turns=40,
        band_turns=2,
    )
    forks = sorted(collect_sorted(trie.forks()))
    reconstructed = {}
    assert [fork[0] for fork in forks] == sorted(conversations)
    for conv_id, n_turns, n_shared, origin_id, suffix_tokens in forks:
        prefix_lengths = {
            other_id: len(
                commonprefix([conversations[conv_id], conversations[other_id]])
            )
            for other_id in reconstructed
        }
        assert (n_turns, n_shared) == (
            len(conversations[conv_id]),
            max(prefix_lengths.values(), default=0),
        )
        assert origin_id == (
            max(prefix_lengths, key=prefix_lengths.get) if n_shared else None
        )
        assert suffix_tokens == sum(
            len(text.split()) for _, text in conversations[conv_id][n_shared:]
        )
        reconstructed[conv_id] = (
            reconstructed.get(origin_id, [])[:n_shared]
            + conversations[conv_id][n_shared:]
        )
    saved_tokens = trie.nodes().where("depth = 0").first().saved_tokens
    assert reconstructed == conversations and saved_tokens + sum(
        fork[-1] for fork in forks
    ) == sum(len(turn[3].split()) for turn in turns)


def test_prefix_report_matches_brute_force_on_sample_data(spark, sample_data):
    path = str(sample_data / "sf0.1" / "conversations.parquet")
    turns = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    expected = brute_force.build_trie_nodes(brute_force.group_conversations(turns))
    assert (
        collect_sorted(prefix_report(build_turn_steps(spark.read.parquet(path))))
        == expected
    )
