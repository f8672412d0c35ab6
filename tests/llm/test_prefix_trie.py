"""Tests for the conversation trie against a brute-force reference. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import md5

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.prefix_trie import NODE_KEY, build_trie, hash_terminal_ids
from tests.llm.brute_force import sha256
from tests.support import assert_same_rows, make_dataframe, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS = [
    ("user", "hi"),
    ("user", "é\U0001f642"),
    ("assistant", "hi"),
    ("", ""),
    ("us", "erhi"),
]


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    result = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        parents = [prefix[:-1] for prefix in subtree if prefix != node]
        terminal_ids = [
            str(member_id)
            for member_id in conv_ids
            if len(conversations[member_id]) == len(node)
        ]
        result.append(
            (
                conv_ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(conv_ids),
                parents.count(node),
                len(set(subtree) - set(parents)),
                sum(
                    (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                    for prefix in subtree
                    if prefix
                ),
                sha256(",".join(terminal_ids)),
            )
        )
    return result


def trie_rows(turns_df, **options) -> list[tuple]:
    trie = build_trie(turns_df, **options)
    nodes_df = trie.nodes.join(hash_terminal_ids(trie.ends), NODE_KEY, "left")
    return rows(nodes_df.fillna({"ends_sha256": sha256("")}))


def make_branching_conversations() -> dict[int, list[tuple]]:
    """Generate conversations that branch off earlier ones. A third are identical and one is very long."""
    rng = random.Random(0)
    paths = [rng.choices(TURNS, k=9)]
    for _ in range(120):
        prefix = rng.choice(paths)[: rng.randrange(1, 13)]
        paths.append(prefix + rng.choices(TURNS, k=rng.randrange(4)))
    paths += [paths[0]] * 60 + [paths[0] + rng.choices(TURNS, k=150)]
    return dict(zip(rng.sample(range(-20_000, 20_000), len(paths)), paths))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("block_turns", [1, 4])
def test_handles_conversations_diverging_within_and_between_blocks(spark, block_turns):
    conversations = make_branching_conversations()
    data = [
        (n, 3 * index, *turn)
        for n in conversations
        for index, turn in enumerate(conversations[n])
    ]
    actual = trie_rows(
        make_dataframe(spark, TURN_SCHEMA, data).repartition(5), block_turns=block_turns
    )
    assert_same_rows(actual, brute_force_trie(conversations))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    tied_turns = [("u", "a"), ("u", "b")]
    data = [
        (1, None, None, None),
        (1, -5, "u", long_text),
        (2, 0, "", ""),
        (2, 1, "u", long_text),
    ]
    data += [(3, 0, "", None), (3, 1, "u", long_text + "!"), (None, 0, "u", "nobody's")]
    data += [(4, 7, *turn) for turn in tied_turns * 2] + [
        (2**63 - 1, 7, *turn) for turn in tied_turns[::-1]
    ]
    tied_turns.sort(key=lambda turn: md5(f"1:{turn[0]}:{turn[1]}".encode()).digest())
    expected = {n: [("", ""), ("u", long_text + "!" * (n == 3))] for n in (1, 2, 3)}
    expected |= {
        4: sorted(tied_turns * 2, key=tied_turns.index),
        2**63 - 1: tied_turns,
        -(2**63): [],
        9: [],
    }

    conflicting_columns = dict.fromkeys(
        "depth digest row steps step chars content member".split(), lit("x")
    )
    members_df = make_dataframe(
        spark, "conv_id long", [(9,), (9,), (1,), (None,), (-(2**63),)]
    )
    turns_df = make_dataframe(spark, TURN_SCHEMA, data).withColumns(conflicting_columns)
    assert_same_rows(
        trie_rows(turns_df, members=members_df), brute_force_trie(expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert trie_rows(make_dataframe(spark, TURN_SCHEMA, [])) == []
