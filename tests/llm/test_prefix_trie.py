"""Tests for the conversation prefix trie. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinefold.llm.prefix_trie import build_prefix_trie
from cinefold.llm.queries import shared_prefixes
from cinefold.llm.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns

TURNS = [
    ("user", "hi"),
    ("user", "hi there\tyou"),
    ("use", "rhi"),
    (None, None),
    ("", ""),
    ("bot", "é \U0001f600"),
]


def make_conversations_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    )


def generate_branching_conversations() -> dict[int, list[tuple]]:
    """Generate conversations that extend prefixes of earlier ones. A third are identical, and one is very long."""
    rng = random.Random(8)
    conversations = [[], [TURNS[0]] * 40, [("user", "long " * 100_000)]]
    for n in range(240):
        parent = rng.choice(conversations)
        turns = parent[: rng.randint(0, len(parent))] + rng.choices(
            TURNS, k=rng.randint(0, 3)
        )
        conversations.append(turns if n % 3 else TURNS[:2])
    return dict(
        zip(rng.sample(range(-(2**18), 2**18), len(conversations)), conversations)
    )


def test_trie_matches_hand_computed_example(spark):
    question = ("user", "is it so")
    yes = ("bot", "it is")
    no = ("bot", "no")
    trie = build_prefix_trie(
        make_conversations_df(
            spark,
            {
                4: [question, yes],
                2: [question, yes],
                3: [question, no],
                7: [question],
                1: [no],
            },
        )
    )
    columns = (
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_ends",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    expected = [
        (0, 1, None, 5, 0, 2, 3, 11),
        (1, 1, 1, 1, 1, 0, 1, 0),
        (1, 2, 1, 4, 1, 2, 2, 11),
        (2, 2, 2, 2, 2, 0, 1, 2),
        (2, 3, 2, 1, 1, 0, 1, 0),
    ]
    assert_rows(trie.nodes.select(*columns), expected)
    terminal_nodes = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id")
    assert_rows(
        terminal_nodes.select("conv_id", "depth"),
        [(1, 1), (2, 2), (3, 2), (4, 2), (7, 1)],
    )


def test_sorts_null_turns_first_and_keeps_ties_and_duplicates(spark):
    turns = [(1, "a", "x"), (1, "b", "y"), (1, "b", "y"), (None, "c", "one two three")]
    rows = (
        [(1, *turn) for turn in turns]
        + [(2, *turn) for turn in turns[::-1]]
        + [(None, 0, "d", "nobody's")]
    )
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )
    nodes = build_prefix_trie(
        turns_df.withColumns({"depth": F.lit("mine"), "content": F.lit("mine")})
    ).nodes
    assert_rows(
        nodes.select("depth", "n_words", "n_convs"),
        zip(range(5), [0, 3, 1, 1, 1], [2] * 5),
    )


def test_empty_input_has_no_root_node(spark):
    assert shared_prefixes(make_conversations_df(spark, {})).count() == 0
