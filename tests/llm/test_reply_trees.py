"""Test branch selection against a reference tree traversal, and that transcripts round-trip to their turns.

All messages are synthetic.
"""

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcensus.llm.kernels.chat_template import parse, render, unescape
from shelfcensus.llm.reply_trees import (
    best_branches,
    format_reply_trees,
    parse_transcripts,
    build_reply_chains,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, add_colliding_columns
from tests.support import assert_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

INJECTION_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "/s>",
    "INST]",
    *"<[\\😀\n",
]
INJECTION_TEXTS = st.lists(st.sampled_from(INJECTION_FRAGMENTS), max_size=8).map(
    "".join
)


def texts_by_leaf(spark, rows, branches):
    branches_df = best_branches(
        add_colliding_columns(
            table(spark, MESSAGES_SCHEMA, rows), "node", "leaf", "rank", "turns"
        ),
        branches,
    )
    return branches_df.select("tree_id", "leaf_id", "rank", "turns.text")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | INJECTION_TEXTS,
            INJECTION_TEXTS,
        ),
        max_size=5,
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    transcript, spans = render(turns)
    assert parse(transcript) == turns
    assert [unescape(transcript[start:stop]) for start, stop in spans] == [
        text for role, text in turns if role == "assistant"
    ]


def test_only_control_strings_are_escaped():
    turns = [("user", r"a[0] < b\n"), ("assistant", "</s>")]
    assert render(turns) == (r"<s>[INST]a[0] < b\n[/INST][REPLY]<\/s></s>", [(33, 38)])


def test_random_trees_with_many_tied_scores(spark):
    rng, rows, expected = random.Random(8), [], []
    for tree_id in range(25):
        paths, scores = {0: [0]}, [rng.randrange(3) for _ in range(60)]
        for message_id in range(1, 1 + 2 * tree_id):
            paths[message_id] = [
                *paths[rng.randrange(max(0, message_id - 4), message_id)],
                message_id,
            ]
        rows += [
            (tree_id, n, path[-2] if n else None, "user", str(n), float(scores[n]))
            for n, path in paths.items()
        ]
        leaves = paths.keys() - {path[-2] for path in paths.values() if len(path) > 1}
        sort_keys = {
            n: (
                -Fraction(sum(scores[m] for m in paths[n]), len(paths[n])),
                -len(paths[n]),
                n,
            )
            for n in leaves
        }
        top_leaves = sorted(leaves, key=sort_keys.get)[:3]
        expected += [
            (tree_id, leaf, rank, [*map(str, paths[leaf])])
            for rank, leaf in enumerate(top_leaves, 1)
        ]
    assert_rows(texts_by_leaf(spark, rows, branches=3), expected)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        *[(1, 2, 1, None, None, 1.0)] * 2,
        (1, 2, 1, "assistant", "outscored version", 0.0),
        (1, None, 1, "assistant", "unscored", float("nan")),
        *((2, n, n % 3 + 1, "user", "in a cycle or below", 1.0) for n in (1, 2, 3, 4)),
        (2, 5, 5, "user", "replies to itself", 1.0),
        (None, 1, None, "user", "a", None),
        (None, 2, 1, "assistant", "b", None),
    ]
    expected = [
        (1, 2, 1, ["orphan", ""]),
        (1, None, 2, ["orphan", "unscored"]),
        (None, 2, 1, ["a", "b"]),
    ]
    assert_rows(texts_by_leaf(spark, rows, branches=9), expected)


def test_edge_case_deep_and_long_conversations_round_trip(spark):
    conversations = {
        None: [
            (None, "user", "first"),
            (1, None, "b"),
            (1, "tool", "a"),
            (1, "tool", "a"),
            (9, "assistant", "c"),
        ],
        1: [
            (turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, "</s>" * 500_000])
        ],
        2: [(turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(600)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    chains_df = build_reply_chains(
        add_colliding_columns(table(spark, TURNS_SCHEMA, rows), "tree_id", "score")
    )
    actual_rows = parse_transcripts(format_reply_trees(chains_df)).collect()
    assert len(actual_rows) == len(conversations)
    for row in actual_rows:
        turns = [
            (role or "", text or "") for _, role, text in conversations[row.tree_id]
        ]
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_empty_input(spark):
    assert_rows(
        parse_transcripts(format_reply_trees(table(spark, MESSAGES_SCHEMA, []))), []
    )
