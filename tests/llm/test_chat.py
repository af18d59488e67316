"""Test reply tree paths against a pure-Python traversal, and chat template round-tripping.

All conversations are synthetic.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.chat import format_chats, parse_turns, extract_trained_text
from tillhouse.llm.reply_trees import select_best_paths, turns_to_linear_trees

TREE_SCHEMA = "conv_id long, message_id long, parent_id long, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_best_paths(spark, messages, branches):
    paths = defaultdict(list)
    paths_df = select_best_paths(
        with_conflicting_columns(spark.createDataFrame(messages, TREE_SCHEMA)), branches
    )
    for row in paths_df.sort("position").collect():
        assert row.position == len(paths[row.conv_id, row.branch])
        paths[row.conv_id, row.branch].append(row.message_id)
    return paths


@pytest.mark.parametrize("branches", [2, None])
def test_paths_are_ranked_by_mean_score_then_length(spark, branches):
    rng, messages, expected = random.Random(1), [], {}
    for conv_id in (None, *range(12)):
        paths, scores = {None: []}, {}
        for message_id in range(rng.randint(1, 50)):
            parent_id = (
                rng.randint(max(message_id - 3, 0), message_id - 1)
                if message_id
                else None
            )
            paths[message_id], scores[message_id] = [
                *paths[parent_id],
                message_id,
            ], rng.randint(0, 2)
            messages.append(
                (conv_id, message_id, parent_id, float(scores[message_id]) or None)
            )
        non_leaf_ids = {
            message_id for path in paths.values() for message_id in path[:-1]
        }
        leaf_paths = [
            paths[message_id] for message_id in scores if message_id not in non_leaf_ids
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:branches])
        }
    assert collect_best_paths(spark, messages, branches) == expected


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    edges = [(1, 99), (2, 1), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 7), (None, 1)]
    assert collect_best_paths(spark, [(0, *edge, 1.0) for edge in edges], None) == {
        (0, 0): [1, 2, 3]
    }


@pytest.mark.parametrize("branches", [3, 1500])
def test_wide_tree_branches_share_root(spark, many_partitions, branches):
    replies = [(0, n, 0, float(n), "assistant", f"answer {n}") for n in range(1, 2001)]
    rows = [
        (0, 0, None, None, "user", "question"),
        (0, -1, 0, float("nan"), "assistant", "no"),
    ]
    messages_df = spark.createDataFrame(
        [*rows, *replies], f"{TREE_SCHEMA}, role string, text string"
    )
    chats_df = format_chats(messages_df, branches).select(
        "branch", parse_turns(col("formatted"))
    )
    assert dict(chats_df.collect()) == {
        branch: [("user", "question"), ("assistant", f"answer {2000 - branch}")]
        for branch in range(branches)
    }


def test_adversarial_text_cannot_inject_turns_or_escape_loss_mask(spark):
    rng = random.Random(2)
    fragments = [
        "\\",
        "#",
        "### ",
        "assistant",
        ":\n",
        "</turn>",
        "\n",
        "h",
        "e",
        "b",
        "n",
        "😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", None, generate_adversarial_text()]),
            generate_adversarial_text() or None,
        )
        for conv_id, num_turns in {None: 3, 0: 1, 1: 2, 2: 64, 3: 65}.items()
        for turn in range(num_turns)
    ]
    rows += [(4, 0, "assistant", "é" * 1_000_000), (4, 7, "assistant", "tie")]
    rows += [(4, 7, "user", "tie"), *[(4, None, "assistant", "last")] * 2]
    chats_df = format_chats(
        turns_to_linear_trees(
            with_conflicting_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
        )
    )
    formatted = col("formatted")
    loss_mask = col("loss_mask")
    parsed_columns = {
        "turns": parse_turns(formatted),
        "loss": extract_trained_text(formatted, loss_mask),
    }
    actual = chats_df.withColumns(parsed_columns).collect()
    assert len(actual) == 6
    for chat in actual:
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == chat.conv_id
        ]
        assert chat.turns == turns
        assert (
            chat.formatted.count("</turn>") == chat.formatted.count("###") == len(turns)
        )
        assert chat.loss == "".join(text for role, text in turns if role == "assistant")
        for span in chat.loss_mask:
            span_bytes = chat.formatted.encode()[span.byte_start : span.byte_end]
            assert chat.formatted[span.start : span.end] == span_bytes.decode()


def test_empty_input_returns_no_chats(spark):
    assert (
        format_chats(
            turns_to_linear_trees(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
