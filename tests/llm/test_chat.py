"""Tests for chat formatting. All conversations are synthetic."""

from random import Random

from pyspark.sql import functions as F

from roadwatch.llm.chat import (
    turns_to_messages,
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
)
from tests.helpers import make_df, get_query_plan
from tests.llm.corpus import collect_by_id, with_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(formatted_df):
    loss_texts = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": parse_turns(F.col("text")), "masked": loss_texts}
    )


def test_top_branches_of_random_trees_match_brute_force(spark):
    rng, rows, expected = Random(1), [], {}
    for conv_id in range(20):
        paths, scores = {0: [0]}, [float(rng.randint(0, 2)) for _ in range(25)]
        for message_id in range(1, 25):
            paths[message_id] = [*paths[rng.randrange(message_id)], message_id]
        parents = {message_id: (None, *path)[-2] for message_id, path in paths.items()}
        rows += [(conv_id, m, parents[m], "user", f"m{m}", scores[m]) for m in paths]
        branches = [
            path for leaf, path in paths.items() if leaf not in parents.values()
        ]
        branches.sort(
            key=lambda p: (-sum(scores[m] for m in p) / len(p), -len(p), p[-1])
        )
        expected |= {
            (conv_id, rank): [f"m{m}" for m in p]
            for rank, p in enumerate(branches[:3], 1)
        }
    formatted_df = format_reply_trees(make_df(spark, rows, MESSAGE_SCHEMA), branches=3)
    actual = parse_formatted(formatted_df).collect()
    assert {
        (r.conv_id, r.branch_rank): [t.text for t in r.turns] for r in actual
    } == expected
    assert not any(
        keyword in get_query_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_malformed_trees(spark):
    rows = [
        *[(1, 1, None, "user", "hi", None)] * 2,
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "poor", -5.0),
        (2, 5, 99, None, None, None),
        *[
            (3, 1, 2, "user", "a", 0.0),
            (3, 2, 1, "user", "b", 0.0),
            (3, 3, 2, "user", "c", 0.0),
        ],
        (4, 1, 1, "user", "its own parent", 0.0),
        (None, 1, None, "user", "no conversation", 0.0),
        (5, None, None, "user", "no id", 0.0),
    ]
    messages_df = with_conflicting_columns(
        make_df(spark, rows, MESSAGE_SCHEMA), "height", "leaf_id", "content"
    )
    actual = collect_by_id(format_reply_trees(messages_df), "conv_id")
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: "<turn>user<text>hi</turn>\n<turn>assistant<text>poor</turn>\n",
        2: "<turn><text></turn>\n",
    }
    assert actual[1].loss_spans == [(47, 51)]


def test_arbitrary_turns_round_trip(spark):
    rng = Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "é\U0001f600",
        "$1",
        " ",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 2, 3, 16, 17, 30, 31, 32])
    }
    conversations[0] = [("assistant", "long é " * 200_000)]
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(9, None, "user", "last"), (9, 1, "user", "b"), *[(9, 1, "user", "a")] * 2]
    rows += [(9, 0, "assistant", None)]
    conversations[9] = [
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]

    formatted_df = format_reply_trees(
        turns_to_messages(make_df(spark, rows, TURN_SCHEMA))
    )
    actual = collect_by_id(parse_formatted(formatted_df), "conv_id")
    assert {conv_id: row.turns for conv_id, row in actual.items()} == conversations
    for conv_id, turns in conversations.items():
        assert actual[conv_id].masked == [
            content for role, content in turns if role == "assistant"
        ]
        assert actual[conv_id].text.count("</turn>") == len(turns)


def test_splits_long_conversation_into_parts_without_losing_turns(spark):
    turn_numbers = [-(2**63), *range(-9000, 9000, 700), 2**63 - 1, None]
    turns = [
        (("user", "assistant")[n % 2], f"é </turn> {n}")
        for n in range(len(turn_numbers))
    ]
    rows = [(1, turn, *content) for turn, content in zip(turn_numbers, turns)]
    messages_df = turns_to_messages(make_df(spark, reversed(rows), TURN_SCHEMA))
    parts = (
        parse_formatted(format_reply_trees(messages_df, part_turns=7))
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.n_parts) for row in parts] == [(n, 5) for n in range(5)]
    assert [row.turns for row in parts] == [
        turns[n : n + 7] for n in range(0, len(turns), 7)
    ]
    assert [text for row in parts for text in row.masked] == [
        text for _, text in turns[1::2]
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(make_df(spark, [], MESSAGE_SCHEMA)).count() == 0
