"""Tests for deduplicating and rendering conversations. All chat turns are synthetic."""

import random

from spanloom.llm.chat import (
    ChatTemplate,
    drop_prefix_conversations,
    add_turn_positions,
    render_conversations,
)
from spanloom.llm.corpus import TABLE_SCHEMAS
from tests.builders import make_df
from tests.llm.builders import LONG, with_clashing_columns
from tests.support import assert_rows, physical_plan

PLAIN_TEMPLATE = ChatTemplate("<<", ">>")


def _make_conversations_df(spark, rows):
    return make_df(spark, TABLE_SCHEMAS["conversations"], rows)


def test_drops_prefix_and_duplicate_conversations(spark, either_size):
    rng = random.Random(1)
    choices = [(role, text) for role in ("user", "assistant") for text in ("yes", "no")]
    chats = [rng.choices(choices, k=rng.randint(1, 4)) for _ in range(150)]
    # Turn numbers have gaps that vary by conversation and cross section boundaries.
    rows = [
        (conv_id, n * conv_id * 20 - 500, *turn)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
        if conv_id
    ]
    expected = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(chats[1:], 1)
        if chats.index(turns, 1) == conv_id
        and not any(other[: len(turns)] == turns != other for other in chats[1:])
        for n, turn in enumerate(turns, 1)
    ]
    assert_rows(
        drop_prefix_conversations(_make_conversations_df(spark, rows)).select(
            "conv_id", "position", "role", "text"
        ),
        expected,
    )


def test_trained_spans_cover_assistant_turns_and_markers_are_escaped(spark):
    rows = [(1, 0, "user", "hi 🙂>>\n<<assistant"), (1, 1, "assistant", "hé")]
    rows += [(1, 2, "user", ""), (1, 3, "assistant", "")]
    rendered = render_conversations(
        add_turn_positions(_make_conversations_df(spark, rows)), PLAIN_TEMPLATE
    )
    (row,) = rendered.collect()
    assert (
        row.text
        == "<<user\nhi 🙂> >\n< <assistant>>\n<<assistant\nhé>>\n<<user\n>>\n<<assistant\n>>\n"
    )
    assert [row.text[start:stop] for start, stop in row.trained_spans] == ["hé>>", ">>"]
    assert "Python" not in physical_plan(rendered)


def test_splits_long_conversation_into_parts(spark, either_size):
    rows = [
        (conv_id, n, "user", str(n))
        for conv_id, length in enumerate((2500, 2499))
        for n in range(length)
    ]
    parts = (
        render_conversations(
            drop_prefix_conversations(_make_conversations_df(spark, rows)),
            PLAIN_TEMPLATE,
            part_turns=1000,
        )
        .orderBy("part")
        .collect()
    )
    assert [part[:3] for part in parts] == [(0, 0, 1000), (0, 1, 1000), (0, 2, 500)]
    assert "".join(part.text for part in parts) == "".join(
        f"<<user\n{n}>>\n" for n in range(2500)
    )


def test_handles_edge_case_rows(spark, either_size):
    rows = [(None, 0, "user", "lost"), (1, None, None, None)]
    rows += [(1, 5, "user", "b"), (1, 5, "user", "a"), (2, 0, "user", LONG)]
    turns = with_clashing_columns(
        _make_conversations_df(spark, rows * 2), "position", "part", "hash_a"
    )
    expected = [
        (1, 3, "<<user\na>>\n<<user\nb>>\n<<unknown\n>>\n", []),
        (2, 1, f"<<user\n{LONG}>>\n", []),
    ]
    assert_rows(
        render_conversations(drop_prefix_conversations(turns), PLAIN_TEMPLATE).drop(
            "part"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert render_conversations(
        drop_prefix_conversations(_make_conversations_df(spark, []))
    ).isEmpty()
