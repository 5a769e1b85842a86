"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from dayweave.llm.chat import PART_CHARS, ChatTemplate, format_chats
from tests.llm.corpus import create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def reassemble_conversations(rows: list) -> list[tuple]:
    """Return each conversation's id, turn count, copy count and text, asserting that part numbers are consecutive."""
    parts_by_conversation = defaultdict(list)
    for row in sorted(rows):
        assert row.part == len(parts_by_conversation[row.conv_id, row.n_copies])
        parts_by_conversation[row.conv_id, row.n_copies].append(row)
    return [
        (
            conv_id,
            sum(part.n_turns for part in parts),
            n_copies,
            "".join(part.text for part in parts),
        )
        for (conv_id, n_copies), parts in parts_by_conversation.items()
    ]


@pytest.mark.parametrize("part_chars", [PART_CHARS, 75, 10])
def test_removes_only_duplicate_and_prefix_conversations(spark, part_chars):
    rng = random.Random(4)
    turn_options = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = [
        tuple(rng.choices(turn_options, k=rng.randint(1, 5))) for _ in range(200)
    ]
    rows = [
        (conv_id, 7 * index + conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = [
        (
            conversations.index(turns),
            len(turns),
            n_copies,
            "".join(f"{role}:{text};" for role, text in turns),
        )
        for turns, n_copies in Counter(conversations).items()
        if not any(
            other[: len(turns)] == turns and other != turns for other in conversations
        )
    ]
    chats = format_chats(
        create_df(spark, rows, TURNS_SCHEMA), PLAIN_TEMPLATE, part_chars=part_chars
    )
    assert reassemble_conversations(chats.collect()) == sorted(expected)


def test_skewed_conversation_is_fully_rendered_in_bounded_parts(spark):
    turns = [
        (index, ["user", "assistant"][index % 2], f"turn {index}")
        for index in range(900)
    ]
    rows = [(1, *turn) for turn in [*turns, *turns[:50], (None, "user", "last")]]
    rows += (
        [(2, *turn) for turn in turns[:500]]
        + [(3, *turn) for turn in turns[:2]]
        + [(4, 0, "user", "echo")] * 300
    )
    parts = format_chats(
        create_df(spark, rows, TURNS_SCHEMA), PLAIN_TEMPLATE, part_chars=2_000
    ).collect()
    expected_text = "".join(f"{role}:{text};" for _, role, text in turns) + "user:last;"
    assert reassemble_conversations(parts) == [
        (1, 901, 1, expected_text),
        (4, 1, 1, "user:echo;"),
    ]
    assert max(len(part.text) for part in parts) <= 2_000
    training_texts = [
        part.text[start:end]
        for part in sorted(parts)
        for start, end in part.trained_spans
    ]
    assert training_texts == [
        f"{text};" for _, role, text in turns if role == "assistant"
    ]


def test_renders_chatml_with_assistant_training_spans(spark):
    rows = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", ""),
    ]
    (chat,) = format_chats(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Hello<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 300_000
    rows = [
        *[(1, 0, "user", "again")] * 2,
        *[(2, None, "user", "last"), (2, 5, None, None)],
        *[(None, 0, "user", "stray"), (None, 1, "user", "again")],
        *[(3, 0, "user", long_text), (4, 0, "user", long_text + "!")],
        *[
            (5, 0, "user", "p"),
            (5, 0, "user", "q"),
            (6, 0, "user", "q"),
            (6, 0, "user", "p"),
        ],
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(
            with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)),
            PLAIN_TEMPLATE,
        ).collect()
    }
    tied_chat = chats.pop(5)
    assert (tied_chat.n_turns, tied_chat.n_copies) == (2, 2)
    assert {conv_id: (row.n_copies, row.text) for conv_id, row in chats.items()} == {
        1: (2, "user:again;"),
        2: (1, "unknown:;user:last;"),
        None: (1, "user:stray;"),
        3: (1, f"user:{long_text};"),
        4: (1, f"user:{long_text}!;"),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_df(spark, [], TURNS_SCHEMA)).collect() == []
