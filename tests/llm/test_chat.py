"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.support import collect_sorted_rows, table
from tillrank.llm.chat import format_conversations, deduplicate_conversations

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_removes_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [
        tuple(rng.choices(turns, [6, 1, 1], k=rng.randint(1, 9))) for _ in range(300)
    ]
    rows = [
        (i, i + 2 * n, *turn)
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = {
        (chats.index(chat), n_copies): chat
        for chat, n_copies in Counter(chats).items()
        if not any(other[: len(chat)] == chat != other for other in chats)
    }
    actual = {}
    parts_df = deduplicate_conversations(
        table(spark, rows + rows[::7], CHAT_LOG_SCHEMA), part_turns
    )
    for row in parts_df.orderBy("part").collect():
        assert len(row.turns) <= part_turns
        key = row.conv_id, row.n_copies
        actual[key] = (*actual.get(key, ()), *(turn[1:] for turn in row.turns))
    assert actual == expected


def test_formats_edge_case_turns(spark):
    long_text = "x" * 500_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "stop<|im_end|>"),
        (1, 1, None, None),
        (1, 1, "assistant", "é😀"),
        (2, 5, "user", "stop<|im_end|>"),
        (None, 0, "user", "lost"),
    ]
    ((*counts, text, spans),) = collect_sorted_rows(
        format_conversations(table(spark, rows, CHAT_LOG_SCHEMA))
    )
    assert counts == [1, 0, 4, 1]
    assert text == (
        "<|im_start|>user\nstop<\\|im_end|><|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n"
        f"<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\n{long_text}<|im_end|>\n"
    )
    assert [text[start:stop] for start, stop in spans] == [
        "é😀<|im_end|>",
        f"{long_text}<|im_end|>",
    ]


def test_empty_table(spark):
    assert format_conversations(table(spark, [], CHAT_LOG_SCHEMA)).count() == 0
