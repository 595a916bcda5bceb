"""Tests for snapshot deduplication and chat rendering. All inline turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from gapmart.llm import queries
from gapmart.llm.chat_snapshots import render_conversations
from tests.helpers import LARGE_DATA_SETTINGS, make_df, collect_sorted_rows, settings
from tests.llm.corpus import SCHEMAS, read_rows, with_colliding_columns


def make_conversations_df(spark, rows: list[tuple]):
    return with_colliding_columns(make_df(spark, SCHEMAS["conversations"], rows))


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    chats = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id] += ((role, text),)
    copy_counts = Counter(chats.values())
    prefixes = {chat[:length] for chat in copy_counts for length in range(len(chat))}
    min_ids = {
        chat: conv_id
        for conv_id, chat in reversed(chats.items())
        if chat not in prefixes
    }
    return sorted(
        (conv_id, 0, len(chat), copy_counts[chat], render_chatml(chat))
        for chat, conv_id in min_ids.items()
    )


@pytest.mark.parametrize(
    "plans", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_keeps_only_maximal_conversations(spark, plans):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", ""]))
        for conv_id in range(300)
        for turn in rng.sample(range(50), rng.randint(1, 5))
    ]
    rows += rng.sample(rows, 100)
    with settings(spark, plans):
        chats_df = render_conversations(make_conversations_df(spark, rows))
        assert collect_sorted_rows(
            chats_df.drop("trained_spans")
        ) == brute_force_deduplicate(rows)


def test_long_conversation_is_compared_across_blocks_and_rendered_in_parts(spark):
    turns = [("user", f"turn {i % 7}") for i in range(3000)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    rows += [(2, 500 + 2 * i, *turn) for i, turn in enumerate(turns[:2500])]
    rows += [
        (3, i, *turn) for i, turn in enumerate([turns[1], turns[0], *turns[2:2500]])
    ]
    parts = collect_sorted_rows(
        render_conversations(make_conversations_df(spark, rows)),
        "conv_id",
        "part",
        "text",
    )
    assert [part[:2] for part in parts] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (3, 0),
        (3, 1),
        (3, 2),
    ]
    assert "".join(part[2] for part in parts[:3]) == render_chatml(turns)


def test_handles_nulls_ties_and_long_turns(spark):
    answer = "😀" * 500_000
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", answer),
        (None, None, "user", "last"),
    ]
    rows += [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    tied_chat, first_part, last_part = collect_sorted_rows(
        render_conversations(make_conversations_df(spark, rows))
    )
    assert tied_chat[:4] == (1, 0, 2, 2)
    assert first_part[:5] == (
        None,
        0,
        3,
        1,
        render_chatml([("unknown", ""), ("assistant", answer)]),
    )
    assert [first_part[4][start:end] for start, end in first_part[5]] == [answer]
    assert last_part == (None, 1, 3, 1, render_chatml([("user", "last")]), [])


def test_sample_conversations_match_brute_force(spark, sample):
    rows = read_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    assert collect_sorted_rows(
        queries.rendered_chats(spark, sample).drop("trained_spans")
    ) == brute_force_deduplicate(rows)
