"""Test conversation deduplication and chat template rendering. All chat turns are synthetic."""

import random

from shelfledger.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from tests.compare import assert_rows
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(before_role="", after_role=":", after_text=";")


def test_maximal_conversations_exclude_prefixes(frame):
    rng = random.Random(0)
    turn_pool = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [tuple(rng.choices(turn_pool, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (n, n + 2 * k, *turn)
        for n, chat in enumerate(chats)
        for k, turn in enumerate(chat)
    ]
    expected = [
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in set(chats)
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    assert_rows(
        find_maximal_conversations(frame(TURNS_SCHEMA, rng.sample(rows, len(rows)))),
        expected,
    )


def test_drops_prefix_snapshots_and_renders_branches_with_loss_spans(frame):
    prefix = [("system", "Be brief 😀"), ("user", "Hi")]
    chats = [prefix, [*prefix, ("assistant", "Hello")], [*prefix, ("assistant", "Yo")]]
    rows = [
        (n, k, *turn) for n, chat in enumerate(chats) for k, turn in enumerate(chat)
    ]
    first, second = format_chats(frame(TURNS_SCHEMA, rows)).orderBy("conv_id").collect()
    assert first.text == (
        "<|im_start|>system\nBe brief 😀<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
    )
    replies = [
        chat.text[start:end]
        for chat in (first, second)
        for start, end in chat.loss_spans
    ]
    assert replies == ["Hello", "Yo"]


def test_handles_nulls_duplicates_ties_and_long_turns(frame):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "first"),
        (1, 0, None, "first"),
        (1, 1, "user", None),
        (1, 1, "assistant", "tied"),
        (None, 0, "user", "lost"),
        (2, 0, "user", long_text),
    ]
    rendered = format_chats(
        with_clashing_columns(frame(TURNS_SCHEMA, rows)), PLAIN_TEMPLATE
    ).drop("loss_spans")
    expected = [
        (1, 4, 1, "unknown:first;assistant:tied;user:;user:last;"),
        (2, 1, 1, f"user:{long_text};"),
    ]
    assert_rows(rendered, expected)


def test_empty_input_returns_no_rows(frame):
    assert_rows(format_chats(frame(TURNS_SCHEMA, [])), [])
