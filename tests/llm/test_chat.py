"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import asc_nulls_last, col

from shelfcast.llm.chat import (
    audit_chats,
    replay_events,
    format_chats,
    parse_turns,
    turn_to_part,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, table
from tests.support import assert_rows

SCHEMA = "conv_id bigint, turn bigint, message_id int, seq int, kind string, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_replays_out_of_order_events_in_sequence_order(spark):
    events_by_expected_text = {
        "streamed": [
            (0, "message", "str"),
            (1, "delta", "eam"),
            (2, "delta", None),
            (10, "delta", "ed"),
        ],
        "edited!": [
            (0, "message", "x"),
            (1, "delta", "y"),
            (2, "edit", "edited"),
            (3, "delta", "!"),
        ],
        "second": [
            (0, "message", "first"),
            (1, "regenerate", None),
            (2, "delta", "sec"),
            (3, "delta", "ond"),
        ],
        None: [(0, "message", "x"), (1, "delete", None), (2, "delta", "late")],
        "restored": [(0, "message", "x"), (1, "delete", None), (2, "edit", "restored")],
        "haha": [(0, "delta", "ha"), (0, "delta", "ha"), (1, "delta", "ha")],
        "tied ab": [(0, "delta", "b"), (0, "delta", "a"), (0, "message", "tied ")],
        "plain last": [
            (None, "delta", " last"),
            (5, None, "plain"),
            (6, "typing", "skipped"),
        ],
    }
    events = [
        (1, turn, 0, seq, kind, None if kind == "edit" else "user", text)
        for turn, turn_events in enumerate(events_by_expected_text.values())
        for seq, kind, text in turn_events
    ]
    random.Random(1).shuffle(events)
    messages_df = replay_events(table(spark, events, SCHEMA)).select(
        "turn", "role", "text"
    )
    assert_rows(
        messages_df,
        [
            (turn, "user", text)
            for turn, text in enumerate(events_by_expected_text)
            if text
        ],
    )


def test_applies_chat_template_and_loss_mask(spark):
    turns = [("user", "é<|im_end|>"), ("assistant", "😀 ok")]
    formatted_df = format_chats(
        table(
            spark, [(1, i, 0, 0, None, *turn) for i, turn in enumerate(turns)], SCHEMA
        )
    )
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀 ok<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀 ok"]
    plan = get_executed_plan(formatted_df).partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_arbitrary_roles_and_texts_round_trip_across_multiple_parts(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "<|im_start|>",
        "<|im_end|>\n",
        "assistant",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    turns = [
        (rng.choice(["user", "assistant", None, "a+b %\n<|im_end|>"]), text)
        for text in texts
    ]
    message_keys = [(i // 2 - 3, i % 2) for i in range(len(turns) - 1)] + [(None, None)]
    events_df = table(
        spark,
        [(None, *key, 0, "message", *turn) for key, turn in zip(message_keys, turns)],
        SCHEMA,
    )
    formatted_df = format_chats(events_df, turns_per_part=16)

    parts = (
        formatted_df.orderBy(asc_nulls_last("part"))
        .select("formatted", parse_turns(col("formatted")))
        .collect()
    )
    expected = [(role or "", text or "") for role, text in turns]
    assert (
        len(parts) > 10 and [turn for _, parsed in parts for turn in parsed] == expected
    )
    loss_text = "".join(text for role, text in expected if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in expected)
    n_chars = sum(len(text) for text, _ in parts)
    assert_rows(
        audit_chats(formatted_df),
        [
            (
                None,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                n_chars,
            )
        ],
    )


def test_prepartitioned_events_are_not_reshuffled(spark):
    events_df = table(
        spark,
        [(conv_id, 0, 0, 0, "message", "user", "hi") for conv_id in range(9)],
        SCHEMA,
    )
    formatted_df = format_chats(
        events_df.repartition("conv_id", turn_to_part()).sortWithinPartitions("seq")
    )
    assert len(formatted_df.collect()) == 9
    assert (
        get_executed_plan(formatted_df)
        .partition("Initial Plan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


def test_audit_shuffles_only_for_multipart_conversations(spark):
    answers = {
        key: [f"{key}é{turn}" for turn in range(size)]
        for key, size in {1: 2, 2: 9, None: 4}.items()
    }
    events = [
        (key, i, 0, 0, None, "assistant", text)
        for key, texts in answers.items()
        for i, text in enumerate(texts)
    ]
    expected = []
    for key, texts in answers.items():
        transcript = "".join(f"assistant\n{text}\n" for text in texts)
        loss_text = "".join(texts)
        expected.append(
            (key, len(texts), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    for turns_per_part, expect_shuffle in ((4, True), (16, False)):
        audit_df = audit_chats(
            format_chats(table(spark, events, SCHEMA), turns_per_part=turns_per_part)
        )
        assert_rows(audit_df.drop("formatted_chars"), expected)
        assert ("Exchange" in get_executed_plan(audit_df)) == expect_shuffle


def test_handles_empty_input_and_conversation_without_assistant_turns(spark):
    assert audit_chats(format_chats(table(spark, [], SCHEMA))).isEmpty()
    row = audit_chats(
        format_chats(table(spark, [(1, 0, 0, 0, "message", "user", "hi")], SCHEMA))
    ).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (1, 0, sha256(""))
