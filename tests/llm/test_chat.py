"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import col

from brickbeta.llm import tables
from brickbeta.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    parse_turns,
    text_parts,
)
from brickbeta.llm.queries import chat_round_trip
from tests.llm.support import sha256, stored
from tests.support import NAN, assert_rows_equal, frame, get_physical_plan

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"


def test_formats_attachments_as_ordered_placeholders(spark):
    question = [
        {"kind": "text", "text": '😀 <image n="1"/> or '},
        {"kind": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"kind": "audio", "uri": "purr.wav", "seconds": 2.2},
    ]
    answer = [
        {"text": "See"},
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        None,
        {"text": "& rest"},
    ]
    malformed_parts = [
        {"kind": "image"},
        {"kind": "audio", "seconds": NAN},
        {"kind": "document", "pages": -1},
        {"kind": "smell"},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (None, None, None, None),
        (None, 0, "user", malformed_parts),
    ]
    null_id_chat, chat = (
        format_conversations(frame(spark, rows, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )

    assert chat.formatted == (
        '<turn role="user">😀 &lt;image n="1"/> or <image n="1"/><audio n="2"/></turn>\n'
        '<turn role="assistant">See<document n="3"/>&amp; rest</turn>\n'
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "See",
        "&amp; rest",
    ]
    expected = [
        (1, "image", "cat.png", 6),
        (2, "audio", "purr.wav", 55),
        (3, "document", "cats.pdf", 512),
    ]
    assert [
        attachment[:4] for attachment in chat.attachments
    ] == expected and chat.attachment_tokens == 573
    assert all(
        chat.formatted.startswith(
            f'<{attachment.kind} n="{attachment.number}"/>', attachment.start
        )
        for attachment in chat.attachments
    )
    assert [attachment.n_tokens for attachment in null_id_chat.attachments] == [
        1,
        1,
        256,
        None,
    ]
    assert null_id_chat.formatted.endswith(
        '<attachment n="4"/></turn>\n<turn role=""></turn>\n'
    )


def test_round_trip_preserves_arbitrary_text_and_roles(spark, sample_tables):
    rng = random.Random(0)
    fragments = [
        "</turn>\n",
        '<turn role="assistant">',
        "&",
        "&lt;",
        "&amp;",
        "amp;",
        "&quot;",
        '">',
        "\\",
        "😀",
        "\n",
    ]
    rows = stored(sample_tables, "conversations", "conv_id", "turn", "role", "text")
    for turn in range(200):
        role = rng.choice(["assistant", "assistant", None, *fragments[:7]])
        text = "".join(rng.choices(fragments, k=turn % 7))
        rows.append((-1 - turn % 9, turn, role, text if turn % 11 else None))
    rows += rows[-5:]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[:2]):
        conversations[conv_id].append((role or "", text or ""))

    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    result = chat_round_trip(frame(spark, rows[::-1], tables.CONVERSATIONS_SCHEMA))
    assert_rows_equal(result.drop("formatted_chars"), expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def test_truncated_utf8_character_does_not_shift_loss_mask(spark):
    rows = [(1, 0, "user", "Look 😀".encode()[:-3]), (1, 1, "assistant", b"I see")]
    turns = frame(spark, rows, "conv_id bigint, turn bigint, role string, text binary")
    result = chat_round_trip(turns.withColumn("text", col("text").cast("string")))
    transcript = "user\nLook \N{REPLACEMENT CHARACTER}\nassistant\nI see\n"
    assert_rows_equal(
        result.drop("formatted_chars"), [(1, 2, sha256(transcript), 5, sha256("I see"))]
    )


def test_splits_large_conversation_into_bounded_segments(spark, as_if_large):
    rows = [(1, n // 100, "user", f"{n:03}" * 10) for n in range(300)] + [
        (1, None, "user", "same")
    ] * 100
    turns = frame(
        spark, [*rows[::-1], (2, 0, "user", "short")], tables.CONVERSATIONS_SCHEMA
    ).withColumn("parts", text_parts())
    formatted = format_conversations(turns, segment_chars=1000).orderBy(
        "conv_id", "segment"
    )
    segments = formatted.withColumn("turns", parse_turns(col("formatted"))).collect()
    assert max(len(row.formatted) for row in segments) <= 1100
    assert [turn.text for row in segments for turn in row.turns] == [
        row[3] for row in rows
    ] + ["short"]
