"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from marketlake.llm.chat import ChatTemplate, chat_digests, format_chats, parse_chats
from marketlake.llm.tables import SCHEMAS, read_table
from marketlake.session import literal_frame
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import with_clashing_columns


def turns(spark, rows):
    return literal_frame(spark, rows, SCHEMAS["conversations"])


def test_format_chats_returns_text_and_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "🙂 </turn> \\"),
        (1, 0, "user", "hé"),
        (1, 2, "assistant", None),
    ]
    row = format_chats(turns(spark, rows)).first()
    assert row.formatted == (
        "<turn>user<text>hé</turn>\n<turn>assistant<text>🙂 <\\/turn> \\\\</turn>\n<turn>assistant<text></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂 <\\/turn> \\\\",
        "",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[from ", "[says]\n", "[over]", ("user", "tool"))],
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        template.closing,
        *"\\<[/\n é🙂$1",
        "turn>",
        "\\\\",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (i // 5, i % 5, rng.choice(["user", "assistant", random_text()]), random_text())
        for i in range(400)
    ]
    parsed = parse_chats(
        format_chats(turns(spark, rows[::-1]), template), template
    ).collect()
    assert len(parsed) == 80
    for row in parsed:
        expected_turns = [turn[2:] for turn in rows if turn[0] == row.conv_id]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role in template.loss_roles
        )


def test_edge_case_and_long_conversations_are_split_into_bounded_parts(
    spark, long_text
):
    ordered_turns = {
        1: [
            (-9, "user", "first"),
            (0, None, "no role"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "z"),
        ],
        2: [(i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(50)],
        3: [(7, "assistant", f"tied {i:02}") for i in range(20)],
        None: [(0, "assistant", long_text), (1, "assistant", None)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in ordered_turns.items()
        for turn in conv_turns
    ]
    formatted_df = format_chats(
        with_clashing_columns(turns(spark, rows[::-1])), part_turns=8
    )
    assert parse_chats(formatted_df).selectExpr("max(size(turns))").first()[0] == 8
    assert_rows(formatted_df.filter("is_whole").select("conv_id"), [(None,)])

    def compute_digests(conv_turns):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        return (
            len(conv_turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(transcript) + 18 * len(conv_turns),
        )

    assert_rows(
        chat_digests(formatted_df),
        [
            (conv_id, *compute_digests(conv_turns))
            for conv_id, conv_turns in ordered_turns.items()
        ],
    )


def test_unsplit_conversation_text_is_shuffled_once(spark, sample_tables):
    digests_df = chat_digests(
        format_chats(read_table(spark, sample_tables, "conversations"), part_turns=4)
    )
    assert digests_df.collect()
    final_plan = physical_plan(digests_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text", final_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(format_chats(turns(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "markers", ["### #: #.", "<a> [b] <c>", "<a <ab <c", "<a <b <\\"]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers.split())
