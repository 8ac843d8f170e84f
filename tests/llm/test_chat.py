"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from firmatlas.llm.chat import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    Role,
    compute_chat_digests,
    format_chats,
    render_chats,
)
from tests.llm.corpora import collect_by_id, get_executed_plan, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_include_markers_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Hi</s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "a\\b [x]"),
    ]
    segments_df = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert [
        (row.text, row.loss) for row in segments_df.orderBy("segment").collect()
    ] == [
        ("[SYSTEM]", False),
        ("Be kind", False),
        ("[/SYSTEM]", False),
        ("[INST]", False),
        ("a\\b [x]", False),
        ("[/INST]", False),
        ("<s>", False),
        ("Hi<\\/s>", True),
        ("</s>", False),
    ]
    assert "Python" not in get_executed_plan(
        segments_df
    ) and "Arrow" not in get_executed_plan(segments_df)


@pytest.mark.parametrize("block_turns", [1, 2, 256, None])
def test_state_machine_flags_invalid_turns(spark, block_turns):
    invalid_positions = {
        "system user assistant user assistant": [],
        "user assistant tool tool assistant": [],
        "assistant": [0],
        "user user assistant": [1],
        "user assistant user": [2],
        "user system user assistant": [1],
        "user narrator assistant": [1, 2],
    }
    rows = [
        (n, 3 * pos - 4, role, "t")
        for n, chat in enumerate(invalid_positions)
        for pos, role in enumerate(chat.split())
    ]
    segments_df = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), block_turns=block_turns
    )
    rejected = {
        tuple(row)
        for row in segments_df.filter("NOT in_order")
        .select("conv_id", "position")
        .collect()
    }
    assert rejected == {
        (n, pos)
        for n, positions in enumerate(invalid_positions.values())
        for pos in positions
    }
    assert [
        row.valid for row in render_chats(segments_df).orderBy("conv_id").collect()
    ] == [not positions for positions in invalid_positions.values()]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "é😀",
        " ",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "system", None]
    rows = [
        (n, turn, rng.choice([*roles, generate_fuzz_text()]), generate_fuzz_text())
        for n in range(150)
        for turn in range(4)
    ]
    rows += [
        (0, None, "user", None),
        (1, 1, "assistant", "x" * 300_000),
        rows[8],
        (None, 0, "user", "no id"),
    ]
    rows += [(-7, turn, "assistant", str(turn)) for turn in range(3000)]
    actual = collect_by_id(
        compute_chat_digests(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    assert actual.keys() == {-7, *range(150)}
    for conv_id, row in actual.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for n, turn, role, text in rows
            if n == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        full_chat = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert tuple(row)[1:5] == (
            len(turns),
            sha256_hex(full_chat),
            len(assistant_text),
            sha256_hex(assistant_text),
        )

    blocked_chat, full_chat = (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), block_turns=size)
        for size in (256, None)
    )
    assert blocked_chat.dtypes == full_chat.dtypes and sorted(
        blocked_chat.collect()
    ) == sorted(full_chat.collect())

    escaped = (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .select(INSTRUCT_TEMPLATE.escape(col("text")))
        .collect()
    )
    assert not any(
        marker in (row[0] or "")
        for row in escaped
        for marker in INSTRUCT_TEMPLATE.markers
    )


def test_digests_use_single_shuffle(spark):
    assert (
        get_executed_plan(
            compute_chat_digests(
                spark.createDataFrame([(1, 0, "user", "hi")], TURNS_SCHEMA)
            )
        ).count("Exchange")
        == 1
    )


def test_template_can_include_closing_marker_in_loss(spark):
    template = ChatTemplate(
        {
            "bot": Role(
                "<b>",
                "<e>",
                (START_STATE,),
                learn=True,
                learn_closing=True,
                may_end=True,
            )
        }
    )
    chat = render_chats(
        format_chats(
            spark.createDataFrame([(1, 0, "bot", "ok")], TURNS_SCHEMA), template
        )
    ).first()
    assert (chat.formatted, chat.learned, chat.valid) == (
        "<b>ok<e>",
        ["ok", "<e>"],
        True,
    )


@pytest.mark.parametrize("opening", ["<<SYS>>", "<", "<e", "<a\\>", "[ROLE]"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError):
        ChatTemplate({"bot": Role(opening, "<e>", (START_STATE,))})


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
