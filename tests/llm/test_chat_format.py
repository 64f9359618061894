"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import row_multiset, with_conflicting_columns
from tripflow.llm.chat_format import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    parse_conversations,
)
from tripflow.operators.joins import BROADCAST_LIMIT_SETTING


def make_turns_df(spark, turns):
    return with_conflicting_columns(
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_audit(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        messages = [row[2:] for row in sorted(rows)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256(loss_text)


def test_formats_and_parses_conversation_with_escaped_markers(spark):
    turns = [(1, 1, "assistant", "é</turn>"), (1, 0, "user", r"\### hi")]
    (row,) = parse_conversations(
        format_conversations(make_turns_df(spark, turns))
    ).collect()
    assert row.text == r"### user: \\\1 hi</turn>### assistant: é\2</turn>"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"é\2"]
    assert (row.turns, row.loss_text) == (
        [("user", r"\### hi"), ("assistant", "é</turn>")],
        "é</turn>",
    )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "<|end|>\n", "\n"),
        ChatTemplate("#", ">:", ":"),
    ],
)
def test_random_text_and_edge_case_rows_round_trip(spark, set_conf, template):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    fragments = [
        "\\",
        "1",
        "2",
        "3",
        "#",
        "### ",
        "</turn",
        ">",
        ":",
        " ",
        "\n",
        "😀",
        "<|start|>",
        "<|end|>",
        "\0",
    ]

    def random_text() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            if rng.random() > 0.1
            else None
        )

    turns = [
        (
            rng.choice([None, 0, 0, 0, *range(20)]),
            rng.choice([None, *range(-9, 40)]),
            role or random_text(),
            random_text(),
        )
        for role in rng.choices(["user", "assistant", None], k=600)
    ]
    turns += [*turns[:20], (30, 0, "assistant", "long " * 600_000)]
    formatted = format_conversations(
        make_turns_df(spark, turns), template, section_turns=8, part_bytes=100
    )
    audited = audit_conversations(formatted, template).drop("formatted_chars")
    assert row_multiset(audited) == dict.fromkeys(reference_audit(turns), 1)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_only_unsplit_conversations_are_flagged_whole(spark, set_conf, broadcast_bytes):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    turn_numbers = {1: (0, 1), 2: (16, 17), 3: (7, 8), None: (0, None)}
    turns = [
        (conv_id, turn, "assistant", "hi")
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    turns += [(4, turn, "assistant", "long " * 30) for turn in (0, 1)]
    formatted = format_conversations(
        make_turns_df(spark, turns), section_turns=8, part_bytes=100
    )
    expected = {
        (1, True): 1,
        (2, True): 1,
        (3, False): 2,
        (4, False): 2,
        (None, False): 2,
    }
    assert row_multiset(formatted.select("conv_id", "whole")) == expected
    repartitioned = formatted.repartition(3, "section", "part")
    assert row_multiset(
        audit_conversations(repartitioned).drop("formatted_chars")
    ) == dict.fromkeys(reference_audit(turns), 1)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).count() == 0
    )


@pytest.mark.parametrize(
    "markers", [{"opener": ""}, {"closer": "\\end"}, {"closer": "\n\n"}]
)
def test_rejects_unparseable_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
