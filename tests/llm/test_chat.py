"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from stratolake.llm.chat_layouts import normalize_turns, build_fingerprint_report
from stratolake.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_FRAGMENTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    grouped,
    get_plan,
    collect_rows,
    collect_values,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted_df) -> dict:
    text = F.col("formatted")
    turns = parse_turns(text)
    loss_text = extract_loss_text(text, F.col("loss_spans"))
    rows = formatted_df.select("conv_id", turns, loss_text).collect()
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_normalizes_mixed_layouts_to_canonical_turns(spark, tmp_path):
    records = [
        {"prompt": "Hi", "completion": "Hello"},
        {"prompt": "Why?", "response": "Because", "system": "Be brief"},
        {"instruction": "Add", "input": "1 2", "output": "3"},
        {"instruction": "Wave", "input": "", "output": "o/"},
        {
            "messages": [
                {"role": "User", "content": "A"},
                {"role": "tool", "content": None},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "B"},
                {"from": "gpt", "value": "C"},
            ]
        },
        {"title": "No chat at all"},
    ]
    lines = [
        json.dumps({"conv_id": conv_id} | record)
        for conv_id, record in enumerate(records)
    ]
    (tmp_path / "chats.json").write_text("\n".join(lines))
    mixed_df = spark.read.json(str(tmp_path / "chats.json"))
    expected = [
        [("user", "Hi"), ("assistant", "Hello")],
        [("system", "Be brief"), ("user", "Why?"), ("assistant", "Because")],
        [("user", "Add\n\n1 2"), ("assistant", "3")],
        [("user", "Wave"), ("assistant", "o/")],
        [("user", "A"), ("tool", "")],
        [("user", "B"), ("assistant", "C")],
    ]
    assert_same_rows(
        normalize_turns(mixed_df),
        [
            (conv_id, n, *turn)
            for conv_id, turns in enumerate(expected)
            for n, turn in enumerate(turns)
        ],
    )
    assert_same_rows(
        build_fingerprint_report(mixed_df).select("paths", "layout", "n_records"),
        [
            ("completion,prompt", "prompt_completion", 1),
            ("prompt,response", "prompt_response", 1),
            ("instruction,output", "instruction", 2),
            ("messages[].content,messages[].role", "messages", 1),
            ("conversations[].from,conversations[].value", "speaker_list", 1),
            ("", None, 1),
        ],
    )
    assert normalize_turns(mixed_df.select("conv_id", "title")).isEmpty()


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "Hi"), (1, 2, "tool", "x")]
    formatted_df = format_conversations(
        normalize_turns(make_df(spark, rows, TURNS_SCHEMA))
    )
    ((text, spans),) = collect_values(formatted_df, "formatted", "loss_spans")
    assert text == r"<s>[INST]Hi[/INST][OUT]é<\/s>\\</s>[ROLE]tool[SAYS]x[/ROLE]"
    assert [text[span["start"] : span["end"]] for span in spans] == [r"é<\/s>\\"]
    plan = get_plan(formatted_df)
    assert plan.count("hashpartitioning") == 1
    assert "Python" not in plan


def test_escapes_control_strings_in_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        *EDGE_CASE_FRAGMENTS[:30],
        *"[<\\\\$",
        "/s>",
        "INST]",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system", generate_payload()]),
            generate_payload(),
        )
        for conv_id in range(200)
        for turn in range(6)
    ]
    rows.append((200, 0, "assistant", "﻿\U0001f600"))
    expected = {
        conv_id: (
            [row[2:] for row in turns],
            "".join(row[3] for row in turns if row[2] == "assistant"),
        )
        for conv_id, turns in grouped(rows, lambda row: row[0]).items()
    }
    turns_df = normalize_turns(
        make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert parse_conversations(format_conversations(turns_df)) == expected


def test_formats_edge_case_turns(spark):
    long_text = "[INST] words " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, 2, None, None),
        (None, 0, "assistant", None),
        (2, 0, "assistant", long_text),
    ]
    extra_columns = {
        name: F.lit(7) for name in ("end", "body", "formatted", "messages", "prompt")
    }
    input_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)).withColumns(
        extra_columns
    )
    leading_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("", ""),
    ]
    assert parse_conversations(
        format_conversations(with_conflicting_columns(normalize_turns(input_df)))
    ) == {
        1: ([*leading_turns, ("assistant", "last")], "twicetwicelast"),
        None: ([("assistant", "")], ""),
        2: ([("assistant", long_text)], long_text),
    }
    assert format_conversations(
        normalize_turns(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "1L conv_id", "id turn", "'user' role", "string(id) text"
    )
    parts_df = format_conversations(turns_df, turns_per_part=1000).orderBy("part")
    parts = collect_rows(
        parts_df.select(parse_turns(F.col("formatted"))["text"].alias("texts"))
    )
    assert [len(part["texts"]) for part in parts] == [1000, 1000, 500]
    assert [text for part in parts for text in part["texts"]] == [
        str(n) for n in range(2500)
    ]


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate("<<go>>", {}, INSTRUCT_TEMPLATE.other)
