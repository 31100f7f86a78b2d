"""Test that formatted conversations round-trip, using synthetic and mostly adversarial turns."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartload.llm.chat import (
    ChatTemplate,
    format_conversations,
    audit_formatted_conversations,
)
from tests.support import collect_sorted_rows

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
TOKEN_TEMPLATE = ChatTemplate("<|start|>", "\n", "<|end|>")


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = dict.fromkeys(("rendered", "part", "formatted"), F.lit(0))
    return spark.createDataFrame(table).coalesce(2).withColumns(conflicting_columns)


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, None, "assistant", r"</turn> \e"),
        (1, 2, "assistant", "é\n### user: hi"),
        (1, 1, "user", r"C:\dir"),
        (1, 3, None, None),
    ]
    ((_, formatted, mask),) = collect_sorted_rows(
        format_conversations(create_turns_df(spark, rows))
    )
    assert formatted == (
        "### user: C:\\dir</turn>\n"
        "### assistant: é\n\\suser: hi</turn>\n"
        "### : </turn>\n"
        "### assistant: \\e \\be</turn>\n"
    )
    expected_spans = ["é\n\\suser: hi", r"\e \be"]
    assert [
        formatted[start:][:length] for start, length, _, _ in mask
    ] == expected_spans
    assert [
        formatted.encode()[start:][:length].decode() for _, _, start, length in mask
    ] == expected_spans


@pytest.mark.parametrize("template", [ChatTemplate(), TOKEN_TEMPLATE])
def test_fuzzed_conversations_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [
        *vars(template).values(),
        *"\\sebr#: \n<>😀",
        "</turn",
        "assistant",
        "\r\n",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                turn,
                rng.choice(("user", "assistant", generate_adversarial_text(), None)),
                generate_adversarial_text(),
            )
            for turn in range(rng.randint(1, 5))
        ]
        for conv_id in (None, *range(400))
    }
    conversations[400] = [
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", None),
    ]
    conversations[401] = [(0, "assistant", f"\\{template.end}" * 200_000)]
    conversations[402] = [(turn, "assistant", f"é{turn}") for turn in range(3_000)]

    def build_expected_row(conv_id, turns) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        ]
        return conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]

    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(rows)
    audit_df = audit_formatted_conversations(
        format_conversations(create_turns_df(spark, rows), template), template
    )
    assert set(collect_sorted_rows(audit_df.drop("formatted_chars"))) == {
        build_expected_row(*conversation) for conversation in conversations.items()
    }


def test_parse_returns_null_for_malformed_text(spark):
    malformed_texts = [
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b</turn>\n",
    ]
    parsed = F.transform(F.lit(malformed_texts), ChatTemplate().parse)
    assert spark.range(1).select(parsed).first()[0] == [None] * len(malformed_texts)


def test_ambiguous_template_raises_instead_of_corrupting_turn(spark):
    turns = create_turns_df(spark, [(7, 0, "user-", "hi")])
    with pytest.raises(PySparkException, match="Conversation 7 does not read back"):
        format_conversations(turns, ChatTemplate(separator="--")).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_formatted_conversations(
                format_conversations(create_turns_df(spark, []))
            )
        )
        == []
    )
