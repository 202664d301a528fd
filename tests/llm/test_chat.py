"""All conversations in this module are synthetic test data."""

import random

import pytest

from barspark.llm.chat import ChatTemplate, format_conversations, read_conversations
from barspark.llm.inputs import CORPUS_SCHEMAS
from tests.llm.support import table

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]
TEXT_FRAGMENTS = [
    "</s>",
    "<|",
    "|>",
    "<",
    "|",
    ">",
    "/s",
    "\n",
    "\\",
    "[INST]",
    "[/INST]",
    "<|im_end|>",
    "$1",
    "é",
    "😀",
    "ok",
]


def formatted(spark, rows, template=ChatTemplate(), schema=TURNS_SCHEMA, **options):
    result = read_conversations(
        format_conversations(table(spark, schema, rows), template, **options), template
    )
    return result.orderBy("conv_id", "part").toArrow().to_pylist()


def test_formats_conversation_and_computes_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a\\b")]
    (actual,) = formatted(spark, rows)
    assert actual["formatted"] == "<|user|>\na\\\\b</s>\n<|assistant|>\né<\\/s></s>\n"
    assert actual["loss_spans"] == [{"start": 32, "end": 38}]
    assert formatted(spark, rows, train_turn_end=True)[0]["loss_spans"] == [
        {"start": 32, "end": 43}
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>\n", ("||",))],
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(4)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(1 + i % 5)
        ]
        for i in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    for actual, conversation in zip(
        formatted(spark, rng.sample(rows, len(rows)), template),
        conversations,
        strict=True,
    ):
        assert [
            (turn["role"], turn["text"]) for turn in actual["turns"]
        ] == conversation
        assert actual["loss_texts"] == [
            text for role, text in conversation if role == "assistant"
        ]
        assert actual["formatted"].count(template.turn_end.strip()) == len(conversation)
        assert not any(token in actual["formatted"] for token in template.reserved)


def test_split_conversation_concatenates_to_unsplit_output(spark):
    rows = [
        (1, turn, "assistant", "x" * (3_000_000 if turn == 5 else turn))
        for turn in range(25)
    ]
    (unsplit,), parts = formatted(spark, rows), formatted(
        spark, rows, turns_per_part=10
    )
    assert max(len(part["turns"]) for part in parts) == 10
    assert "".join(part["formatted"] for part in parts) == unsplit["formatted"]
    assert [text for part in parts for text in part["loss_texts"]] == [
        row[3] for row in rows
    ]


def test_part_size_is_bounded_with_duplicate_or_missing_turn_numbers(spark):
    rows = [
        (None, turn, "user", f"{i // 9:02}")
        for turn in (None, 0, 10**12)
        for i in range(90)
    ]
    *parts, short_conversation = formatted(
        spark,
        [*rows[::-1], (1, 0, "user", "a"), (1, 99, "user", "b")],
        turns_per_part=8,
    )
    assert (
        max(len(part["turns"]) for part in parts) == 8
        and len(short_conversation["turns"]) == 2
    )
    assert [turn["text"] for part in parts for turn in part["turns"]] == [
        row[3] for row in rows
    ]


def test_handles_nulls_ties_duplicates_column_conflicts_and_empty_input(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    (actual,) = formatted(
        spark,
        rows,
        schema=f"{TURNS_SCHEMA}, part INT, turns INT, size INT, formatted INT",
    )
    assert [tuple(turn.values()) for turn in actual["turns"]] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert (actual["conv_id"], actual["loss_spans"]) == (None, [])
    assert formatted(spark, []) == []


@pytest.mark.parametrize(
    "marks", [{"role_end": "\n"}, {"turn_end": "##"}, {"reserved": ("a\\",)}]
)
def test_rejects_templates_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
