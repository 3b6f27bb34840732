"""Tests for chat formatting round trips and turn order validation. All turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from smeltery.llm.chat import (
    ASSISTANT_TEMPLATE,
    audit_examples,
    check_conversations,
    format_turns,
    training_examples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    executed_plan,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "n": "narrator",
    "?": None,
}


def make_turns_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_loss_mask_includes_only_assistant_text(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "Say </s> \\"), (1, 1, "assistant", "No<|end|>")]
    )

    def collect_segments(template):
        (example,) = training_examples(format_turns(turns_df, template)).collect()
        return [tuple(segment) for segment in example.segments]

    expected = [
        ("<|start|>user<|message|>", False),
        ("Say <\\/s> \\\\", False),
        ("<|end|>", False),
        ("<|start|>assistant<|message|>", False),
        ("No<\\|end|>", True),
    ]
    assert collect_segments(ASSISTANT_TEMPLATE) == [*expected, ("<|end|>", False)]
    assert collect_segments(replace(ASSISTANT_TEMPLATE, loss_on_closing=True)) == [
        *expected,
        ("<|end|>", True),
    ]


@pytest.mark.parametrize("turns_per_chunk", [1024, 2])
def test_state_machine_finds_first_out_of_order_turn(spark, turns_per_chunk):
    cases = {
        "ua": (None, True),
        "suauattaua": (None, True),
        "uau": (None, False),
        "a": (0, False),
        "uauua": (3, False),
        "uaaua": (2, False),
        "uasua": (2, False),
        "una": (1, False),
        "ua?ua": (2, False),
    }
    rows = [
        (conv_id, turn - 1, ROLES[role], "hi")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    validation_df = check_conversations(
        format_turns(
            make_turns_df(spark, reversed(rows)), turns_per_chunk=turns_per_chunk
        )
    )
    actual = [
        (row.n_turns, (row.first_violation, row.valid))
        for row in sorted(validation_df.collect())
    ]
    assert actual == [(len(roles), expected) for roles, expected in cases.items()]


def test_edge_case_and_adversarial_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *ASSISTANT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<|",
        "end",
        "[",
        "INST]",
        "/s>",
        "\n",
        "$1",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)),
    ]
    roles = [*ROLES.values(), "assistant", "<|message|>\\"]
    conv_ids = [None, -7, 1, 1, 1, 2]
    turn_numbers = [None, *range(-9, 60)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [
        rows[-1],
        (3, None, "user", "last"),
        (3, 10**12, "assistant", generate_text(200_000, 1)),
        (3, 0, "user", None),
    ]

    def compute_expected_audit(conv_id):
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    examples = training_examples(
        format_turns(make_turns_df(spark, rows), turns_per_chunk=8), turns_per_part=16
    )
    assert {tuple(row[:5]) for row in audit_examples(examples).collect()} == set(
        map(compute_expected_audit, [None, -7, 1, 2, 3])
    )
    for example in records(examples):
        messages = [segment["text"] for segment in example["segments"][1::3]]
        assert len(messages) <= 16 and not any(
            control in text
            for text in messages
            for control in ASSISTANT_TEMPLATE.controls
        )


def test_texts_are_shuffled_once(spark):
    turns_df = make_turns_df(
        spark,
        [(conv_id, turn, "user", "hi") for conv_id in range(5) for turn in range(3)],
    )
    assert (
        executed_plan(training_examples(format_turns(turns_df))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_examples(
            training_examples(format_turns(make_turns_df(spark, [])))
        ).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["\n", "##", "<|start|>", "x\\y", "[INST]!", "><"])
def test_rejects_template_with_forgeable_control_strings(closing):
    with pytest.raises(ValueError, match="control strings"):
        replace(ASSISTANT_TEMPLATE, closing=closing)
