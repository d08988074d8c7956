import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foldwise.llm.chat import ChatTemplate, format_chats, assemble_conversations
from foldwise.runtime import create_small_dataframe

# All conversation turns in this file are synthetic.
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def format_conversations(spark, rows, template=ChatTemplate(), part_turns=256):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_df = turns_df.withColumns(
        {name: lit(0) for name in ("place", "part", "turns", "segments")}
    )
    return assemble_conversations(format_chats(conflicting_df, template, part_turns))


def reference_conversation(rows):
    """Return the expected segments, misplaced turns and completeness flag for one conversation with the default template."""

    def escape(text):
        for index, control_token in enumerate(["\\", "<turn>", "<says>", "</turn>"]):
            text = text.replace(control_token, f"\\{index}")
        return text

    valid_transitions = {"^s", "^u", "su", "ua", "au", "at", "ta", "tt"}
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    )
    segments, misplaced, state = [], [], "^"
    for position, (*_, role, text) in enumerate(sorted_turns):
        segments += [
            (f"<turn>{role}<says>", False),
            (escape(text), role == "assistant"),
            ("</turn>", False),
        ]
        misplaced += [position] * (state + role[:1] not in valid_transitions)
        state = role[:1]
    return segments, misplaced, state == "a"


def test_parts_are_bounded_and_match_reference_with_tied_null_and_duplicate_turns(
    spark,
):
    rng = random.Random(0)
    texts = [None, "", "a", "b </turn>", "\\<says>", "é"]
    turn_numbers_by_conv = {1: [None], 2: [0, 1, 1, 1, 20, None], 3: range(-200, 200)}
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(list(ROLES.values())),
            rng.choice(texts),
        )
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for _ in range(90)
    ]
    rows += [(4, 0, "user", "again")] * 50
    parts_df = format_chats(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        ),
        part_turns=8,
    )
    assert parts_df.agg(F.max("n_turns")).first()[0] == 8
    actual = (
        assemble_conversations(parts_df)
        .orderBy("conv_id")
        .select("segments", "misplaced", "is_complete")
        .collect()
    )
    assert actual == [
        reference_conversation([row for row in rows if row[0] == conv_id])
        for conv_id in (1, 2, 3, 4)
    ]


def test_segments_and_loss_flags_match_template(spark):
    template = ChatTemplate(
        "<|start|>", "<|text|>", "<|end|>", reserved=["<s>"], loss_on_end=True
    )
    result = format_conversations(
        spark, [(1, 1, "assistant", "a <s>\\"), (1, 0, "user", "q<|end|>")], template
    ).first()
    assert result.segments == [
        ("<|start|>user<|text|>", False),
        ("q\\3", False),
        ("<|end|>", False),
        ("<|start|>assistant<|text|>", False),
        ("a \\4\\0", True),
        ("<|end|>", True),
    ]


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_state_machine_detects_misplaced_turns_across_parts(spark, part_turns):
    expected = {
        "suaua": ([], True),
        "uattau": ([], False),
        "aua": ([0], True),
        "uaaua": ([2], True),
        "uasu": ([2], False),
        "u?ua": ([1, 2], True),
    }
    rows = [
        (conv_id, turn, ROLES[code], "x")
        for conv_id, codes in enumerate(expected)
        for turn, code in enumerate(codes)
    ]
    results = sorted(
        format_conversations(spark, rows[::-1], part_turns=part_turns).collect()
    )
    assert [(row.misplaced, row.is_complete) for row in results] == list(
        expected.values()
    )
    assert [(row.n_turns, row.is_valid) for row in results] == [
        (len(codes), not outcome[0]) for codes, outcome in expected.items()
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<turn>",
        "</turn>",
        "<says>",
        "\\",
        "\\1",
        "0",
        "3",
        "<",
        "turn>",
        "</",
        "\n",
        "😀",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in "rt")
        for _ in range(700)
    ]
    turns.append(("user", "long " * 100_000))
    result_df = format_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(turns)], template
    )
    assert result_df.select(template.parse(col("formatted"))).first()[0] == turns


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "tool", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", None),
        *[(None, 1, None, "c")] * 2,
    ]
    assert format_conversations(spark, rows).select(
        "conv_id", ChatTemplate().parse(col("formatted"))
    ).collect() == [
        (None, [("user", ""), ("user", "b"), ("", "c"), ("", "c"), ("tool", "last")])
    ]
    assert format_conversations(spark, []).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"turn_end": "##"}, {"reserved": ["turn"]}, {"escape": "/"}, {"escape": "1"}],
)
def test_rejects_templates_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
