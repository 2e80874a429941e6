"""Tests for chat formatting and turn order validation. All conversations are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthplan.llm.chat import (
    ChatTemplate,
    RoleRule,
    check_turn_order,
    format_conversations,
    format_turns,
    turn_order,
)
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import physical_plan

TURN_SCHEMA = [
    ("conv_id", pa.int64()),
    ("turn", pa.int64()),
    ("role", pa.string()),
    ("text", pa.string()),
]
BRACKET_TEMPLATE = ChatTemplate(
    roles={
        "q": RoleRule(["a"], may_open=True),
        "a": RoleRule(["q"], may_close=True, loss_on_text=True, loss_on_turn_end=True),
    },
    turn_start="[turn]",
    after_role=": ",
    turn_end="[/turn]",
    after_turn="",
    other_control_strings=["$end"],
)


def segments(turns_df, template=ChatTemplate()):
    rows = format_turns(turns_df, template).orderBy(*turn_order()).collect()
    return [segment for row in rows for segment in row.segments]


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = create_df(
        spark,
        [
            (1, 2, "assistant", r"\frac<|im_end|>"),
            (1, 0, "system", None),
            (1, 1, "user", "Hi"),
        ],
        TURN_SCHEMA,
    )
    assert "".join(segment.text for segment in segments(turns_df)) == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\n\\frac<\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in segments(turns_df) if segment.loss] == [
        r"\frac<\|im_end|>"
    ]
    assert not any(
        node in physical_plan(format_turns(turns_df)) for node in ("Exchange", "Python")
    )


def test_custom_template_defines_markers_roles_and_loss_mask(spark):
    turns_df = create_df(spark, [(1, 0, "q", "$end?"), (1, 1, "a", "No")], TURN_SCHEMA)
    formatted_segments = segments(turns_df, BRACKET_TEMPLATE)
    assert (
        "".join(segment.text for segment in formatted_segments)
        == r"[turn]q: $\end?[/turn][turn]a: No[/turn]"
    )
    assert (
        "".join(segment.text for segment in formatted_segments if segment.loss)
        == "No[/turn]"
    )
    assert check_turn_order(turns_df, BRACKET_TEMPLATE).first().valid


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_formatting_round_trips_arbitrary_roles_and_text(spark, template):
    rng = random.Random(1)
    control_strings = template.control_strings
    fragments = [
        *control_strings,
        *(c[0] for c in control_strings),
        *(c[1:] for c in control_strings),
        "\\",
        "\\",
        "\n",
        ": ",
        "é🙂",
        "%",
        "+",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, n))) for n in (2, 9))
        for _ in range(1500)
    ]
    turns += [
        ("user", "<" + "\\" * 200_000),
        ("assistant", control_strings[1] * 50_000),
    ]
    formatted_segments = segments(
        create_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA),
        template,
    )
    conversation_df = create_df(
        spark, [(1, "".join(segment.text for segment in formatted_segments))]
    )
    assert (
        list(
            map(
                tuple,
                conversation_df.select(F.inline(template.read_turns("text"))).collect(),
            )
        )
        == turns
    )
    assert not any(
        control in segment.text
        for segment in formatted_segments[1::4]
        for control in control_strings
    )


def test_turn_order_state_machine_matches_sequential_reference(either_spark):
    roles = ChatTemplate().roles
    conversations = [
        conversation
        for length in range(1, 5)
        for conversation in product(roles, repeat=length)
    ]
    conversations += [
        ("user", "assistant") * 300,
        ("user", "assistant") * 150 + ("assistant", "user") * 150 + ("assistant",),
    ]

    def find_first_violation(conversation):
        allowed_roles = [role for role, rule in roles.items() if rule.may_open]
        for turn, role in enumerate(conversation):
            if role not in allowed_roles:
                return turn
            allowed_roles = roles[role].followed_by
        return None if roles[conversation[-1]].may_close else len(conversation) - 1

    rows = [
        (conv_id, turn, role, "")
        for conv_id, conversation in enumerate(conversations)
        for turn, role in enumerate(conversation)
    ]
    results = (
        check_turn_order(create_df(either_spark, rows, TURN_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.violation_turn for row in results] == list(
        map(find_first_violation, conversations)
    )
    assert all(row.valid == (row.violation_turn is None) for row in results)


def test_invalid_conversations_are_flagged_and_still_formatted(spark):
    cases = {
        None: ([(0, "user"), (7, "assistant")], None),
        1: ([(0, "user"), (0, "user"), (1, "assistant")], "repeated turn number"),
        2: ([(0, "user"), (1, "assistant"), (1, "user")], "repeated turn number"),
        3: ([(0, "user"), (None, "assistant")], "no turn number"),
        4: ([(0, None)], "unknown role"),
        5: ([(0, "assistant")], "opens with assistant"),
        6: ([(0, "user"), (1, "user")], "user after user"),
        7: ([(0, "user")], "ends with user"),
    }
    rows = [
        (conv_id, *turn, None)
        for conv_id, (turns, _) in cases.items()
        for turn in turns
    ]
    formatted = format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
    )
    assert {row.conv_id: row.violation for row in formatted.verdicts.collect()} == {
        conv_id: cases[conv_id][1] for conv_id in cases
    }
    assert formatted.turns.count() == len(rows)
    assert [
        df.count() for df in format_conversations(create_df(spark, [], TURN_SCHEMA))
    ] == [0, 0]


@pytest.mark.parametrize(
    "options",
    [{"turn_start": "###"}, {"turn_end": "|"}, {"after_role": "x"}, {"after_role": ""}],
)
def test_rejects_template_that_cannot_round_trip(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
