"""Format and validate training conversations with a state machine over roles, implemented entirely in Spark SQL.

The state is the role of the previous turn. A template defines the allowed role transitions, the roles that
may end a conversation, and the text segments emitted for each turn, each with a loss flag.
A transition depends only on the previous turn, so a conversation is never collected into a single row.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.llm.corpus import id_to_rank, settle, text_or_empty
from hearthplan.operators.ordered import with_window_columns, preceding_max


@dataclass(frozen=True)
class RoleRule:
    """Allowed transitions and loss flags for one role."""

    followed_by: Sequence[str]
    may_open: bool = False
    may_close: bool = False
    loss_on_text: bool = False
    loss_on_turn_end: bool = False


def _default_roles() -> dict[str, RoleRule]:
    return {
        "system": RoleRule(followed_by=["user"], may_open=True),
        "user": RoleRule(followed_by=["assistant"], may_open=True),
        "assistant": RoleRule(
            followed_by=["user", "tool"], may_close=True, loss_on_text=True
        ),
        "tool": RoleRule(followed_by=["assistant", "tool"]),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the role, ``after_role``, the escaped text, ``turn_end`` and ``after_turn``."""

    roles: Mapping[str, RoleRule] = field(default_factory=_default_roles)
    turn_start: str = "<|im_start|>"
    after_role: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    other_control_strings: Sequence[str] = ("<|endoftext|>",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.control_strings}
        tail_chars = "".join(control[1:] for control in self.control_strings)
        if (
            min(map(len, self.control_strings)) < 2
            or first_chars & set(tail_chars)
            or "\\" in first_chars | set(tail_chars)
        ):
            raise ValueError(
                "A control string needs a first character that none has later, and no backslash."
            )
        if not re.match(r"[^\w.*%+-]", self.after_role):
            raise ValueError(
                "after_role must begin with a character that cannot be part of a role."
            )

    @property
    def control_strings(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.other_control_strings]

    def escape(self, text: Column | str) -> Column:
        """Insert a backslash after the first character of each control string, even if it is already escaped.

        All other text is unchanged, so backslashes in code and formulas are preserved.
        """
        return F.regexp_replace(text, self._openings(""), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        replacement = "".join(
            f"${group}" for group in range(1, len(self.control_strings) + 1)
        )
        return F.regexp_replace(text, self._openings(r"\\"), replacement)

    def _openings(self, suffix: str) -> str:
        return "|".join(
            rf"({re.escape(c[0])}){suffix}(?=\\*+{re.escape(c[1:])})"
            for c in self.control_strings
        )

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation back into an array of its original (role, text) turns."""

        def parse_turn(part: Column) -> Column:
            body = F.substring_index(part, self.turn_end, 1)
            role = F.substring_index(body, self.after_role, 1)
            text = F.substr(body, F.length(role) + len(self.after_role) + 1)
            return F.struct(
                F.url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda _, index: index > 0
        )
        return F.transform(parts, parse_turn)


class FormattedConversations(NamedTuple):
    turns: DataFrame  # see format_turns
    verdicts: DataFrame  # see check_turn_order


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> FormattedConversations:
    """Format and validate (conv_id, turn, role, text) rows. Out-of-order conversations are flagged, not dropped.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null conv_id form
    one conversation. Duplicate rows are kept. Other columns are dropped.
    """
    return FormattedConversations(
        format_turns(turns, template), check_turn_order(turns, template)
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return (conv_id, turn, role, segments), with each turn's header, text and ending as (text, loss) segments.

    Concatenating the segment texts in :func:`turn_order` gives the formatted conversation. Roles are
    URL-encoded, which leaves ordinary names unchanged. No shuffle is required.
    """
    role = text_or_empty("role")

    def build_segment(loss: Column | bool, *parts: Column | str) -> Column:
        return F.struct(
            F.concat(*map(F.lit, parts)).alias("text"), F.lit(loss).alias("loss")
        )

    segments = F.array(
        build_segment(
            False, template.turn_start, F.url_encode(role), template.after_role
        ),
        build_segment(
            _role_has_flag(role, template, "loss_on_text"),
            template.escape(text_or_empty()),
        ),
        build_segment(
            _role_has_flag(role, template, "loss_on_turn_end"), template.turn_end
        ),
        build_segment(False, template.after_turn),
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), segments.alias("segments")
    )


def turn_order() -> list[Column]:
    """Return the sort keys for a conversation's formatted turns: turn number, with ties broken by role, then text."""
    return [id_to_rank("turn"), F.col("role"), F.col("segments")]


def check_turn_order(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return (conv_id, valid, violation, violation_turn), reporting the first violation in each conversation."""
    group_keys = [
        "conv_id",
        id_to_rank("turn").alias("place"),
        "turn",
        text_or_empty("role").alias("role"),
    ]
    turn_counts = settle(turns.groupBy(*group_keys).count())
    turn_key = F.struct("place", "role", "turn")
    turn_counts = with_window_columns(
        turn_counts, ["conv_id"], ["place", "role"], before=preceding_max(turn_key)
    )

    role = F.col("role")
    prev_role = F.col("before.role")
    is_valid_transition = F.lit(False)
    for name, rule in template.roles.items():
        is_valid_transition = F.when(
            prev_role == name, role.isin(list(rule.followed_by))
        ).otherwise(is_valid_transition)
    violation = (
        F.when(~role.isin(list(template.roles)), "unknown role")
        .when(F.col("turn").isNull(), "no turn number")
        .when(
            (F.col("count") > 1) | (F.col("before.place") == F.col("place")),
            "repeated turn number",
        )
        .when(
            prev_role.isNull(),
            F.when(
                ~_role_has_flag(role, template, "may_open"),
                F.concat(F.lit("opens with "), role),
            ),
        )
        .when(~is_valid_transition, F.concat(role, F.lit(" after "), prev_role))
    )
    turn_violation = F.when(
        violation.isNotNull(), F.struct("place", violation.alias("violation"), "turn")
    )
    conversations = turn_counts.groupBy("conv_id").agg(
        F.min(turn_violation).alias("refusal"), F.max(turn_key).alias("last")
    )

    last_role = F.col("last.role")
    end_violation = F.struct(
        "last.place",
        F.concat(F.lit("ends with "), last_role).alias("violation"),
        "last.turn",
    )
    first_violation = F.coalesce(
        "refusal",
        F.when(~_role_has_flag(last_role, template, "may_close"), end_violation),
    )
    results = conversations.select(
        "conv_id",
        first_violation.isNull(),
        first_violation["violation"],
        first_violation["turn"],
    )
    return results.toDF("conv_id", "valid", "violation", "violation_turn")


def _role_has_flag(role: Column, template: ChatTemplate, flag: str) -> Column:
    return role.isin(
        [name for name, rule in template.roles.items() if getattr(rule, flag)]
    )
