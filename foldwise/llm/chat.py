"""Conversation formatting for supervised fine-tuning.

A template defines the markers, the roles included in the loss, and a finite-state machine whose state is the
previous turn's role. The state machine validates each turn and emits its segments, each with a loss flag. Long
conversations are processed in parts, each starting from the previous part's final state. Part size is bounded
regardless of the turn numbers, and only ``assemble_conversations`` merges parts into one row. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from foldwise.llm.documents import let, text_or_empty
from foldwise.operators.joins import join_lookup
from foldwise.runtime import stored

_NEXT_ROLES = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    A conversation starts with one of ``first_roles``, follows the transitions in ``next_roles``, and is complete after
    one of ``last_roles``. The loss covers the text of ``loss_roles``, plus their end marker if ``loss_on_end`` is set.

    Within roles and texts, the ``escape`` character, the markers and any other ``reserved`` strings are encoded as
    the escape character followed by a digit, so that content cannot inject a fake turn.
    """

    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>"
    reserved: Sequence[str] = ()
    escape: str = "\\"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(default_factory=lambda: _NEXT_ROLES)
    last_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        controls = self._controls
        if (
            len(self.escape) != 1
            or self.escape in string.digits
            or len(controls) >= len(string.digits)
        ):
            raise ValueError(
                "escape must be one character other than a digit, for nine control strings at most"
            )
        if any(
            not control or control[0] in string.digits or self.escape in control
            for control in controls
        ):
            raise ValueError(
                "a control string may not be empty, start with a digit or hold the escape character"
            )
        for (first_index, first), (second_index, second) in product(
            enumerate(controls), repeat=2
        ):
            overlaps = any(
                second.startswith(first[start:]) for start in range(1, len(first))
            )
            if overlaps or (first_index != second_index and first in second):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} overlap; texts could not be restored"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _codes(self) -> list[tuple[str, str]]:
        return [
            (raw, self.escape + digit)
            for raw, digit in zip((self.escape, *self._controls), string.digits)
        ]

    def escaped(self, text: Column) -> Column:
        for raw, escape_sequence in self._codes:
            text = replace(text, lit(raw), lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        for raw, escape_sequence in reversed(self._codes):
            text = replace(text, lit(escape_sequence), lit(raw))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        allowed = when(state.isNull(), role.isin(*self.first_roles))
        for previous_role, roles in self.next_roles.items():
            allowed = allowed.when(state == previous_role, role.isin(*roles))
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and end marker as an array of (text, loss) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        turn_segments = [
            (
                concat(lit(self.turn_start), self.escaped(role), lit(self.role_end)),
                lit(False),
            ),
            (self.escaped(text), is_loss_role),
            (lit(self.turn_end), is_loss_role & lit(self.loss_on_end)),
        ]
        return array(
            *(
                struct(segment.alias("text"), loss.alias("loss"))
                for segment, loss in turn_segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substring_index(raw_turn, self.turn_end, 1)
            role, text = (
                self.unescaped(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        start_pattern = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.turn_start
        )
        return transform(
            F.filter(split(formatted, start_pattern), lambda raw_turn: raw_turn != ""),
            parse_turn,
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into parts of at most ``part_turns`` turns.

    Each output row has ``conv_id``, ``part`` (zero-based), ``is_last``, ``n_turns``, ``segments``, ``misplaced`` (the
    zero-based positions, in the full conversation, of turns with an invalid transition) and ``is_complete`` (the
    conversation ends in this part, in an accepting state). Invalid turns are still formatted, so the caller can
    decide what to drop.

    Rows are ordered by turn (nulls last), then by role and text; duplicates are kept. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored. If duplicate or null turn
    numbers make a part oversized, its split points may vary between runs, but the row order is deterministic.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    piece = lit(0).cast("long").alias("piece")
    keyed_turns = turns.select(
        struct(
            "conv_id", floor(col("turn") / part_turns).alias("stretch"), piece
        ).alias("place"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_turns = _split_oversized_parts(keyed_turns, part_turns)
    parts = keyed_turns.groupBy("place").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def find_invalid_turns(roles: Column) -> Column:
        def position_if_invalid(role: Column, index: Column) -> Column:
            state = coalesce(get(roles, index - 1), col("entry_state"))
            return when(~template.allows(state, role), col("turns_before") + index)

        return array_compact(transform(roles, position_if_invalid))

    return parts.join(_propagate_entry_states(keyed_turns), "place").select(
        "place.conv_id",
        "part",
        "is_last",
        "n_turns",
        flatten(
            transform("turns", lambda turn: template.segments(turn.role, turn.text))
        ).alias("segments"),
        let(col("turns.role"), find_invalid_turns).alias("misplaced"),
        (col("is_last") & col("exit_state").isin(*template.last_roles)).alias(
            "is_complete"
        ),
    )


def _split_oversized_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split parts with more than ``part_turns`` rows, using a sort that spreads even identical rows across tasks."""
    oversized_parts = turns.groupBy("place").count().filter(col("count") > part_turns)
    if oversized_parts.isEmpty():
        return turns
    # Materialize both generated id columns, since a retried task could assign different ids.
    turns_with_ids = stored(turns.withColumn("copy", monotonically_increasing_id()))
    flagged = join_lookup(turns_with_ids, oversized_parts, ["place"], col("copy"))
    sorted_turns = flagged.filter(col("count").isNotNull()).orderBy(
        *turns_with_ids.columns
    )
    numbered = stored(
        sorted_turns.withColumn(
            "piece", expr(f"monotonically_increasing_id() div {part_turns:d}")
        )
    )
    split_turns = numbered.withColumn(
        "place", col("place").withField("piece", col("piece"))
    )
    return (
        flagged.filter(col("count").isNull())
        .select(*turns.columns)
        .union(split_turns.select(*turns.columns))
    )


def _propagate_entry_states(turns: DataFrame) -> DataFrame:
    """Return one summary row per part, with the previous part's exit state as its entry state."""
    part_summaries = turns.groupBy("place").agg(
        count("*").alias("n_turns"),
        F.max(struct("turn", "role")).role.alias("exit_state"),
    )
    window = Window.partitionBy("place.conv_id").orderBy(
        asc_nulls_last("place.stretch"), "place.piece"
    )
    return part_summaries.withColumns(
        {
            "part": row_number().over(window) - 1,
            "entry_state": lag("exit_state").over(window),
            "turns_before": F.sum("n_turns").over(window) - col("n_turns"),
            "is_last": lead("n_turns").over(window).isNull(),
        }
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge the parts from ``format_chats`` into one row per conversation, for consumers that need it unsplit.

    In addition to ``n_turns``, ``segments``, ``misplaced`` and ``is_complete``, the output has ``formatted`` (the
    concatenated segment text) and ``is_valid``. Only multi-part conversations are shuffled.
    """
    is_single_part = (col("part") == 0) & col("is_last")
    sorted_parts = sort_array(collect_list(struct("part", "segments", "misplaced")))
    multi_part_groups = parts.filter(~is_single_part).groupBy("conv_id")
    merged = multi_part_groups.agg(
        F.sum("n_turns").alias("n_turns"),
        flatten(sorted_parts.segments).alias("segments"),
        flatten(sorted_parts.misplaced).alias("misplaced"),
        bool_or("is_complete").alias("is_complete"),
    )
    chats = parts.filter(is_single_part).select(*merged.columns).unionByName(merged)
    return chats.withColumns(
        {
            "formatted": array_join("segments.text", ""),
            "is_valid": size("misplaced") == 0,
        }
    )
