"""Rendering conversations as training text that parses back, with built-in functions only.

The grammar is ``(start role role_end text end separator)*``, where roles and texts hold no control
string. A conversation is rendered, parsed again and compared with its source. If they differ, it is
rendered with the next stronger escaping, so text without a conflict is never altered. An escape
replaces a character by its numeric reference, such as ``&#60;`` for ``<``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import select_with_pushdown_barrier
from tallydesk.llm.columns import let, prefix_sums, text_or_empty
from tallydesk.operators.joins import null_safe_join
from tallydesk.sources.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """The strings around a turn. ``start`` and ``end`` are the control strings."""

    start: str = "<|im_start|>"
    role_end: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[^&#;0-9]+", mark) for mark in self.marks):
            raise ValueError(
                "a marker must not be empty, nor hold the characters of an escape"
            )

    @property
    def marks(self) -> tuple[str, ...]:
        """The strings that a role must not hold. A text may hold the last of them."""
        return self.start, self.end, self.role_end


class EscapeLevel(IntEnum):
    """What is escaped. Each level includes those before it."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    LOOKALIKE_ESCAPES = 2
    MARKER_CHARACTERS = 3


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``n_parts``, the ``formatted`` text, the `Escaping` that it
    needed, and the ``loss_mask``: where the texts of the trained roles ``start`` and ``end``, in
    code points. Null roles and texts are empty. Null turn numbers come last, ties go by role and
    then text, repeated rows stay, null ids are one conversation, and other columns are ignored.

    Each ``turns_per_part`` turn numbers make a part, so an ordinary conversation is one row and an
    endless one is shared between tasks. The texts of its parts add up to the whole.
    """
    if turns_per_part < 1:
        raise ValueError("a part has room for at least one turn")
    number = F.col("turn")
    part = F.floor(number / turns_per_part)
    role = F.coalesce("role", F.lit("")).alias("role")
    sortable = F.struct(number.isNull(), number, role, text_or_empty().alias("text"))
    source = F.transform(F.sort_array(F.collect_list(sortable)), _role_and_text)
    gathered = turns.groupBy("conv_id", part.alias("part")).agg(source.alias("source"))

    def attempt(level: EscapeLevel) -> Column:
        def checked(formatted: Column, parsed: Column) -> Column:
            trained = F.filter(parsed, lambda turn: turn["role"].isin(*trained_roles))
            result = F.struct(
                formatted.alias("formatted"),
                F.transform(trained, lambda turn: turn["span"]).alias("loss_mask"),
                F.lit(int(level)).alias("escaping"),
            )
            return F.when(
                F.transform(parsed, _role_and_text) == F.col("source"), result
            )

        return let(
            render_turns(F.col("source"), template, level),
            lambda text: let(
                parse_turns(text, template), lambda parsed: checked(text, parsed)
            ),
        )

    failure = F.raise_error(
        "the template is ambiguous: no escaping makes it parse back"
    )
    first_right = F.coalesce(*map(attempt, EscapeLevel), failure).alias("result")
    rendered = select_with_pushdown_barrier(gathered, "conv_id", "part", first_right)
    parts = turns.select("conv_id", part).distinct().groupBy("conv_id").count()
    counted = null_safe_join(
        rendered, materialize(parts.filter("count > 1")), ["conv_id"], "left"
    )
    return counted.selectExpr(
        "conv_id", "part", "coalesce(count, 1) AS n_parts", "result.*"
    )


def concat_parts(text: Column) -> Column:
    """An aggregate that joins a text of each of a conversation's parts, in order, as one value."""
    part = F.col("part")
    ordered = F.sort_array(
        F.collect_list(F.struct(part.isNull(), part, text.alias("text")))
    )
    return F.array_join(ordered["text"], "")


def render_turns(turns: Column, template: ChatTemplate, level: EscapeLevel) -> Column:
    """The text of an array of turns, each with ``role`` and ``text``."""
    pieces = F.transform(
        turns,
        lambda turn: F.concat(
            F.lit(template.start),
            _escape(turn["role"], template.marks, level),
            F.lit(template.role_end),
            _escape(turn["text"], template.marks[:2], level),
            F.lit(template.end + template.separator),
        ),
    )
    return F.array_join(pieces, "")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a text: ``role`` and ``text``, unescaped, and the ``span`` of the text.

    A turn that breaks the grammar is null, and so is the whole if anything precedes the first turn.
    """
    closing = template.end + template.separator

    def turn(piece: Column, piece_end: Column) -> Column:
        body = F.substring_index(piece, template.end, 1)
        role = F.substring_index(body, template.role_end, 1)
        text = F.substr(body, F.length(role) + len(template.role_end) + 1)
        end = piece_end - len(closing)
        return F.when(
            body.contains(template.role_end)
            & (piece == F.concat(body, F.lit(closing))),
            F.struct(
                unescape(role, template).alias("role"),
                unescape(text, template).alias("text"),
                F.struct((end - F.length(text)).alias("start"), end.alias("end")).alias(
                    "span"
                ),
            ),
        )

    def all_turns(split: Column) -> Column:
        pieces = F.slice(split, 2, F.size(split))
        lengths = F.transform(
            pieces, lambda piece: len(template.start) + F.length(piece)
        )
        return F.when(split[0] == "", F.zip_with(pieces, prefix_sums(lengths), turn))

    return let(F.split(formatted, re.escape(template.start), -1), all_turns)


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under a loss mask, unescaped, with nothing between its spans."""

    def original(span: Column) -> Column:
        escaped = F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        return unescape(escaped, template)

    return F.array_join(F.transform(loss_mask, original), "")


def unescape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Undo the escapes, whichever `Escaping` made them."""
    for character in [*_get_boundary_chars(template.marks), "&"]:
        text = F.replace(text, F.lit(_to_char_reference(character)), F.lit(character))
    return text


def _escape(text: Column, marks: Sequence[str], level: EscapeLevel) -> Column:
    conflicts = {
        EscapeLevel.NOTHING: [],
        EscapeLevel.CONTROL_STRINGS: marks,
        EscapeLevel.LOOKALIKE_ESCAPES: ["&#", *marks],
        EscapeLevel.MARKER_CHARACTERS: ["&#", *_get_boundary_chars(marks)],
    }
    for conflict in conflicts[level]:
        text = F.replace(
            text, F.lit(conflict), F.lit(_to_char_reference(conflict[0]) + conflict[1:])
        )
    return text


def _get_boundary_chars(marks: Sequence[str]) -> list[str]:
    return sorted({character for mark in marks for character in (mark[0], mark[-1])})


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _role_and_text(turn: Column) -> Column:
    return F.struct(turn["role"].alias("role"), turn["text"].alias("text"))
