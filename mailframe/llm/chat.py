"""Conversations in one chat format, from tables in many layouts.

A table's nested field paths are hashed, and the hash selects the mapping that
turns its rows into canonical turns: (role, text) in order. A new layout needs
one more entry in LAYOUTS. Turns are then written with start and end marks;
marks that occur inside a text are escaped and can be read back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """The field paths that make up a layout and how to read its turns: a SQL
    expression for an array of (role, text), or for one turn per row the sort
    key and the turn."""

    paths: tuple[str, ...]
    turns: str
    order: str | None = None
    key: str | None = None


_PAIR = "array(named_struct('role', 'user', 'text', {}), named_struct('role', 'assistant', 'text', {}))"

LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "struct(role, text)", order="turn", key="conv_id"),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', "
        "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    Layout(("instruction", "input", "output"), _PAIR.format("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
    Layout(("instruction", "output"), _PAIR.format("instruction", "output")),
    Layout(("prompt", "response"), _PAIR.format("prompt", "response")),
    Layout(("prompt", "completion"), _PAIR.format("prompt", "completion")),
)


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Paths of all scalar fields, such as `messages[].role`."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{path}.{f.name}" if path else f.name) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layout_of(schema: T.StructType) -> Layout:
    """The layout of a table. Fields that no layout knows are left out of the
    hash; where a table holds the fields of several layouts, the first of
    LAYOUTS that is complete counts. ValueError if none is."""
    known = field_paths(schema) & set().union(*(layout.paths for layout in LAYOUTS))
    if layout := _BY_FINGERPRINT.get(fingerprint(known)):
        return layout
    for layout in LAYOUTS:
        if known.issuperset(layout.paths):
            return layout
    raise ValueError(f"no layout for the fields {sorted(field_paths(schema))}")


def canonical_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Conversations as (conv_id, turns), turns an array of (role, text).

    `key` names the id column of tables with a conversation per row. Null roles
    and texts become empty, and null turns are left out. In tables with a turn
    per row, turns are sorted by number, null first, ties by role and text;
    repeated rows stay.
    """
    layout = layout_of(rows.schema)
    turn = F.expr(layout.turns)
    if layout.order:
        turns = F.sort_array(F.collect_list(F.struct(F.col(layout.order).alias("order"), turn.alias("turn"))))
        grouped = rows.groupBy(F.col(layout.key).alias("conv_id")).agg(turns.alias("turns"))
        found = grouped.select("conv_id", F.col("turns.turn").alias("turns"))
    else:
        found = rows.select(F.col(key).alias("conv_id"), turn.alias("turns"))
    filled = F.transform(
        F.filter(F.coalesce("turns", F.array()), lambda t: t.isNotNull()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return found.select("conv_id", filled.alias("turns"))


def escape(text: Column) -> Column:
    """`text` without any `<|`: a backslash goes between, also where there are
    backslashes already, so that `unescape` gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line's end, so it must not hold one."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Write `conversations` (conv_id, turns) as text to train on.

    Returns conv_id, formatted and loss_mask. Each turn is START, the role, a
    line end, the text, END and a line end. The mask has an entry per turn: the
    (start, length) of an assistant's text, in characters after the turn's
    START mark, and null for turns that do not count for the loss.
    """
    pieces = F.transform("turns", lambda t: F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    marked = conversations.select("conv_id", pieces.alias("pieces"))
    formatted = F.array_join(
        F.transform("pieces", lambda p: F.concat(F.lit(START), p["role"], F.lit("\n"), p["text"], F.lit(END + "\n"))), ""
    )
    spans = F.transform(
        "pieces",
        lambda p: F.when(
            p["learn"], F.struct((F.char_length(p["role"]) + 1).alias("start"), F.char_length(p["text"]).alias("length"))
        ),
    )
    return marked.select("conv_id", formatted.alias("formatted"), spans.alias("loss_mask"))


def _marked_turns(formatted: Column) -> Column:
    """What follows each START mark."""
    return F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.char_length(role) + 2
        text = F.substr(piece, start, F.char_length(piece) - start + 1 - len(END) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_marked_turns(formatted), turn)


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    masked = F.zip_with(
        _marked_turns(formatted), loss_mask, lambda piece, s: unescape(F.substr(piece, s["start"] + 1, s["length"]))
    )
    return F.array_join(masked, "")
