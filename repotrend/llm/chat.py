"""Chat formatting from a declarative template: turn order, text segments and loss flags.

A template names the strings around a turn, the roles whose text is trained on,
and a finite-state machine over roles. Formatting emits, for every
conversation, an ordered list of text segments with a loss flag each; the
formatted text is their concatenation. Control strings all start with ``<|``.
Inside texts that start is escaped by one more backslash between its two
characters, which :func:`unescaped` takes away again, so any text survives
and no text can forge a turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles are trained on and which role may follow which."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: State to the states it may go to; a turn's role is the state after it.
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHATML = ChatTemplate()
LINE_BREAK = "<|newline|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``; undone by :func:`unescaped`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format the rows ``conv_id, turn, role, text`` into one row per conversation.

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``) and
    ``first_bad_turn``: the place (from 0) of the first turn whose role may not
    follow, null if the order is valid. Conversations out of order are
    formatted too, so a caller can decide. Turns are ordered by ``turn`` (null
    first), then role and text; repeated rows are repeated turns. Null role and
    text count as empty, null ``conv_id`` is a conversation of its own, an
    empty table gives no rows. One conversation is one value, so it has to fit
    in a row; conversations spread over tasks.
    """
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
        ).alias("turns")
    )

    def segments(turn: Column) -> Column:
        role = F.regexp_replace(escaped(turn["role"]), "\n", LINE_BREAK)
        head = F.concat(F.lit(template.before_role), role, F.lit(template.before_text))
        return F.array(
            _segment(head, F.lit(False)),
            _segment(escaped(turn["text"]), turn["role"].isin(*template.trained)),
            _segment(F.lit(template.after_text), F.lit(False)),
        )

    allowed = F.array(*(F.lit(f"{a}\n{b}") for a, follow in template.turns.items() for b in follow))
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def step(machine: Column, role: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(machine["state"], F.lit("\n"), role))
        bad = F.when(machine["bad"].isNull() & ~fits, machine["at"]).otherwise(machine["bad"])
        return F.struct(role.alias("state"), (machine["at"] + 1).alias("at"), bad.alias("bad"))

    return gathered.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate(F.col("turns.role"), start, step, lambda machine: machine["bad"]).alias("first_bad_turn"),
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def formatted_text(segments: Column) -> Column:
    """The text that a model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss flags, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Roles and texts read back from a formatted text: an array of ``role`` and ``text``."""
    parts = F.split(text, _literal(template.before_role))

    def turn(part: Column) -> Column:
        head = F.instr(part, template.before_text)
        size = F.char_length(part) - head - len(template.before_text) + 1 - len(template.after_text)
        role = F.regexp_replace(F.substring(part, F.lit(1), head - 1), _literal(LINE_BREAK), "\n")
        return F.struct(
            unescaped(role).alias("role"),
            unescaped(F.substring(part, head + len(template.before_text), size)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Checksums of formatted conversations, read back from the formatted text and its loss flags.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn, ``loss_sha256`` the text that is trained on.
    """
    made = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = made.select(
        "conv_id",
        read_turns(F.col("formatted"), template).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_bad_turn",
    )
