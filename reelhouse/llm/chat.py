"""Formatting of conversations by a declarative template, with a loss mask.

The template gives each role the marks around its texts and says whether a model learns
from them. A finite-state machine over the roles checks the order of turns. Marks can't
be forged: every mark begins with ``<`` or ``[``, and in texts these characters are
followed by a backslash, which reading back takes out again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How the texts of a role are marked, and whether they count for the loss."""

    before: str
    after: str
    loss: bool = False


TEMPLATE = {
    "system": Turn("<<SYS>>", "<</SYS>>"),
    "user": Turn("[INST]", "[/INST]"),
    "assistant": Turn("<s>", "</s>", loss=True),
}
OTHER = ("[ROLE]", "[TEXT]", "[/TEXT]")  # around the name and the text of any other role

#: Which role may follow in which state; the new state has the role's name.
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.regexp_replace(text, r"([<\[])", r"$1\\")


def unescaped(text: Column) -> Column:
    """Takes back :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def _segments(turn: Column) -> Column:
    """A turn as ``array<struct<text, loss>>``: the mark before, the text, the mark after."""

    def segment(text: Column, loss: bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    role, text = turn["role"], escaped(turn["text"])
    other = F.concat(F.lit(OTHER[0]), escaped(role), F.lit(OTHER[1]))
    out = F.array(segment(other), segment(text), segment(F.lit(OTHER[2])))
    for name, marks in TEMPLATE.items():
        known = F.array(segment(F.lit(marks.before)), segment(text, marks.loss), segment(F.lit(marks.after)))
        out = F.when(role == name, known).otherwise(out)
    return out


def _in_order(turns: Column) -> Column:
    """Whether the machine accepts the roles in their order."""

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for now, roles in FOLLOWS.items():
            allowed |= (state == now) & turn["role"].isin(*roles)
        return F.when(allowed, turn["role"]).otherwise("wrong")

    return F.aggregate(turns, F.lit("start"), step) != "wrong"


def format_conversations(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``(key, segments, in_order)`` per conversation.

    ``segments`` is ``array<struct<text, loss>>``; its texts in a row are the formatted
    conversation, and ``loss`` marks what a model learns from. ``in_order`` says whether
    the roles follow each other as :data:`FOLLOWS` allows; others are formatted as well.

    Turns stand in the order of ``turn`` (null first), then role and text, repeated rows each.
    Null texts and roles count as empty; a role outside the template is written by name.
    Rows with a null key form one conversation. Other columns are ignored. An empty table
    gives an empty result.
    """
    row = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    turns = conversations.groupBy(key).agg(F.sort_array(F.collect_list(row)).alias("formatted_turns"))
    return turns.select(
        key,
        F.flatten(F.transform("formatted_turns", _segments)).alias("segments"),
        _in_order(F.col("formatted_turns")).alias("in_order"),
    )


def read_back(formatted: Column) -> Column:
    """The turns in a formatted conversation, as ``array<struct<role, text>>``."""
    forms = [(marks.before, marks.after) for marks in TEMPLATE.values()] + [(OTHER[0], OTHER[2])]
    pattern = "|".join(f"{re.escape(a)}.*?{re.escape(b)}" for a, b in forms)

    def turn(whole: Column) -> Column:
        def inside(before: str, after: str) -> Column:
            return whole.substr(F.lit(len(before) + 1), F.char_length(whole) - len(before) - len(after))

        named = F.split(inside(OTHER[0], OTHER[2]), re.escape(OTHER[1]), 2)
        role, text = named[0], named[1]
        for name, marks in TEMPLATE.items():
            own = whole.startswith(marks.before)
            role = F.when(own, F.lit(name)).otherwise(role)
            text = F.when(own, inside(marks.before, marks.after)).otherwise(text)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0)), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of what the formatted ``conversations`` hold, read back from the output.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break of each
    turn), ``loss_chars`` and ``loss_sha256`` (all text that a model learns from),
    ``formatted_chars``, and ``in_order``: whether the roles follow each other as they should.
    """
    made = format_conversations(conversations)
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    read = made.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        unescaped(F.array_join(learnt, "")).alias("learnt"),
        "in_order",
    ).withColumn("turns", read_back(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
