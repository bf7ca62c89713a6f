"""Conversations as single training texts, with Spark expressions only.

A run of turns by one role is one block::

    <|im_start|>role
    text<|im_sep|>text<|im_end|>

Texts cannot forge a marker: ``<|`` gets a backslash in the middle, and a
text that already has backslashes there gets one more, so reading back is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEW_LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|im_nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` per conversation of
    ``turns(conv_id, turn, role, text)``.

    Turns are sorted by number, equal numbers by role and text; every row is
    a turn, also a repeated one.  ``loss_spans`` are the ``(start, length)``
    in code points, from 0, of the texts of ``trained_role``, markers left
    out.  A null role or text is empty; rows with a null ``conv_id`` form one
    conversation.  Other columns are ignored.  An empty table gives an empty
    result.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEW_LINE))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("turns"))

    def lead(turn, i):
        same = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, END + "\n").otherwise(""), F.lit(START), turn["role"], F.lit("\n"))
        return F.struct(F.when(same, SEPARATOR).otherwise(opening).alias("lead"),
                        turn["role"].alias("role"), turn["text"].alias("text"))

    def step(state, part):
        start = state["at"] + F.length(part["lead"])
        size = F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size).alias("at"), F.when(
            part["role"] == trained_role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    return (sorted_turns.withColumn("parts", F.transform("turns", lead))
            .select("conv_id",
                    F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"])), ""),
                             F.lit(END + "\n")).alias("formatted"),
                    F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                                lambda s: s["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of every turn in a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block):
        at = F.instr(block, F.lit("\n"))
        role = unescape(F.replace(F.substring(block, F.lit(len(START) + 1), at - 1 - len(START)),
                                  F.lit(NEW_LINE), F.lit("\n")))
        texts = F.split(F.substring(block, at + 1, F.length(block)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
