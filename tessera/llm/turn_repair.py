"""Repair of damaged conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role or deleted,
and empty turns inserted, each at a cost.  The grammar has one symbol for every
two roles ``p`` and ``q``: a span of turns that is repaired so that it follows
role ``p`` and ends with role ``q``.  Its rules are in Chomsky normal form: a
symbol is two neighbouring spans that meet in one role, or one turn with one
edit.  A cell of the parse table holds the cheapest ``(cost, audit)`` of a
symbol over a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Costs of edits; a turn that breaks off costs more unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: The roles (by initial) that may come before each role; "" is the start.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}
_LAST_INK = re.compile("([^\x20\x09-\x0D])[\x20\x09-\x0D]*\\Z")

Cells = dict[tuple[str, str], tuple[int, str]]


def _cheapest(cells: Iterator) -> Cells:
    out: Cells = {}
    for symbol, cell in cells:
        if symbol not in out or cell < out[symbol]:
            out[symbol] = cell
    return out


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of a span made of two neighbouring ones."""
    return _cheapest(((p, q), (x[0] + y[0], x[1] + y[1]))
                     for (p, r), x in left.items() for (r2, q), y in right.items() if r == r2)


def _insertions() -> Cells:
    """The cells of an empty span: nothing, or the cheapest insertions."""
    one = {(p, r): (INSERT, "I") for r in NAMES for p in BEFORE[r]}
    none = {(p, p): (0, "") for p in ("", "s", "u", "a")}
    closure, more = none, join_spans(none, one)
    while closure != (more := _cheapest([*closure.items(), *more.items()])):
        closure, more = more, join_spans(more, one)
    return closure


INSERTIONS = _insertions()


@lru_cache(None)
def turn_cells(initial: str, fault: str) -> Cells:
    """The cells of one turn, with any insertions before it.  Blank and
    duplicate turns can only be deleted."""
    edits = [((p, p), (DELETE, "D")) for p in ("", "s", "u", "a")]
    if fault not in ("blank", "duplicate"):
        extra = BROKEN_OFF * (fault == "truncated")
        edits += [((p, initial), (extra, "K")) for p in BEFORE.get(initial, ())]
        edits += [((p, r), (REROLE + extra, "R")) for r in NAMES for p in BEFORE[r]]
    return join_spans(INSERTIONS, _cheapest(edits))


@lru_cache(100_000)
def parse(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The least ``(cost, audit)`` that repairs ``(role initial, fault)`` turns.

    Spans are joined bottom-up, each round doubling their length.  As every
    symbol can be cut at every turn, one way to cut a span finds its cheapest
    repair, and the work grows with the turns and not with their cube.
    Among equal costs the least audit wins; no audit of a span is the start of
    another of equal cost, so the least parts make the least whole.
    """
    spans = [turn_cells(*turn) for turn in turns]
    while len(spans) > 1:
        spans = [join_spans(*spans[k:k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    whole = join_spans(spans[0], INSERTIONS) if spans else INSERTIONS
    return min(whole[symbol] for symbol in (("", ""), ("", "a")) if symbol in whole)


def faults(turns: list[dict]) -> list[str]:
    """The first fault of each turn: blank, duplicate of an earlier turn,
    truncated (it ends without ``.``, ``!`` or ``?``), or none."""
    seen, out = set(), []
    for turn in turns:
        key = turn["role"], turn["text"]
        last = _LAST_INK.search(turn["text"][-100:]) or _LAST_INK.search(turn["text"])
        out.append("blank" if not last else "duplicate" if key in seen
                   else "truncated" if last[1] not in ".!?" else "")
        seen.add(key)
    return out


def apply_edits(turns: list[dict], audit: str) -> list[dict]:
    """The repaired turns: roles alternate after an optional system turn."""
    out: list[dict] = []
    rows = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        out.append(turn if edit == "K" else {"role": role, "text": turn["text"] if turn else ""})
    return [{"role": t["role"], "text": t["text"]} for t in out]


def _report(turns: list[dict]) -> dict:
    turns = [t | {"role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    found = faults(turns)
    initials = [t["role"][:1] for t in turns]
    cost, audit = parse(tuple(zip(initials, found)))
    numbers = {t["turn"] for t in turns} - {None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: missing
    turn numbers (``gaps``), turns by first fault, adjacent roles that may not
    follow each other (``illegal``), the ``cost`` and ``audit`` (initials of
    Keep, Rerole, Delete, Insert in order) of the cheapest repair, and the
    ``repaired`` turns.

    Turns are sorted by number, those without one first, equal numbers by role
    and text.  A null role or text is empty; rows with a null ``conv_id`` form
    one conversation.  Other columns are ignored, and an empty table gives an
    empty result.  A repaired conversation is one value, so one task holds it.
    """
    ship_package(turns.sparkSession)
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), "role", "text"))).alias("turns"))
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired array<struct<role: string, text: string>>")
    kinds = [(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    kinds += [("audit", pa.string()),
              ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]

    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [{"conv_id": i.as_py()} | _report(own.as_py()) for i, own in zip(*part.columns)]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(kinds))

    return rows.select(F.col("conv_id").cast("long"), "turns").mapInArrow(work, schema)
