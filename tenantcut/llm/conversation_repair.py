"""Repair of conversations whose turns do not alternate, by lightest derivation.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn, each with text of its own that ends a sentence.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Price of each edit: keep a turn, give it the role due, delete it, insert an empty turn.
PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Added for a turn that stays although its text breaks off.
TRUNCATED = 1
#: Roles that may follow what is there so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
COMPLETE = (NOTHING, ASSISTANT)
#: Legal pairs of neighbouring roles, by initial.
PAIRS = {"su", "ua", "au"}
#: Turns that are solved together; what is decided of them leaves the memory of the task.
STRETCH = 256
SPACE = r"\x20\x09-\x0D"
FAULTS = ("blank", "duplicate", "truncated")
TURNS = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
#: Bounds of the batches that a task hands on.
ROWS, CHARS = 5000, 4 << 20


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def _keeps(state: int, role: str) -> int | None:
    """What is there after a turn is kept in its role, or None if the role is not due."""
    if state == NOTHING and role[:1] == "s":
        return SYSTEM
    return AFTER[DUE[state]] if role[:1] == DUE[state][0] else None


def lightest(turns: list[Turn], begun: dict[int, tuple[int, str]], to_the_end: bool) -> dict[int, tuple[int, str]]:
    """Cheapest edits of ``turns``, after those in ``begun``, for every state that they can leave.

    An item says that so many turns lead to a state; its weight is the cost and
    the initials of the edits.  Each deduction joins an item with an edit of
    the next turn, or with an inserted one, and both its cost and its initials
    only grow.  So the item that the agenda yields first is final.  With
    ``to_the_end`` the search stops at the first complete conversation.
    """
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in begun.items()]
    agenda.sort()
    final: set[tuple[int, int]] = set()
    left: dict[int, tuple[int, str]] = {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        due = AFTER[DUE[state]]
        if at == len(turns):
            left[state] = cost, audit
            if to_the_end and state in COMPLETE:
                return {state: left[state]}
        else:
            _, role, _, fault = turns[at]
            heappush(agenda, (cost + PRICES["D"], audit + "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                price = cost + TRUNCATED * (fault == "truncated")
                heappush(agenda, (price + PRICES["R"], audit + "R", at + 1, due))
                if (kept := _keeps(state, role)) is not None:
                    heappush(agenda, (price + PRICES["K"], audit + "K", at + 1, kept))
        heappush(agenda, (cost + PRICES["I"], audit + "I", at, due))
    return left


def repair(turns: Iterator[Turn]) -> Iterator[tuple]:
    """The turns of one conversation, in order, each with its ``edit`` and ``new_role``; inserted turns among them.

    Memory holds only the turns whose edits still depend on later ones.
    """
    state, waiting, begun = NOTHING, [], {NOTHING: (0, "")}
    more = True
    while more:
        stretch = list(islice(turns, STRETCH))
        more = len(stretch) == STRETCH
        begun = lightest(stretch, begun, not more)
        waiting += stretch
        settled = commonprefix([audit for _, audit in begun.values()])
        at = 0
        for edit in settled:
            turn, role, text, fault = (None, None, None, None) if edit == "I" else waiting[at]
            at += edit != "I"
            new_role = None if edit == "D" else role if edit == "K" else DUE[state]
            if edit != "D":
                state = SYSTEM if state == NOTHING and edit == "K" and role[:1] == "s" else AFTER[DUE[state]]
            yield turn, role, text, fault, edit, new_role
        waiting = waiting[at:]
        begun = {s: (cost, audit[len(settled) :]) for s, (cost, audit) in begun.items()}


def _batches(rows: Iterator[tuple], schema: str, text_at: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most :data:`ROWS` rows or about :data:`CHARS` characters of text."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += len(row[text_at] or "")
        if len(part) >= ROWS or chars >= CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)
            part, chars = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Conversation by conversation, the rows of a task without their first column."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and the edit that the cheapest repair of its conversation gives it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    left out.  A conversation is in the order of ``turn``, nulls first, and
    turns of one number in the order of role and text.

    ``fault`` is the first that applies: ``blank`` (white space only),
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (the
    text does not end with ``.``, ``!`` or ``?``).  ``edit`` is K (keep), R (new
    role), D (delete; blank turns and duplicates always are) or I (insert an
    empty turn; only ``edit`` and ``new_role`` are set).  ``new_role`` is null for
    deleted turns.  Of equally cheap repairs the one whose edits come first in
    the alphabet is taken.

    Null roles and texts read as one space, so null and empty texts are blank.
    Rows without ``conv_id`` make up one conversation.  An empty table gives an
    empty one.

    The turns of a conversation come out together and in order, as
    :func:`conversation_reports` needs them.  They pass through one task, which
    sorts on disk and keeps few of them in memory, however many there are.
    """
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *turn) for conv_id, group in _conversations(batches) for turn in repair(map(Turn._make, group)))
        return _batches(found, TURNS, text_at=3)

    return rows.mapInArrow(each, TURNS)


def report(turns: Iterator[tuple]) -> tuple:
    """The row of :data:`REPORT` for the repaired turns of one conversation, without its identifier."""
    faults, audit, digest = Counter(), [], hashlib.sha256()
    illegal = cost = distinct = 0
    before = first = last = None
    between = b""
    for turn, role, text, fault, edit, new_role in turns:
        audit.append(edit)
        cost += PRICES[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in PAIRS
            before = role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != "D":
            digest.update(between + f"{new_role}:{text or ''}".encode())
            between = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *(faults[f] for f in FAULTS), illegal, cost, "".join(audit), digest.hexdigest()


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repaired_turns`: its faults, and the cost and outcome of its repair.

    ``gaps`` counts the numbers missing between its first and last ``turn``,
    ``illegal`` its neighbouring turns whose roles may not follow each other.
    ``audit`` has the edits in order, ``repaired_sha256`` is the checksum of the
    repaired turns as ``role:text`` lines.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, *report(group)) for conv_id, group in _conversations(batches)), REPORT, text_at=7)

    return repaired.mapInArrow(each, REPORT)
