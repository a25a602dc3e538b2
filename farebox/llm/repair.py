"""Cheapest repair of conversations whose turns are broken, by dynamic programming over their rows.

The plan for a conversation is an audit: one letter for each edit, in order. The
audits of all open plans share their beginnings as linked nodes. Each node
knows its ancestors at distances of powers of two and a rolling hash of its letters, so
that two audits of equal cost are compared by a search for their longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# Where a plan stands, and where a role's initial takes it: a system turn may only open a conversation.
OPENING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(OPENING, "s"): SYSTEM, (OPENING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {OPENING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (OPENING, ASSISTANT)

BASE, PRIME = 1_000_003, (1 << 61) - 1
REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired array<struct<role:string,text:string>>")


class Edit:
    """The last letter of an audit, linked to those before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.up = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 1
        while before:  # ancestors 1, 2, 4, ... letters back
            self.up.append(before)
            before = before.up[len(self.up) - 1] if len(before.up) >= len(self.up) else None

    def at(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        out, node = [], self
        while node.up:
            out.append(node.letter)
            node = node.up[0]
        return "".join(reversed(out))


def _agree(a: Edit, b: Edit) -> bool:
    """Whether audits of equal length and hash are equal, letter by letter down to their shared node."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def sorts_before(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b``."""
    x, y = a.at(min(a.depth, b.depth)), b.at(min(a.depth, b.depth))
    if x.hash == y.hash:
        return a.depth < b.depth if _agree(x, y) else a.letters() < b.letters()
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter if _agree(x.up[0], y.up[0]) else a.letters() < b.letters()


Plans = dict[int, tuple[int, Edit]]


def _offer(plans: Plans, state: int, cost: int, before: Edit, letter: str) -> bool:
    """Add a plan unless the one at ``state`` is better."""
    if state in plans and plans[state][0] < cost:
        return False
    edit = Edit(letter, before)
    if state in plans and plans[state][0] == cost and not sorts_before(edit, plans[state][1]):
        return False
    plans[state] = cost, edit
    return True


def _with_inserts(plans: Plans) -> Plans:
    changed = True
    while changed:
        changed = False
        for state, (cost, edit) in sorted(plans.items()):
            changed |= _offer(plans, NEXT[state, WANTED[state]], cost + COST[INSERT], edit, INSERT)
    return plans


def cheapest_audit(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of ``rows`` (initial of the role, fault); the first in ASCII order if several cost the same."""
    plans: Plans = {OPENING: (0, Edit())}
    for initial, fault in rows:
        after: Plans = {}
        for state, (cost, edit) in _with_inserts(plans).items():
            _offer(after, state, cost + COST[DELETE], edit, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST * (fault == "truncated")
            if (state, initial) in NEXT:
                _offer(after, NEXT[state, initial], cost + COST[KEEP], edit, KEEP)
            _offer(after, NEXT[state, WANTED[state]], cost + COST[REROLE], edit, REROLE)
        plans = after
    best: Plans = {}
    for state, (cost, edit) in _with_inserts(plans).items():
        if state in COMPLETE and (not best or cost < best[0][0] or cost == best[0][0] and sorts_before(edit, best[0][1])):
            best[0] = cost, edit
    return best[0][0], best[0][1].letters()


def applied(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """``turns`` (role, text) after the edits of ``audit``; inserted turns have an empty text."""
    out, state, rest = [], OPENING, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[WANTED[state]]
        out.append((role, text))
        state = NEXT[state, role[:1]]
    return out


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate (seen earlier) or truncated (no closing mark)."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return faults


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest repair and the repaired turns.

    A repaired conversation is empty or alternates between user and assistant, ending with the
    assistant, perhaps after one system turn. Turns are taken in order (null first), ties by role and text; a null role or text
    counts as one space, and roles are told by their initials. ``gaps`` counts missing turn numbers and ``illegal``
    neighbours whose roles don't follow each other. Other columns are ignored. A conversation's turns meet in
    one task, which takes conversations one at a time.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv, group in groupby(rows, key=lambda row: row[0]):
            numbers, said = set(), []
            for _, number, role, text in group:
                numbers.add(number)
                said.append((role, text))
            numbers.discard(None)
            faults = faults_of(said)
            initials = [role[:1] for role, _ in said]
            cost, audit = cheapest_audit(list(zip(initials, faults)))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}, "illegal": illegal, "cost": cost,
                "audit": audit, "repaired": [{"role": role, "text": text} for role, text in applied(audit, said)]}], SCHEMA)

    space = F.lit(" ")
    ordered = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", space).alias("role"),
                           F.coalesce("text", space).alias("text")).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(repair, REPAIRED)


SCHEMA = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
