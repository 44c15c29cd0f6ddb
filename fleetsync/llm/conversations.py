"""Repair of damaged conversations with the cheapest edits that give a proper order of roles.

A proper conversation is empty, or alternates user and assistant turns from a
user's to an assistant's, behind one system turn at most. Roles count by their
first letter. Edits are read off in order as an audit string:

* ``K`` keeps a turn, for nothing;
* ``R`` gives it the role that fits (user or assistant), for 2;
* ``D`` deletes it, for 3; turns without text and repeated turns must go;
* ``I`` inserts an empty turn, for 2.

A turn that ends without ``.``, ``!`` or ``?`` and isn't deleted costs 1 more.
Of the cheapest repairs, the one whose audit string comes first counts.

The search is depth-first branch and bound with a stack of its own. A bound
on what the remaining turns cost at least cuts branches that can't beat the
best repair found, and of all ways to reach a turn in the same state only
the best goes on, so the search ends with a proven optimum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What may follow each last letter: nothing yet, system, user, assistant.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

# Above any real cost: no way to a proper end is known yet.
NO_END = 1 << 60

SIGN = re.compile(r"[^\x20\x09-\x0D]")
ENDS = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

TURNS = "array<struct<turn:long,role:string,text:string>>"
REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role:string,text:string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text), or None."""
    seen, found = set(), []
    for turn in turns:
        if not SIGN.search(turn[1]):
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(None if ENDS.search(turn[1]) else TRUNCATED)
        seen.add(turn)
    return found


def choices(letters: list[str], found: list[str | None], i: int, last: str) -> list[tuple[int, int, str, str]]:
    """What can be done at turn ``i`` behind the letter ``last``: (cost, next turn, new last letter, edit)."""
    wanted = FOLLOWERS[last][-1]
    able = [(COSTS[INSERT], i, wanted, INSERT)]
    if i < len(letters):
        able.append((COSTS[DELETE], i + 1, last, DELETE))
        if found[i] not in (BLANK, DUPLICATE):
            stays = TRUNCATED_COST * (found[i] == TRUNCATED)
            able.append((stays + COSTS[REROLE], i + 1, wanted, REROLE))
            if letters[i] and letters[i] in FOLLOWERS[last]:
                able.append((stays + COSTS[KEEP], i + 1, letters[i], KEEP))
    return able


def least_costs(letters: list[str], found: list[str | None]) -> list[dict[str, int]]:
    """For each turn and each last letter before it, what the turns from there on cost at least.

    Found from the end backwards. A looser bound would do for right results,
    but then a long conversation with many wrong roles takes the search too long.
    """
    bounds: list[dict[str, int]] = [{} for _ in letters] + [{"": 0, "a": 0}]
    for i in range(len(letters), -1, -1):
        # Inserted turns lead from one letter to another at the same turn, so take letters from the last one back.
        for last in ("u", "a", "u", "s", ""):
            costs = [cost + bounds[j][letter] for cost, j, letter, _ in choices(letters, found, i, last) if letter in bounds[j]]
            bounds[i][last] = min(costs + [bounds[i].get(last, NO_END)])
    return bounds


class Prefix:
    """The edits so far, as a chain that all prefixes with the same beginning share."""

    __slots__ = ("before", "edit", "length")

    def __init__(self, before: Prefix | None, edit: str):
        self.before, self.edit = before, edit
        self.length = before.length + 1 if before else 0

    def __str__(self) -> str:
        edits, link = [], self
        while link.before:
            edits.append(link.edit)
            link = link.before
        return "".join(reversed(edits))

    def comes_before(self, other: Prefix) -> bool:
        """Whether its edits come first in the order of strings, found at the last link they share."""
        a, b = self, other
        while a.length > b.length:
            a = a.before
        while b.length > a.length:
            b = b.before
        if a is b:
            return self.length < other.length
        while a.before is not b.before:
            a, b = a.before, b.before
        return a.edit < b.edit


def best_edits(letters: list[str], found: list[str | None]) -> tuple[int, str]:
    """The lowest cost, and of its audit strings the first.

    ``letters`` are the turns' role initials. Prefixes that reach the same turn
    and last letter at the same cost are never the beginning of one another, so
    whichever comes first now comes first in the end.
    """
    bounds = least_costs(letters, found)
    best_cost, best = None, None
    reached: dict[tuple[int, str], tuple[int, Prefix]] = {}
    stack = [(0, 0, "", Prefix(None, ""))]
    while stack:
        cost, i, last, prefix = stack.pop()
        if best is not None and cost + bounds[i][last] > best_cost:
            continue
        known = reached.get((i, last))
        if known and (known[0] < cost or known[0] == cost and not prefix.comes_before(known[1])):
            continue
        reached[i, last] = cost, prefix
        if i == len(letters) and last in ("", "a"):
            if best is None or cost < best_cost or prefix.comes_before(best):
                best_cost, best = cost, prefix
            continue
        branches = [(cost + price, j, letter, edit) for price, j, letter, edit in choices(letters, found, i, last)]
        # The most promising branch is taken up first, and of equal ones the first in the order of edits.
        branches.sort(key=lambda b: (b[0] + bounds[b[1]][b[2]], b[3]), reverse=True)
        stack += [(c, j, letter, Prefix(prefix, edit)) for c, j, letter, edit in branches]
    return best_cost, str(best)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    repaired, last, rows = [], "", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[FOLLOWERS[last][-1]]
        repaired.append((role, text))
        last = role[0]
    return repaired


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    said = [(t["role"] or "", t["text"] or "") for t in turns]
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    found, letters = faults(said), [role[:1] for role, _ in said]
    cost, audit = best_edits(letters, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def _repair_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500).to_pylist()
            yield pa.RecordBatch.from_pylist([{"conv_id": c["conv_id"], **repair(c["turns"] or [])} for c in part], schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repairs every conversation; returns one row each, with its faults, edits and repaired turns.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (turn, role,
    text) in any order. Turns are taken by number, those without one first,
    and equal numbers by role and text. A NULL role or text counts as empty, and
    a conversation without turns is in order. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles can't follow each other. A
    repeated ``conv_id`` is a conversation of its own. One task holds a
    conversation, as people wrote it; how many there are doesn't matter.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(REPAIRS))
    rows = conversations.select(F.col("conv_id").cast("long"), F.sort_array(F.col("turns").cast(TURNS)).alias("turns"))
    return rows.mapInArrow(lambda batches: _repair_batches(batches, schema), REPAIRS)
