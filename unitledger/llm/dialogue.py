"""Repair the turn structure of conversations at least cost, by weighted CYK parsing.

A sound conversation is an optional system turn, then user and assistant turns in pairs. Each turn may be kept, given
the role user or assistant, or deleted, and empty user or assistant turns may be inserted anywhere. Blank
and repeated turns must be deleted; a truncated turn that stays costs extra.

The grammar is in Chomsky normal form: its symbols are pairs of places in the pattern, and "from i to j" consists
of "from i to k" and "from k to j". A cell of a span holds, for each symbol, the least (cost, audit) that turns the
span into it; cells of single turns are closed under insertion on both sides. Cells are combined bottom-up by
span length. As symbols are pairs of places, every split of a span gives the same cell, so a span is split once, in halves,
and long conversations take a time that grows with their length, not with its cube.

Audits of one span, one symbol and one cost never begin with one another, so the least audits of two halves
make the least audit of the whole.

A null role is empty and a null text is blank. Turns without a number come first, and turns with equal
numbers keep the order of ``conversations.in_order``. No turns, or only deleted ones, are a sound conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.conversations import batched, by_first_column, in_order

RETITLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

#: Places in the pattern, and where a turn whose role begins with a letter leads from there.
START, SYSTEM, USER, ASSISTANT = "start", "system", "user", "assistant"
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
PLACES = (START, SYSTEM, USER, ASSISTANT)
SOUND = (START, ASSISTANT)

#: A cell: for a pair of places, the least cost and the initials of its edits.
Cell = dict[tuple[str, str], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    out: Cell = {}
    for (i, k), (cost, audit) in left.items():
        for (m, j), (more, rest) in right.items():
            if k == m and ((i, j) not in out or (cost + more, audit + rest) < out[i, j]):
                out[i, j] = (cost + more, audit + rest)
    return out


def _insertions() -> Cell:
    """Any number of inserted user and assistant turns."""
    cell: Cell = {(i, i): (0, "") for i in PLACES}
    one = cell | {(i, j): (INSERT_COST, "I") for (i, role), j in NEXT.items() if role != "s"}
    for _ in PLACES:
        cell = join(cell, one)
    return cell


INSERTED = _insertions()


@lru_cache(maxsize=None)
def turn_cell(initial: str, must_go: bool, truncated: bool) -> Cell:
    """The cell of one turn, by the first letter of its role (empty: none of s, u, a) and its fault."""
    edits: Cell = {(i, i): (DELETE_COST, "D") for i in PLACES}
    if not must_go:
        extra = TRUNCATED_COST if truncated else 0
        edits |= {(i, j): (RETITLE_COST + extra, "R") for (i, role), j in NEXT.items() if role != "s"}
        edits |= {(i, j): (extra, "K") for (i, role), j in NEXT.items() if role == initial}
    return join(join(INSERTED, edits), INSERTED)


def cheapest_repair(cells: list[Cell]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make a conversation of these turns sound."""
    while len(cells) > 1:
        cells = [join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    whole = cells[0] if cells else INSERTED
    return min(whole[START, j] for j in SOUND if (START, j) in whole)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits of ``audit``."""
    place, left, out = START, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            place = NEXT[place, role[:1]]
        else:
            # Only one of the two roles can follow.
            role = place = ASSISTANT if place == USER else USER
        out.append({"role": role, "text": text})
    return out


def _fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    said = text.rstrip(SPACES)
    if not said:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if said[-1] in SENTENCE_ENDS else "truncated"


def _repair(conv_id: int | None, rows: Iterator[tuple]) -> tuple[int, tuple]:
    turns, numbers, cells, seen = [], set(), [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, number, role, text in rows:
        role, text = role or "", text or ""
        numbers.add(number)
        fault = _fault(role, text, seen)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        cells.append(turn_cell(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        turns.append((role, text))
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_repair(cells)
    size = sum(len(r) + len(t) for r, t in turns)
    return size, (conv_id, gaps, *faults.values(), illegal, cost, audit, repaired_turns(turns, audit))


_REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its gaps and faults, what the repair costs, its edits, and the ``repaired`` turns."""
    counts = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([(c, pa.int64()) for c in counts] + [("audit", pa.string()), ("repaired", pa.list_(turn))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched((_repair(conv_id, rows) for conv_id, rows in by_first_column(batches)), schema)

    return in_order(turns).mapInArrow(run, _REPAIRED)


def repair_report(repaired: DataFrame) -> DataFrame:
    """The repaired turns as a hash of their ``role:text`` lines."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
