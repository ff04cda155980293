"""Repairs the structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. What the rest of a conversation costs at least depends
only on what came last, so dynamic programming from the end finds the cheapest edits.
Its cost vectors are kept only at about the square root of the turns many checkpoints.
Walking forward, those of one block at a time are computed again and followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.words import BLANKS

# What came last: nothing, a system turn, a user's turn, or a whole pair.
START, SYSTEM, USER, PAIR = range(4)
# The role that must follow, also for inserted and changed turns, and what comes last then.
NEEDED = ("user", "user", "assistant", "user")
AFTER_NEEDED = (USER, USER, PAIR, USER)
AFTER_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
AT_END = (0, 2 * INSERT, INSERT, 0)

# A turn's faults, in the order in which the first one counts.
BLANK, DUPLICATE, CUT = 1, 2, 3
# For the search, a turn is a byte: four times the number of its initial, and its fault.
INITIALS = "sua"


def _options(code: int, rest: tuple[int, ...], last: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn, as letter, cost with the rest, and what comes last then."""
    initial, fault = INITIALS[code // 4:code // 4 + 1], code % 4
    found = [("D", DELETE + rest[last], last)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        if (last, initial) in AFTER_KEPT:
            after = AFTER_KEPT[last, initial]
            found.append(("K", extra + rest[after], after))
        found.append(("R", REROLE + extra + rest[AFTER_NEEDED[last]], AFTER_NEEDED[last]))
    return found


@cache
def _costs(code: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from before a turn on, for all that can come last. ``rest`` is the
    same from after the turn on."""
    costs = [min(cost for _, cost, _ in _options(code, rest, last)) for last in range(4)]
    for _ in range(2):  # two inserts lead to every state that inserts can reach
        costs = [min(cost, INSERT + costs[after]) for cost, after in zip(costs, AFTER_NEEDED)]
    return tuple(costs)


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the least of them; the choice of edits needs no more."""
    return tuple(cost - min(costs) for cost in costs)


@cache
def _edits(code: int, rest: tuple[int, ...], last: int) -> tuple[str, int]:
    """The first letters in ASCII order that lead past a turn at the least cost, and
    what comes last then."""
    costs, letters = _costs(code, rest), ""
    while not letters.strip("I"):
        insert = ("I", INSERT + costs[AFTER_NEEDED[last]], AFTER_NEEDED[last])
        letter, _, last = min(x for x in (insert, *_options(code, rest, last)) if x[1] == costs[last])
        letters += letter
    return letters, last


def cheapest_edits(codes: bytes) -> Iterator[str]:
    """For each turn the letters of the edits up to it (I insert, then D delete, K keep
    or R change the role), and at last those of the inserts at the end."""
    block = isqrt(len(codes)) + 1
    checkpoints, costs = {}, AT_END
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % block == 0:
            checkpoints[at + 1] = costs
        costs = _relative(_costs(codes[at], costs))
    last = START
    for first in range(0, len(codes), block):
        part = codes[first:first + block]
        rests = [checkpoints.get(first + block, AT_END)]
        for code in part[:0:-1]:
            rests.append(_relative(_costs(code, rests[-1])))
        for code, rest in zip(part, reversed(rests)):
            letters, last = _edits(code, rest, last)
            yield letters
    yield "I" * (AT_END[last] // INSERT)


class _Audit:
    """Faults, edits and repaired text of one conversation, whose turns come twice:
    first their codes alone, then their texts."""

    def __init__(self):
        self.codes, self.faults, self.cost = bytearray(), [0, 0, 0, 0], 0
        self.illegal, self.initial = 0, None
        self.low, self.high, self.numbers = None, None, 0
        self.edits, self.last, self.audit = None, START, []
        self.digest, self.empty = hashlib.sha256(), True

    def scan(self, turn: int | None, initial: str, fault: int) -> None:
        self.codes.append(4 * (INITIALS.find(initial) if initial in tuple(INITIALS) else len(INITIALS)) + fault)
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.high:
            self.low, self.high, self.numbers = turn if self.low is None else self.low, turn, self.numbers + 1

    def _add(self, role: str, text: str) -> None:
        self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
        self.empty = False

    def _apply(self, letters: str, role: str = "", text: str = "", fault: int = 0) -> None:
        self.audit.append(letters)
        for letter in letters:
            if letter == "D":
                self.cost += DELETE
                continue
            if letter == "K":
                self.last = AFTER_KEPT[self.last, role[:1]]
            else:
                self.cost += INSERT if letter == "I" else REROLE
                role_needed, self.last = NEEDED[self.last], AFTER_NEEDED[self.last]
            self.cost += TRUNCATED if letter != "I" and fault == CUT else 0
            self._add(role if letter == "K" else role_needed, "" if letter == "I" else text)

    def repair(self, role: str, text: str, fault: int) -> None:
        if self.edits is None:
            self.edits = cheapest_edits(bytes(self.codes))
        self._apply(next(self.edits), role, text, fault)

    def row(self) -> tuple:
        self._apply(next(self.edits))
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


RESULTS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, audit = None, None
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = ["conv_id", *(c.split()[0] for c in RESULTS.split(", "))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    for batch in batches:
        done = []
        for key, again, turn, fault, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is None or key != conv_id:
                if audit is not None:
                    done.append((conv_id, *audit.row()))
                conv_id, audit = key, _Audit()
            if again:
                audit.repair(role, text, fault)
            else:
                audit.scan(turn, role, fault)
        yield batch_of(done)
    if audit is not None:
        yield batch_of([(conv_id, *audit.row())])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with the faults of its turns and its repair.

    ``turns`` has conv_id (bigint), turn, role and text, and is ordered by turn, role
    and text, with NULLs first. NULL roles and texts count as empty; other columns are
    ignored; rows with a NULL conv_id form one conversation; an empty table gives no rows.

    gaps counts the missing turn numbers, and illegal the neighbours whose roles don't
    follow each other. Each turn counts once, by its first fault: blank, duplicate (its
    role and text came before) or truncated (no full stop at its end). Blank turns and
    duplicates are deleted at a cost of 3, as others may be; inserting an empty turn or
    changing a role costs 2, leaving a truncated turn 1. Of the cheapest edits those with
    the ASCII-least letters are made: D, I, K (keep), R. cost and audit describe them, and
    repaired_sha256 digests the result, a line of role, colon and text for each turn.

    A conversation's text is digested in order, so one task reads it, sorted on disk if it
    must be. That task holds a byte and a letter for each turn, and no text but the one at hand."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    bare = F.btrim("text", F.lit(BLANKS))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", F.col("fault") == DUPLICATE)
    fault = (F.when(bare == "", BLANK).when(F.row_number().over(alike) > 1, DUPLICATE)
             .when(~F.right(bare, F.lit(1)).isin(*".!?"), CUT).otherwise(0))
    judged = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
              .repartition("conv_id").withColumn("fault", fault).withColumn("place", F.row_number().over(in_order)))
    code = F.struct(F.lit(False).alias("again"), F.substring("role", 1, 1).alias("said_by"), F.lit("").alias("said"))
    whole = F.struct(F.lit(True).alias("again"), F.col("role").alias("said_by"), F.col("text").alias("said"))
    return (judged.select("conv_id", "turn", "fault", "place", F.inline(F.array(code, whole)))
            .sortWithinPartitions("conv_id", "again", "place")
            .select("conv_id", "again", "turn", "fault", "said_by", "said").mapInArrow(_audits, f"conv_id bigint, {RESULTS}"))
