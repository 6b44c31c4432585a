"""Repair conversations whose turns are damaged, at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing at all. Each turn can be kept, given another role, or deleted, and empty
turns can be inserted anywhere. A generalised LR parser follows all edits at once: after
each turn it holds one stack for each top that the grammar can have reached. Stacks with
equal tops continue alike, so they merge, and the cheapest one stays (of equals, the one
whose edits come first by their letters).

Spark brings each conversation's turns together in order, and the parser reads them as a
stream. Edits on which all stacks agree are settled and leave memory at once, so a very long
conversation needs no more of it than a short one.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from purchase_analytics.llm.common import arrow_rows

# The edits of turns, by the letters that also order equally cheap repairs.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# The parser's moves: from the top of a stack, by the initial of a role, to the next top. A
# complete pair is reduced to PAIRS, which also covers all pairs below it.
START, SYSTEM, USER, PAIRS = "start", "system", "user", "pairs"
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIRS}, PAIRS: {"u": USER}}
COMPLETE = (START, PAIRS)
ROLES = {"u": "user", "a": "assistant"}
ORDERLY = ("su", "ua", "au")

WORD_CHARACTER = r"[^ \t-\r]"

Stacks = dict[str, tuple[int, str]]


def _offer(stacks: Stacks, top: str, cost: int, edits: str) -> bool:
    if top in stacks and stacks[top] <= (cost, edits):
        return False
    stacks[top] = (cost, edits)
    return True


def with_inserted(stacks: Stacks) -> Stacks:
    """The stacks along with those that inserted turns lead to."""
    stacks = dict(stacks)
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        cost, edits = stacks[top]
        for initial in ROLES:
            after = MOVES[top].get(initial)
            if after and _offer(stacks, after, cost + COSTS[INSERT], edits + INSERT):
                waiting.append(after)
    return stacks


def after_turn(stacks: Stacks, initial: str, fault: str | None) -> Stacks:
    """The stacks after one more turn, whatever is done to it."""
    found: Stacks = {}
    late = TRUNCATED_COST if fault == "truncated" else 0
    for top, (cost, edits) in with_inserted(stacks).items():
        _offer(found, top, cost + COSTS[DELETE], edits + DELETE)
        if fault in ("blank", "duplicate"):
            continue
        if initial in MOVES[top]:
            _offer(found, MOVES[top][initial], cost + COSTS[KEEP] + late, edits + KEEP)
        for role in ROLES:
            if role in MOVES[top]:
                _offer(found, MOVES[top][role], cost + COSTS[REROLE] + late, edits + REROLE)
    # Two inserted turns lead from any stack to a complete pair. From there on it does what any
    # other stack can do, if it deletes a system turn. So costlier stacks never win.
    limit = min(found.values())[0] + 2 * COSTS[INSERT] + COSTS[DELETE]
    return {top: stack for top, stack in found.items() if stack[0] <= limit}


class Parser:
    """Reads the turns of one conversation and gives them back with their edits as these are settled."""

    def __init__(self):
        self.stacks: Stacks = {START: (0, "")}
        self.top = START  # after the settled turns
        self.last = ""
        self.waiting: deque[tuple] = deque()

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        illegal = bool(self.last) and self.last + role[:1] not in ORDERLY
        self.last = role[:1] or " "
        self.waiting.append((turn, role, text, fault, illegal))
        self.stacks = after_turn(self.stacks, role[:1], fault)
        edits = [e for _, e in self.stacks.values()]
        agreed = len(os.path.commonprefix(edits))
        if agreed:
            self.stacks = {top: (cost, e[agreed:]) for top, (cost, e) in self.stacks.items()}
            yield from self.settle(edits[0][:agreed])

    def finish(self) -> Iterator[tuple]:
        stacks = with_inserted(self.stacks)
        yield from self.settle(min(stacks[top] for top in COMPLETE if top in stacks)[1])

    def settle(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault, illegal = (
                (None, "", "", None, False) if edit == INSERT else self.waiting.popleft())
            if edit in (REROLE, INSERT):
                role = next(ROLES[r] for r in ROLES if r in MOVES[self.top])
            if edit != DELETE:
                self.top = MOVES[self.top][role[:1]]
            yield edit, turn, role, text, fault, illegal


def turn_fault(text: Column, seen: Column) -> Column:
    """The first fault of a turn: blank, duplicate (``seen`` before) or truncated; null for none."""
    return (F.when(~text.rlike(WORD_CHARACTER), "blank").when(seen, "duplicate")
            .when(~text.rlike(r"[.!?][ \t-\r]*\z"), "truncated"))


REPAIRED = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                      ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_())])
REPAIRED_TYPE = "conv_id bigint, edit string, turn bigint, role string, text string, fault string, illegal boolean"


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with their edits, in order.

    ``turns`` has the columns conv_id, turn, role and text; others are not read. Turns follow
    one another by number, null first, and by role and text where they share one. Returns
    conv_id, edit, turn, role and text after the repair, fault, and ``illegal`` (as the turns
    came, this one can't follow the one before it). Deleted turns stay in the result, marked
    by their edit; inserted ones have no number and an empty text. Null roles and texts count
    as empty, and null is a conv_id. A partition of the result holds whole conversations, one
    after the other. No turns give no rows.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Copies meet by their content, so a long conversation is dealt out here.
    alike = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role").orderBy("text", "turn")
    seen = F.lag("text").over(alike).eqNullSafe(F.col("text"))
    ordered = (rows.withColumn("seen", seen).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
               .select("conv_id", "turn", "role", "text", turn_fault(F.col("text"), F.col("seen")).alias("fault")))

    def repair(batches):
        parser, current = None, None

        def rows_of(out, conv_id, *turn):
            nonlocal parser, current
            if parser is None or conv_id != current:
                end(out)
                parser, current = Parser(), conv_id
            put(out, parser.read(*turn))

        def end(out):
            if parser is not None:
                put(out, parser.finish())

        def put(out, settled):
            for row in settled:
                for column, value in zip(out, (current, *row)):
                    column.append(value)

        yield from arrow_rows(batches, REPAIRED, rows_of, flush_at=10_000, at_end=end)

    return ordered.mapInArrow(repair, REPAIRED_TYPE)


REPORT = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_TYPE = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "cost bigint, audit string, repaired_sha256 string")


class Report:
    """Counts the faults of one conversation and digests its repaired turns as they pass."""

    def __init__(self):
        self.faults, self.audit, self.digest = Counter(), bytearray(), hashlib.sha256()
        self.first = self.last = None
        self.numbers = self.cost = self.left = 0

    def add(self, edit: str, turn: int | None, role: str, text: str, fault: str | None, illegal: bool) -> None:
        self.audit += edit.encode()
        self.faults.update([fault] if fault else [])
        self.faults["illegal"] += illegal
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.left else ''}{role}:{text}".encode())
            self.left += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated", "illegal")), self.cost,
                self.audit.decode(), self.digest.hexdigest())


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_turns`` gives, read in the order it gives them.

    ``gaps`` counts the numbers missing between the first and the last turn, ``cost`` adds up
    the edits, ``audit`` has their letters, and ``repaired_sha256`` digests the turns that are
    left as ``role:text`` lines.
    """
    def report(batches):
        of, current = None, None

        def rows_of(out, conv_id, *turn):
            nonlocal of, current
            if of is None or conv_id != current:
                end(out)
                of, current = Report(), conv_id
            of.add(*turn)

        def end(out):
            if of is not None:
                for column, value in zip(out, (current, *of.row())):
                    column.append(value)

        yield from arrow_rows(batches, REPORT, rows_of, at_end=end)

    return repaired.select(REPAIRED.names).mapInArrow(report, REPORT_TYPE)
