"""Repairing conversations whose turns are out of order, blank, repeated or cut off.

A conversation should read: an optional system message, then pairs of a user and an
assistant message. A generalised LR parser follows all repairs of it at once: every
message may be kept, given another role or deleted, and empty messages may be inserted.
Stacks share their tails, and of stacks with equal tops only the cheapest goes on.

Long conversations are parsed in segments, each from every possible top, and the best
chain of segments is chosen afterwards; so no conversation is one task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.llm.tables import map_batches
from curricula.operators.numbering import number_rows

# Shifts of the grammar's LR automaton by state and role initial:
# talk -> nothing | pairs | system pairs; pairs -> user assistant | pairs user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 6, (3, "u"): 5, (4, "u"): 5, (5, "a"): 7}
# States that end a rule for ``pairs``, with the rule's length, and where ``pairs`` leads.
REDUCE = {6: 2, 7: 3}
GOTO = {0: 3, 1: 4}
ACCEPTED = (0, 3, 4)

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
SEGMENT = 2048
ROLES = {"u": "user", "a": "assistant"}

EDITS = "array<struct<position bigint, step int, edit string, new_role string>>"
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")

Stack = tuple  # (state, the stack below)
Moves = dict[int, dict[int, tuple[int, str]]]


def push(stack: Stack, initial: str) -> Stack | None:
    """The stack after a message with this role initial, None if the grammar allows none there."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def _all_tops() -> dict[int, Stack]:
    """One stack for each state that can be on top between messages; what may follow depends on the top alone."""
    todo = [(0, None)]
    for stack in todo:
        todo += [new for new in (push(stack, initial) for initial in "sua") if new and new not in todo]
    return {stack[0]: stack for stack in todo}


TOPS = _all_tops()


def _offer(tops: dict, stack: Stack | None, cost: int, audit: str) -> bool:
    """Merge a stack into those with the same top; whether it is the best of them."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def _insert(tops: dict) -> dict:
    todo = list(tops)
    while todo:
        cost, audit, stack = tops[todo.pop()]
        for initial in "ua":
            new = push(stack, initial)
            if _offer(tops, new, cost + COSTS["I"], audit + "I"):
                todo.append(new[0])
    return tops


@lru_cache(100_000)
def cheapest_edits(marks: str, start: int) -> dict[int, tuple[int, str]]:
    """For each top that a segment can end with, the least ``(cost, audit)`` from the top ``start``.

    ``marks`` has a letter per message: its role initial (``x`` for any other role), in
    upper case if the text is cut off, or ``-`` if the message must go. ``audit`` has
    the initials of the edits Keep, Rerole, Delete and Insert in order.
    """
    tops = _insert({start: (0, "", TOPS[start])})
    for mark in marks:
        after: dict = {}
        extra = TRUNCATED_COST if mark.isupper() else 0
        for cost, audit, stack in tops.values():
            _offer(after, stack, cost + COSTS["D"], audit + "D")
            if mark != "-":
                _offer(after, push(stack, mark.lower()), cost + extra, audit + "K")
                for initial in "ua":
                    _offer(after, push(stack, initial), cost + extra + COSTS["R"], audit + "R")
        tops = _insert(after)
    return {top: found[:2] for top, found in tops.items()}


def _letters(link: tuple | None) -> Iterator[str]:
    while link:
        yield link[1]
        link = link[3]


def _compare(a: tuple, b: tuple) -> int:
    """Order of two chains by cost, then by their audits; equal tails are not read."""
    if a[0] != b[0] or a[1] is b[1]:
        return (a[0] > b[0]) - (a[0] < b[0])
    left, right = (chain.from_iterable(_letters(x[1])) for x in (a, b))
    for x, y in zip(left, right):
        if x != y:
            return -1 if x < y else 1
    return (next(right, None) is None) - (next(left, None) is None)


def best_chain(segments: list[Moves]) -> list[tuple[int, str]]:
    """``(first top, audit)`` of each segment in the cheapest repair of the whole conversation."""
    best: dict[int, tuple] = {top: (0, None) for top in ACCEPTED}
    for moves in reversed(segments):
        best = {start: min(((cost + best[end][0], (start, audit, end, best[end][1])) for end, (cost, audit) in ends.items() if end in best),
                           key=cmp_to_key(_compare))
                for start, ends in moves.items() if any(end in best for end in ends)}
    found, link = [], best[0][1]
    while link:
        found.append(link[:2])
        link = link[3]
    return found


def edits_of(marks: str, start: int, audit: str, first: int) -> list[tuple[int, int, str, str | None]]:
    """``(position, step, edit, new role)`` of each edit; inserts come before the message at ``position``."""
    stack, at, step, rows = TOPS[start], 0, 0, []
    for edit in audit:
        initial = None
        if edit == "K":
            initial = marks[at].lower()
        elif edit != "D":
            initial = next(i for i in "ua" if push(stack, i))
        stack = push(stack, initial) if initial else stack
        rows.append((first + at, step, edit, None if edit in "KD" else ROLES[initial]))
        at, step = (at, step + 1) if edit == "I" else (at + 1, 0)
    return rows


def _moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for segment, marks in zip(batch.column("segment").to_pylist(), batch.column("marks").to_pylist()):
            out.append([{"start": start, "end": end, "cost": cost, "audit": audit} for start in (TOPS if segment else (0,))
                        for end, (cost, audit) in cheapest_edits(marks, start).items()])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*batch.schema.names, "moves"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("position", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]))
    for batch in batches:
        for conv, segments in zip(batch.column("conv_id").to_pylist(), batch.column("segments").to_pylist()):
            tables: list[Moves] = []
            for segment in segments:
                tables.append({})
                for m in segment["moves"]:
                    tables[-1].setdefault(m["start"], {})[m["end"]] = m["cost"], m["audit"]
            rows = [[dict(zip(("position", "step", "edit", "new_role"), e)) for e in edits_of(s["marks"], top, audit, s["segment"])]
                    for s, (top, audit) in zip(segments, best_chain(tables))]
            yield pa.RecordBatch.from_arrays([pa.array([conv] * len(rows), pa.int64()), pa.array(rows, kind)], ["conv_id", "edits"])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every message of ``messages`` (``conv_id, turn, role, text``) with its edit, and the inserted ones.

    Columns: ``conv_id``; ``position`` and ``step``, which order a conversation's rows;
    ``turn``, ``old_role`` and ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), null for
    inserted messages; ``edit`` (``K`` keep, ``R`` new role, ``D`` delete, ``I`` insert), ``cost``,
    ``role`` and ``text``. The rows that are not deleted are the repaired conversation.

    The edits of a conversation are those of least cost, then the alphabetically first ones.
    Messages are taken by turn, null turns first, equal turns by role and text. A null role or
    text counts as one space. Blank and repeated messages are always deleted.
    """
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("old_role"),
                           F.coalesce("text", F.lit(" ")).alias("text"))
    rows = number_rows(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "old_role", "text"], "position", first=0)
    firsts = (rows.groupBy("conv_id", "old_role", F.sha2("text", 256).alias("digest")).agg(F.min("position").alias("position"))
              .select("conv_id", "position", F.lit(True).alias("is_first")))
    blank = ~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))
    whole = F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))
    faults = (rows.select("conv_id", "position", "old_role", blank.alias("blank"), whole.alias("whole"))
              .join(firsts, ["conv_id", "position"], "left")
              .select("conv_id", "position", "old_role", F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate")
                      .when(~F.col("whole"), "truncated").alias("fault")).checkpoint())
    initial = F.substring("old_role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    marks = F.array_sort(F.collect_list(F.struct("position", mark.alias("mark"))))
    segments = (faults.groupBy("conv_id", (F.col("position") - F.col("position") % SEGMENT).alias("segment"))
                .agg(F.array_join(F.transform(marks, lambda m: m["mark"]), "").alias("marks")))
    moves = map_batches(segments, _moves, "conv_id bigint, segment bigint, marks string, "
                        "moves array<struct<start int, end int, cost bigint, audit string>>")
    chosen = map_batches(moves.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "marks", "moves"))).alias("segments")),
                         _choose, f"conv_id bigint, edits {EDITS}").select("conv_id", F.inline("edits"))
    price = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])[F.col("edit")]
    late = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED_COST).otherwise(0)
    old = rows.select("conv_id", "position", "turn", "text").join(faults, ["conv_id", "position"])
    fits = (chosen["conv_id"] == old["conv_id"]) & (chosen["position"] == old["position"]) & (chosen["edit"] != "I")
    return chosen.join(old, fits, "left").select(
        chosen["conv_id"], chosen["position"], "step", "turn", "old_role", "fault", "edit", (price + late).cast("bigint").alias("cost"),
        F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Report:
    """Running figures of one conversation, read row by row."""

    def __init__(self, conv: int):
        self.conv, self.turns, self.last, self.first_turn, self.last_turn = conv, 0, None, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.kept = 0
        self.audit, self.digest = [], hashlib.sha256()

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.cost += row["cost"]
        if row["edit"] != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{row['role']}:{row['text']}".encode())
            self.kept += 1
        if row["edit"] == "I":
            return
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["old_role"][:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if row["turn"] is not None and row["turn"] != self.last_turn:
            self.turns += 1
            self.first_turn = row["turn"] if self.first_turn is None else self.first_turn
            self.last_turn = row["turn"]

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (*[pa.int64()] * 7, pa.string(), pa.string())
        names = [c.split()[0] for c in REPORT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    report = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if report is None or row["conv_id"] != report.conv:
                done += [report.row()] if report else []
                report = _Report(row["conv_id"])
            report.add(row)
        if done:
            yield table(done)
    if report:
        yield table([report.row()])


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row per ``conv_id`` of ``conversations``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in a forbidden order of roles;
    ``audit`` has the edits' initials and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines. A conversation without messages has zeros and the digest of nothing.
    Rows are read in order with one conversation's figures in memory, as the digest needs.
    """
    rows = repair_conversations(messages).repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    found = map_batches(rows, _report, REPORT)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest(),
             **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(empty)
