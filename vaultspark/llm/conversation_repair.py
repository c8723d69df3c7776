"""Repairing the structure of conversations at the least cost, with an audit of every edit.

A sound conversation is an optional system turn and then user and assistant
turns in pairs, or nothing at all.  Turns can be faulty (blank, repeated,
cut off) or stand in the wrong order; they are kept, deleted or given
another role, and empty turns are put in.

Every way to repair a conversation is a path, and its weight is one whole
number: the high digits hold its cost, the low ones its edits in order, as
many places for each path and zeros behind the last edit.  The smaller
number is the cheaper way or, at equal cost, the one whose letters come
first, so plain minimum over the turns decides everything.  Two ways that
cost the same and treat the same turns never begin one another, so what
follows them can't change which is smaller.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: The edits' letters, whose digits count up in the order of the alphabet; 0 stands behind the last edit.
LETTERS = "DIKR"
DIGIT_BITS = 3
#: Edits for which a path has room at first; where all open paths begin alike, their common edits are settled and make room again.
ROOM = 64

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Empty turns that complete a conversation left in each state.
MISSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def _digits(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number << DIGIT_BITS | LETTERS.index(letter) + 1
    return number


def _steps() -> dict[tuple[int, int, str | None], list[tuple[int, int, int, int]]]:
    """For a state, a turn's initial (START: another one) and its fault: each state reachable, the cost, and the edits as digits and their number."""
    steps = {}
    for state in range(4):
        for initial in range(4):
            for fault in (None, "truncated", "blank", "duplicate"):
                found = {state: (DELETE, "D")}
                reached, inserted = state, ""
                while fault not in ("blank", "duplicate") and len(inserted) < 3:
                    for to in FOLLOWS[reached]:
                        edits = [(0, "K")] if to == initial else []
                        edits += [(REROLE, "R")] if to in ROLES else []
                        for cost, letter in edits:
                            way = INSERT * len(inserted) + cost + TRUNCATED * (fault == "truncated"), inserted + letter
                            found[to] = min(found.get(to, way), way)
                    reached, inserted = FOLLOWS[reached][-1], inserted + "I"
                steps[state, initial, fault] = [(to, cost, _digits(way), len(way)) for to, (cost, way) in found.items()]
    return steps


STEPS = _steps()


class Repair:
    """The cheapest ways to repair the turns seen so far, one for each state they can end in.

    ``ways`` holds each state's weight and how many of its edits are not
    settled yet.
    """

    def __init__(self) -> None:
        self.room, self.ways = ROOM, {START: (0, 0)}

    def add(self, initial: int, fault: str | None) -> str:
        """Take one more turn; returns the edits that it settles."""
        done = ""
        while max(n for _, n in self.ways.values()) > self.room - 6:  # a turn takes up to three edits, the end two more
            done += self._settle()
        reached: dict[int, tuple[int, int]] = {}
        for state, (weight, length) in self.ways.items():
            for to, cost, digits, n in STEPS[state, initial, fault]:
                total = weight + (cost << DIGIT_BITS * self.room) + (digits << DIGIT_BITS * (self.room - length - n))
                if to not in reached or total < reached[to][0]:
                    reached[to] = total, length + n
        self.ways = reached
        return done

    def _edits(self, weight: int, length: int) -> str:
        return "".join(LETTERS[(weight >> DIGIT_BITS * (self.room - i - 1) & 7) - 1] for i in range(length))

    def _settle(self) -> str:
        """The edits that all ways begin with, which make room for more; where there are none, the room doubles."""
        written = [self._edits(*way) for way in self.ways.values()]
        common = next((i for i, letters in enumerate(zip(*written)) if len(set(letters)) > 1), min(map(len, written)))
        if not common:
            self.ways = {state: (weight << DIGIT_BITS * self.room, n) for state, (weight, n) in self.ways.items()}
            self.room *= 2
            return ""
        places, kept = DIGIT_BITS * self.room, DIGIT_BITS * (self.room - common)
        self.ways = {
            state: ((weight >> places << places) + ((weight & (1 << kept) - 1) << DIGIT_BITS * common), n - common) for state, (weight, n) in self.ways.items()
        }
        return written[0][:common]

    def finish(self) -> tuple[int, str]:
        """``(cost, edits not settled yet)`` of the cheapest way that ends in a whole conversation."""
        ends = []
        for state, (weight, length) in self.ways.items():
            more = MISSING[state]
            length += len(more)
            ends.append((weight + (INSERT * len(more) << DIGIT_BITS * self.room) + (_digits(more) << DIGIT_BITS * (self.room - length)), length))
        weight, length = min(ends)
        return weight >> DIGIT_BITS * self.room, self._edits(weight, length)


def _fault() -> Column:
    """The first fault of a row with ``text`` and ``nth`` (how often role and text have occurred by then)."""
    return (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > 1, "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


_STEP = "turn bigint, delivered string, fault string, step bigint, edit string, role string, text string, cost bigint"


def repaired_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every edit that makes the conversations sound, in order: ``(<id>, turn, delivered, fault, step, edit, role, text, cost)``.

    There is one row for each row of ``turns`` (``edit`` K: kept, R: given
    another role, D: deleted) and one for each empty turn put in (I, without
    turn number).  ``role`` is the new role, null for deleted turns, and
    ``delivered`` the old one.  A kept turn may have any role that begins
    with s, u or a.  ``cost`` is the conversation's, on its last row.

    Turns without a number come first; rows of equal number are taken in the
    order of role and text.  Null roles and texts count as one space, so
    they are no role and blank.  Null ids form one conversation.  A
    conversation streams through one task and is held there only as far as
    its edits are open.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("bigint").alias("turn"), filled(role_column).alias("role"), filled(text_column).alias("text"))
    seen = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("id").withColumn("nth", F.row_number().over(seen)).withColumn("fault", _fault())
    order = ["id", F.col("turn").asc_nulls_first(), "role", "text", "nth"]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, way, waiting, state, step, out = None, None, deque(), START, 0, []

        def settle(edits: str) -> None:
            nonlocal state, step
            for edit in edits:
                turn, role, text, fault = (None, None, "", None) if edit == "I" else waiting.popleft()
                delivered = role
                if edit == "K":
                    state = INITIALS[role[0]]
                elif edit == "D":
                    role = None
                else:
                    state = FOLLOWS[state][-1]
                    role = ROLES[state]
                out.append([current, turn, delivered, fault, step, edit, role, text, None])
                step += 1

        def finish() -> None:
            if way is not None:
                cost, edits = way.finish()
                settle(edits)
                out[-1][-1] = cost

        def written() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
            for conversation, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if way is None or conversation != current:
                    finish()
                    current, way, state, step = conversation, Repair(), START, 0
                edits = way.add(INITIALS.get(row[1][:1], START), row[3])
                waiting.append(row)
                settle(edits)
            if len(out) > 1000:
                yield written()
        finish()
        if out:
            yield written()

    names = [id_column, *(f.split()[0] for f in _STEP.split(", "))]
    dealt = rows.sortWithinPartitions(*order).select("id", "turn", "role", "text", "fault")
    return dealt.mapInArrow(repair, f"`{id_column}` {kind}, {_STEP}")


_REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def repair_report(turns: DataFrame, id_column: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation of ``turns``: its faults, what the repair cost, its edits and a hash of the result.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first
    fault, ``illegal`` neighbouring rows whose roles may not follow each
    other.  ``audit`` joins the edits' letters; ``repaired_sha256`` hashes
    the repaired turns, written ``role:text``, one on each line.  The column
    names of ``turns`` are given as for ``repaired_turns``.
    """
    steps = repaired_turns(turns, id_column, **columns)
    legal = {("s", "u"), ("u", "a"), ("a", "u")}

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            kind, rows = batch.schema.field(0).type, []
            for conversation, turn, delivered, fault, step, edit, role, text, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    held = [{"first": None, "last": None, "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "audit": [], "before": None, "hash": hashlib.sha256(), "lines": 0}]
                now = held[0]
                if edit != "I":
                    if turn is not None:
                        now["first"] = turn if now["first"] is None else now["first"]
                        now["turns"] += turn != now["last"]
                        now["last"] = turn
                    if fault:
                        now[fault] += 1
                    now["illegal"] += now["before"] is not None and (now["before"], delivered[:1]) not in legal
                    now["before"] = delivered[:1]
                if role is not None:
                    now["hash"].update(("\n" * (now["lines"] > 0) + f"{role}:{text}").encode())
                    now["lines"] += 1
                now["audit"].append(edit)
                if cost is not None:
                    gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
                    rows.append((conversation, gaps, *(now[k] for k in ("blank", "duplicate", "truncated", "illegal")), cost, "".join(now["audit"]), now["hash"].hexdigest()))
            if rows:
                types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [id_column, *(f.split()[0] for f in _REPORT.split(", "))]
    return steps.mapInArrow(report, f"`{id_column}` {turns.schema[id_column].dataType.simpleString()}, {_REPORT}")
