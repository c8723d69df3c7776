"""Repairing and rendering conversations for training on chats.

A legal conversation is an optional system turn, then user and assistant
turns in alternation, ending with the assistant.  Dynamic programming over
that automaton finds the cheapest way to make a delivered conversation
legal: keep a turn, merge it into the one before, give it another role, or
put an empty turn before it.  Long conversations are cut into stretches
whose costs are worked out apart and then joined, so no task needs a whole
conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.batches import whole_groups
from vaultspark.session import checkpoint_root

#: Cost of merging a turn, of another role, of a role for a turn that has no known one, and of an empty turn.
MERGE, RELABEL, LABEL, INSERT = 1, 3, 1, 2
#: Rows in a stretch.
STRETCH = 4096
#: Characters by which texts of equal turn number and role are ordered; beyond them, a hash decides.
ORDERED_TEXT = 200

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Empty turns that close a conversation left in each state.
CLOSING = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
OPEN, SHUT = "<|im_start|>{role}\n", "<|im_end|>\n"


def _steps() -> dict[tuple[int, int], dict[int, tuple[int, str, tuple[int, ...]]]]:
    """For a state and a turn's role (START: none known), each state reachable: cost, action and empty turns put before."""
    steps: dict = {}
    for state in range(4):
        for role in range(4):
            found = steps[state, role] = {}

            def offer(to: int, cost: int, action: str, before: tuple[int, ...] = ()) -> None:
                if to != role:
                    cost, action = cost + (RELABEL if role else LABEL), f"{action} relabel".strip()
                if to not in found or cost < found[to][0]:
                    found[to] = cost, action or "keep", before

            for to in FOLLOWS[state]:
                offer(to, 0, "")
                for after in FOLLOWS[to]:
                    offer(after, INSERT, "", (to,))
            if state:
                offer(state, MERGE, "merge")
    return steps


STEPS = _steps()


def cheapest(roles: list[int], start: int) -> list[dict[int, tuple[int, int]]]:
    """For each prefix of ``roles``, the least cost of every state reached from ``start``, and the state before it."""
    table = [{start: (0, start)}]
    for role in roles:
        reached: dict[int, tuple[int, int]] = {}
        for state, (cost, _) in table[-1].items():
            for to, (more, _, _) in STEPS[state, role].items():
                if to not in reached or cost + more < reached[to][0]:
                    reached[to] = cost + more, state
        table.append(reached)
    return table


def walk(table: list[dict[int, tuple[int, int]]], end: int) -> list[int]:
    """The states passed on the cheapest way to ``end``, the first one included."""
    states = [end]
    for reached in reversed(table[1:]):
        states.append(reached[states[-1]][1])
    return states[::-1]


def _role(value: str | None) -> int:
    name = (value or "").strip().lower()
    return ROLES.index(name) if name in ROLES else START


def numbered_turns(rows: DataFrame) -> DataFrame:
    """``rows`` (id, turn, role, text) with ``row``, the place of each row in its conversation, from 0.

    Rows are sorted over all tasks and counted in each; a conversation that
    goes on in the next task is counted on from there.  Equal rows can be
    parted too, so no task needs a whole conversation.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    order = ["id", F.col("turn").asc_nulls_last(), "role", "start", "hash", "tie"]
    keyed = rows.withColumns({"start": F.substring("text", 1, ORDERED_TEXT), "hash": F.xxhash64("text"), "tie": F.monotonically_increasing_id()})
    dealt = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "turn", "role", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, row, last = 0, 0, None
        for batch in batches:
            places = []
            for value in batch.column("id").to_pylist():
                nth, row = (nth, row + 1) if nth and value == last else (nth + 1, 0)
                last = value
                places.append((nth, row))
            if places:
                columns = [pa.array(c, pa.int64()) for c in zip(*places)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "nth", "row"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = dealt.mapInArrow(count, f"id {kind}, turn bigint, role string, text string, nth bigint, row bigint")
    counted = counted.withColumn("part", F.spark_partition_id()).checkpoint()
    place = F.struct("nth", "row", "id")
    ends = counted.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last")).collect()
    before, length, last = [], 0, None
    for end in sorted(ends, key=lambda e: e["part"]):
        length = length if before and end["first"]["id"] == last else 0
        before.append((end["part"], length))
        length, last = end["last"]["row"] + 1 + (length if end["last"]["nth"] == 1 else 0), end["last"]["id"]
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before bigint"))
    row = F.col("row") + F.when(F.col("nth") == 1, F.col("before")).otherwise(0)
    return counted.join(offsets, "part").select("id", "turn", "role", "text", row.alias("row"))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The repaired conversations in pieces: ``(<id>, <turn>, stretch, piece, role, action, rendered)``.

    There is one piece for each row of ``turns`` and one for each empty turn
    (its turn number is null).  Joined in the order of ``stretch`` and
    ``piece``, the ``rendered`` pieces of a conversation are its training
    text.  Turns without a number come last; rows of equal number are taken
    in the order of role and text (its first 200 characters), repeated rows as often as they occur.
    Null conversation ids form one conversation.  Null texts are empty;
    roles other than system, user and assistant count as unknown.
    """
    rows = numbered_turns(turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("bigint").alias("turn"),
        F.col(role_column).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )).withColumn("stretch", F.floor(F.col("row") / STRETCH))
    order = ["id", "stretch", "row"]
    kind = turns.schema[id_column].dataType.simpleString()

    def costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["id", "stretch"]):
            roles = [_role(r) for r in group.column("role").to_pylist()]
            ways = [{"enter": s, "leave": e, "cost": c} for s in range(4) for e, (c, _) in cheapest(roles, s)[-1].items()]
            yield pa.RecordBatch.from_arrays([*(group.column(k).combine_chunks()[:1] for k in ("id", "stretch")), pa.array([ways], way)], ["id", "stretch", "ways"])

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["id"]):
            table = [{START: (0, START)}]
            for ways in group.column("ways").to_pylist():
                reached: dict[int, tuple[int, int]] = {}
                for w in ways:
                    if w["enter"] in table[-1] and (c := table[-1][w["enter"]][0] + w["cost"]) < reached.get(w["leave"], (1 << 62,))[0]:
                        reached[w["leave"]] = c, w["enter"]
                table.append(reached)
            states = walk(table, min(table[-1], key=lambda s: table[-1][s][0] + INSERT * len(CLOSING[s])))
            columns = [pa.array(x, pa.int32()) for x in (states[:-1], states[1:], [0] * (len(states) - 2) + [1])]
            yield pa.RecordBatch.from_arrays([group.column("id").combine_chunks(), group.column("stretch").combine_chunks(), *columns], ["id", "stretch", "enter", "leave", "last"])

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["id", "stretch"]):
            enter, leave, last = (group.column(c)[0].as_py() for c in ("enter", "leave", "last"))
            roles = [_role(r) for r in group.column("role").to_pylist()]
            states, out = walk(cheapest(roles, enter), leave), []

            def put(state: int, turn: int | None, action: str, text: str, before: int) -> None:
                opened = (SHUT if before else "") + OPEN.format(role=ROLES[state])
                out.append([turn, len(out), ROLES[state], action, ("\n\n" if action.startswith("merge") else opened) + text])

            for (state, to), role, turn, text in zip(pairwise(states), roles, group.column("turn").to_pylist(), group.column("text").to_pylist()):
                _, action, empty = STEPS[state, role][to]
                for added in empty:
                    put(added, None, "insert", "", state)
                    state = added
                put(to, turn, action, text, state)
            if last:
                for added in CLOSING[states[-1]]:
                    put(added, None, "insert", "", START + 1)
                out[-1][-1] += SHUT
            turn, piece, role, action, rendered = zip(*out)
            keys = [pa.repeat(group.column(k)[0], len(out)) for k in ("id", "stretch")]
            yield pa.RecordBatch.from_arrays(
                [keys[0], pa.array(turn, pa.int64()), keys[1], pa.array(piece, pa.int32()), pa.array(role), pa.array(action), pa.array(rendered, pa.string())],
                [id_column, turn_column, "stretch", "piece", "role", "action", "rendered"],
            )

    way = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64())]))
    ways = rows.select("id", "stretch", "row", "role").repartition("id", "stretch").sortWithinPartitions(*order).select("id", "stretch", "role")
    ways = ways.mapInArrow(costs, f"id {kind}, stretch bigint, ways array<struct<enter:int,leave:int,cost:bigint>>")
    plan = ways.repartition("id").sortWithinPartitions("id", "stretch").mapInArrow(joined, f"id {kind}, stretch bigint, enter int, leave int, last int")
    known = rows.alias("r").join(plan.alias("p"), F.col("r.id").eqNullSafe(F.col("p.id")) & (F.col("r.stretch") == F.col("p.stretch"))).select("r.*", "enter", "leave", "last")
    dealt = known.repartition("id", "stretch").sortWithinPartitions(*order)
    return dealt.mapInArrow(render, f"`{id_column}` {kind}, `{turn_column}` bigint, stretch bigint, piece int, role string, action string, rendered string")
