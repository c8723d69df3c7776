"""Conversation repair against a search that tries every sequence of edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from vaultspark.llm import conversation_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _cheapest(rows):
    """The first whole conversation met when ways are followed by cost and then by letters."""
    faults, ways = _faults(rows), [(0, "", 0, "", ())]
    while ways:
        cost, audit, i, last, done = heapq.heappop(ways)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in done)
        if audit.count("I") <= len(rows) + 2:
            for role in ("user", "assistant"):
                if role[0] in FOLLOWS[last]:
                    heapq.heappush(ways, (cost + 2, audit + "I", i, role[0], (*done, (role, ""))))
        if i == len(rows):
            continue
        (role, text), fault = rows[i], faults[i]
        heapq.heappush(ways, (cost + 3, audit + "D", i + 1, last, done))
        if fault in (None, "truncated"):
            more = fault == "truncated"
            if role[:1] and role[:1] in FOLLOWS[last]:
                heapq.heappush(ways, (cost + more, audit + "K", i + 1, role[0], (*done, (role, text))))
            for new in ("user", "assistant"):
                if new[0] in FOLLOWS[last]:
                    heapq.heappush(ways, (cost + 2 + more, audit + "R", i + 1, new[0], (*done, (new, text))))


def test_report_equals_trying_every_repair(spark):
    rng = random.Random(5)
    rows, talks = [], {}
    for talk in range(150):
        turns = sorted((rng.randrange(9) for _ in range(rng.randrange(1, 6))))
        said = [(t, rng.choice(["user", "assistant", "system", "tool", "User", "", None]), rng.choice(["Yes.", "Who?", "cut of", " \t", "", None, "été!  "])) for t in turns]
        said = sorted(said, key=lambda r: (r[0], r[1] if r[1] is not None else " ", r[2] if r[2] is not None else " "))
        talks[talk] = said
        rows += [(talk, *r, "extra") for r in said]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string").repartition(5)
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    assert len(got) == len(talks)
    for talk, said in talks.items():
        filled = [(" " if role is None else role, " " if text is None else text) for _, role, text in said]
        cost, audit, repaired = _cheapest(filled)
        faults, numbers = _faults(filled), [t for t, *_ in said]
        r = got[talk]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), filled
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(filled, filled[1:]))
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))


def test_long_conversations_settle_as_they_go():
    """Made-up roles; the outcome must not depend on how often edits are settled."""
    rng = random.Random(8)
    for initials in ([0] * 500, [rng.choice([1, 2, 3]) for _ in range(2000)], [2, 3] * 700):
        results = []
        for room in (12, 64, 8192):
            way = conversation_repair.Repair()
            way.room = room
            edits = "".join(way.add(i, None) for i in initials)
            cost, rest = way.finish()
            results.append((cost, edits + rest))
        assert results[0] == results[1] == results[2]
        assert sum(e != "I" for e in results[0][1]) == len(initials)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_odd_tables(spark, kind):
    schema = f"conv_id {kind}, turn bigint, role string, text string"
    assert conversation_repair.repair_report(spark.createDataFrame([], schema)).collect() == []
    turns = spark.createDataFrame([(None, None, None, None), (None, None, "user", "Hi."), (None, 4, "assistant", "Hello. " * 20000)], schema)
    (r,) = conversation_repair.repair_report(turns).collect()
    assert (r.conv_id, r.gaps, r.audit, r.cost) == (None, 0, "DKK", 3)
    steps = conversation_repair.repaired_turns(turns).orderBy("step").collect()
    assert [(s.turn, s.edit, s.role) for s in steps] == [(None, "D", None), (None, "K", "user"), (4, "K", "assistant")]
