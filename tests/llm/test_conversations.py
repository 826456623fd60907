"""Repair of conversations against a search over all ways to edit them. All turns are made up for the tests."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from earshot.llm import conversations
from earshot.llm.queries import repair_conversations

NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, edits and repaired turns of the cheapest way, the first in the alphabet among equals."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, out = heapq.heappop(heap)
        if (at, said) in done:
            continue
        done.add((at, said))
        if at == len(turns) and said in ("", "a"):
            return cost, audit, out
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, said, out))
        for speaker in {"": "su", "s": "u", "u": "a", "a": "u"}[said]:
            if speaker != "s":
                heapq.heappush(heap, (cost + 3, audit + "I", at, speaker, (*out, (NAMES[speaker], ""))))
            if at < len(turns) and fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] == speaker:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, speaker, (*out, (role, text))))
                if speaker != "s":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, speaker, (*out, (NAMES[speaker], text))))


def expected(rows):
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, *_ in rows if turn is not None}
    faults = [fault for *_, fault in turns]
    illegal = sum((a[:1], b[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")} for (a, *_), (b, *_) in zip(turns, turns[1:]))
    cost, audit, out = cheapest(turns)
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    rows = {}
    for i in range(400):
        rows[i] = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                    rng.choice(["Yes.", "No!", "é?\n", "cut", "", " \t", None, "a.b", *map(str, range(5))])) for _ in range(rng.randint(1, 12))]
    data = [(i, *row) for i, turns in rows.items() for row in turns]
    # Columns that the operator makes itself may be there already.
    docs = spark.createDataFrame(data, SCHEMA).withColumn("audit", F.lit("x")).withColumn("digest", F.lit(1))
    got = {row.conv_id: tuple(row)[1:] for row in repair_conversations(docs).collect()}
    assert got == {i: expected(turns) for i, turns in rows.items()}


def test_one_very_long_conversation(spark):
    turns = [(k, "user" if k % 2 else "assistant", f"{k}.") for k in range(30_001)]
    (row,) = repair_conversations(spark.createDataFrame([(None, *turn) for turn in turns], SCHEMA)).collect()
    # An assistant's turn at the start: asking first is cheaper than leaving the answer out.
    assert (row.conv_id, row.cost, row.audit) == (None, 3, "I" + "K" * 30_001)


def test_repaired_turns_in_order(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi.")]
    docs = spark.createDataFrame(rows, SCHEMA)
    repaired = conversations.repair(docs, conversations.assess(docs)).orderBy("position").collect()
    assert [tuple(row)[1:] for row in repaired] == [(0, "user", "", "I"), (1, "assistant", "Hello.", "K"), (2, "user", "Hi.", "K"), (3, "assistant", "", "I")]


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
