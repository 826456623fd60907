"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn.  Each conversation is reduced to a signature, one character for
every turn: who speaks, and what is wrong.  How to repair the rest of a signature
depends on that rest and on the speaker expected next, nothing else, so signatures
are merged from their ends into one automaton.  Each of its nodes holds, for every
expected speaker, the least cost from there on and the first edit of the best way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.text import map_stream, write_shared
from earshot.sources.lake import broadcast_if_small

_SPACES = " \t\n\x0b\f\r"

# Costs of the edits; keeping a turn is free.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# In a signature a turn is its speaker, s, u, a or x for others, as a capital if the turn is
# truncated.  Turns that must go are all the same.
_MUST_GO = "-"

# Grammar states: nothing said yet, then after a system, a user's or an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

# The state after the turn that a state lets follow; a system turn is possible at the start too.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

# Cost of ending a conversation in each state, by inserting what lacks.
_END = (0, 2 * INSERT, INSERT, 0)


@lru_cache(maxsize=100_000)
def _step(symbol: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs from a turn on and the first edits, for each state, given the costs after the turn.

    Of equally cheap ways the one whose edits come first in the alphabet wins.  An
    edit leads to one state only, so comparing first edits is enough.
    """
    kept, extra = symbol.lower(), CUT_OFF if symbol.isupper() else 0

    def here(state: int) -> list[tuple[int, str]]:
        ways = [(DELETE + later[state], "D")]
        if symbol != _MUST_GO:
            after = _NEXT[state]
            if kept == _ROLE[after][0]:
                ways.append((extra + later[after], "K"))
            elif state == _START and kept == "s":
                ways.append((extra + later[_SYSTEM], "K"))
            ways.append((REROLE + extra + later[after], "R"))
        return ways

    without_insert = [min(here(state))[0] for state in range(4)]
    best = []
    for state in range(4):
        once = _NEXT[state]
        inserted = INSERT + min(without_insert[once], INSERT + without_insert[_NEXT[once]])
        best.append(min([*here(state), (inserted, "I")]))
    return tuple(cost for cost, _ in best), "".join(edit for _, edit in best)


class _SuffixAutomaton:
    """Nodes for the ends of the last signature; those shared with the next one are used again."""

    def __init__(self) -> None:
        self.signature = ""  # reversed
        self.costs: list[tuple[int, ...]] = [_END]  # above the floor of the same node
        self.floors = [0]
        self.edits = [""]  # at the end only the inserts of ``_END`` remain

    def solve(self, signature: str) -> tuple[int, str]:
        """Least cost and edits for a signature; sorted by their ends, signatures share most nodes."""
        backwards = signature[::-1]
        shared = 0
        for a, b in zip(backwards, self.signature):
            if a != b:
                break
            shared += 1
        del self.costs[shared + 1 :], self.floors[shared + 1 :], self.edits[shared + 1 :]
        self.signature = backwards
        for symbol in backwards[shared:]:
            costs, edits = _step(symbol, self.costs[-1])
            floor = min(costs)
            self.costs.append(tuple(cost - floor for cost in costs))
            self.floors.append(self.floors[-1] + floor)
            self.edits.append(edits)
        return self.floors[-1] + self.costs[-1][_START], self._audit(backwards)

    def _audit(self, backwards: str) -> str:
        state, node, audit = _START, len(backwards), []
        while node:
            edit = self.edits[node][state]
            audit.append(edit)
            if edit == "K" and backwards[node - 1] in "sS":
                state = _SYSTEM
            elif edit != "D":
                state = _NEXT[state]
            node -= edit != "I"
        return "".join(audit) + "I" * (_END[state] // INSERT)


def _ordered(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns used here, with a digest of each text that puts repeated turn numbers in order."""
    text = F.coalesce(text_col, F.lit(" "))
    return conversations.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                                F.coalesce(role_col, F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def assess(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Faults of each conversation and its cheapest repair, one row per ``conv_id``.

    Columns: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns (each counts for its first fault),
    ``illegal`` (neighbours that may not follow each other), ``cost``, and ``audit``, the
    initials of the edits Keep, Rerole, Delete and Insert in order.

    Turns go by number, nulls first; those with one number go by role, then by a
    digest of the text.  Null roles and texts count as one space.  Rows with a null
    ``conv_id`` are one conversation.  An empty table gives no rows.
    """
    rows = _ordered(conversations, conv_col, turn_col, role_col, text_col)
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    speaker = F.left("role", F.lit(1))
    small = rows.select("conv_id", "turn", "role", "digest", last.alias("last"),
                        F.when(speaker.isin("s", "u", "a"), speaker).otherwise("x").alias("speaker"))
    # One exchange serves the search for repeated turns and the order of all turns.
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(F.col("last") == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    turns = small.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest")
    summary = write_shared(map_stream(turns.select("conv_id", "turn", "speaker", "fault"), _summaries,
                                      f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
                                      "truncated long, illegal long, signature string"))
    # Sorted by their ends, signatures that end alike meet in one task.
    ends = summary.select("signature").distinct().withColumn("ending", F.reverse("signature"))
    solved = write_shared(map_stream(ends.repartitionByRange("ending").sortWithinPartitions("ending").select("signature"), _solutions,
                                     "signature string, cost long, audit string"))
    return summary.join(broadcast_if_small(solved), "signature").drop("signature")


def _summaries(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and signature of each conversation from its turns in order."""
    for conv_id, own in groupby(turns, itemgetter(0)):
        first = last = None
        distinct = illegal = 0
        faults, signature, before = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray(), ""
        for _, turn, speaker, fault in own:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before != "" and before + speaker not in ("su", "ua", "au")
            before = speaker
            if fault:
                faults[fault] += 1
            symbol = speaker if not fault else speaker.upper() if fault == "truncated" else _MUST_GO
            signature += symbol.encode()
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conv_id, gaps, *faults.values(), illegal, signature.decode()


def _solutions(signatures: Iterator[tuple]) -> Iterator[tuple]:
    automaton = _SuffixAutomaton()
    for (signature,) in signatures:
        yield signature, *automaton.solve(signature)


def repair(conversations: DataFrame, assessed: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position, role, text, edit``.

    ``assessed`` is the result of ``assess`` for the same rows.  The turns of a
    conversation lie next to each other and in order, in one partition; positions count from 0.
    """
    rows = _ordered(conversations, conv_col, turn_col, role_col, text_col)
    # A conversation's edits come ahead of its turns, so that each task reads both in one pass.
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(
        assessed.select("conv_id", "audit"), allowMissingColumns=True)
    turns = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest")
    return map_stream(turns.select("conv_id", "role", "text", "audit"), _repaired,
                      f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, role string, text string, edit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter(0)):
        *_, audit = next(own)
        state, position = _START, 0
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(own)[1:3]
            if edit == "D":
                continue
            state = _SYSTEM if edit == "K" and role[0] == "s" else _NEXT[state]
            yield conv_id, position, role if edit == "K" else _ROLE[state], text, edit
            position += 1


def digest(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, from the rows of ``repair`` as they lie."""
    return map_stream(repaired.select("conv_id", "position", "role", "text"), _digests,
                      f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter(0)):
        running = hashlib.sha256()
        for _, position, role, text in own:
            running.update(f"{chr(10) * (position > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield conv_id, running.hexdigest()
