"""Repair of conversations whose turns are damaged or out of order.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn, or empty.  The cheapest edits that make it so follow from four
costs at every turn: those of the rest of the conversation for each state that
the turns before may have led to.  Less their smallest, only a few such vectors
exist, so what a whole block of turns does to each of them is computed once and
looked up afterwards.  Going back, blocks are expanded turn by turn to read off
the edits; of equally cheap ones, the first by alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import SEPARATOR, WORD_CHARACTER

# Costs of edits: keep a turn as it is, give it another role, delete it, insert
# an empty one; and of leaving a turn that breaks off.
REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5

# States: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
# The state after the next user or assistant turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}

# What a turn is to the repair: to be deleted in any case, or the initial of its
# role, whole or breaking off.
INITIALS = "sua"
SYMBOLS = [None, *[(initial, broken) for broken in (False, True) for initial in (*INITIALS, "")]]
SYMBOL = {s: i for i, s in enumerate(SYMBOLS)}
BLOCK = 4
ORDERLY = {"su", "ua", "au"}

# Places from which text is compared to order turns with equal numbers.
TEXT_START = 64

Costs = tuple[int, int, int, int]
RESULT = (
    "conv_id long, place int, edit string, role string, text string, gaps long, blank long, duplicate long, "
    "truncated long, illegal long, cost long, audit string"
)


def edits(state: int, symbol: int, rest: Costs) -> list[tuple[str, int, int]]:
    """``(edit, its cost, next state)`` of a turn's possible edits by alphabet,
    insertions aside, if ``rest`` follows."""
    out = [("D", DELETE, state)]
    if symbol:
        initial, broken = SYMBOLS[symbol]
        left = LEAVE_TRUNCATED * broken
        if initial == "s" and state == START:
            out.append(("K", left, SYSTEM))
        if initial and initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]]:
            out.append(("K", left, NEXT[state]))
        out.append(("R", left + REROLE, NEXT[state]))
    return out


def _with_insertions(costs: list[int]) -> Costs:
    """Costs if turns may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def before(symbol: int, rest: Costs) -> Costs:
    """Costs from a turn on, given those from the next turn on."""
    return _with_insertions([min(cost + rest[to] for _, cost, to in edits(state, symbol, rest)) for state in range(4)])


AT_END: Costs = _with_insertions([0 if state in COMPLETE else 1 << 20 for state in range(4)])


class BlockTables:
    """What turns and blocks of ``BLOCK`` turns do to every vector of costs."""

    def __init__(self):
        self.vectors, at = [AT_END], {AT_END: 0}
        to, cost = [], []
        for vector in self.vectors:  # grows
            for symbol in range(len(SYMBOLS)):
                new = before(symbol, vector)
                least = min(new)
                new = tuple(c - least for c in new)
                if new not in at:
                    at[new] = len(self.vectors)
                    self.vectors.append(new)
                to.append(at[new])
                cost.append(least)
        self.to, self.cost = (np.array(x).reshape(-1, len(SYMBOLS)) for x in (to, cost))
        n = len(self.vectors)
        self.block_to, self.block_cost = np.arange(n)[:, None], np.zeros((n, 1), int)
        for _ in range(BLOCK):  # one more turn in front of all blocks so far
            self.block_cost = (self.block_cost[:, None] + self.cost[self.block_to].transpose(0, 2, 1)).reshape(n, -1)
            self.block_to = self.to[self.block_to].transpose(0, 2, 1).reshape(n, -1)
        self.traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def repair(self, symbols: bytes) -> tuple[int, list[str]]:
        """Least cost, and the edits of each turn with the insertions before it;
        the last entry holds the insertions at the end."""
        whole = len(symbols) % BLOCK
        codes = np.frombuffer(symbols[whole:], np.uint8).reshape(-1, BLOCK) @ (len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1))
        vector, total, ends = 0, 0, [0]
        for code in codes[::-1].tolist():
            total += int(self.block_cost[vector, code])
            vector = int(self.block_to[vector, code])
            ends.append(vector)
        first = self._expand(symbols[:whole], vector)
        for symbol, rest in zip(symbols[:whole], first[1:]):
            total += int(self.cost[rest, symbol])
        total += self.vectors[first[0]][START]

        out, state = [], START
        ends.pop()
        for start in range(whole - BLOCK, len(symbols), BLOCK):
            own = symbols[max(start, 0):start + BLOCK]
            rests = first if start < whole else self._expand(own, ends.pop())
            for symbol, rest in zip(own, rests[1:]):
                letters, state = self.traced.get((state, symbol, rest)) or self._trace(state, symbol, rest)
                out.append(letters)
        return total, [*out, "I" * (AT_END[state] // INSERT)]

    def _expand(self, symbols: bytes, vector: int) -> list[int]:
        """The vectors before each turn of a block and at its end."""
        out = [vector]
        for symbol in reversed(symbols):
            out.append(int(self.to[out[-1], symbol]))
        return out[::-1]

    def _trace(self, state: int, symbol: int, rest: int) -> tuple[str, int]:
        """The first of the cheapest edits by alphabet, and the state after it."""
        follows, key, letters = self.vectors[rest], (state, symbol, rest), ""
        here = before(symbol, follows)
        while True:
            options = [(e, cost + follows[to], to) for e, cost, to in edits(state, symbol, follows)]
            options.append(("I", INSERT + here[NEXT[state]], NEXT[state]))
            edit, _, state = min(o for o in options if o[1] == here[state])
            letters += edit
            if edit != "I":
                self.traced[key] = letters, state
                return letters, state


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repaired conversations of ``turns (conv_id, turn, role, text)``.

    A conversation comes as one row with ``place`` 0, which describes it, and a
    row with its ``role``, ``text`` and ``edit`` for each turn that it has after
    the repair, numbered from 1.  These rows follow each other in a partition.
    The first has ``gaps`` (numbers missing between the smallest and largest
    ``turn``), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns
    (each counts for the first of these that it is), ``illegal`` (neighbours
    whose roles don't follow each other), ``cost``, and all edits in ``audit``:
    K keep, R other role, D delete, I insert.

    Blank turns have no word, duplicates repeat role and text of an earlier one,
    and truncated ones don't end with a full stop, exclamation or question mark.
    Roles go by their initial; an empty one can't be kept.  A NULL role or text
    counts as one space.  Turns are ordered by ``turn``, NULL first, then by
    role and text.  Repeated rows are duplicates.  ``conversations (conv_id)``
    adds conversations that may have no turn.  Rows without a ``conv_id`` take
    no part; without any conversation, the result is empty.  Other columns are
    ignored.

    Of a conversation, a task holds a few bytes for each turn, never its texts:
    they arrive a second time, after all turns have been judged.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    ends = text.rlike(rf"[.!?]{SEPARATOR}*\z")
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.substring(text, 1, TEXT_START).alias("start"), F.unhex(F.md5(F.concat(F.char_length(role), F.lit(" "), role, text))).alias("content"),
        F.when(~text.rlike(WORD_CHARACTER), "blank").when(~ends, "truncated").otherwise("").alias("fault"),
    ).where("conv_id IS NOT NULL")
    # Judged and texts in one pass over the table.
    rows = rows.withColumn("phase", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn("text", F.when(F.col("phase") == 2, F.col("text")))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).alias("phase"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "phase", "turn", "role", "start", "content").select(
        "conv_id", "phase", "turn", "role", "text", "content", "fault"
    ).mapInPandas(_repaired, RESULT)


class Judged:
    """What is known of a conversation before its texts come."""

    def __init__(self, conv_id: int):
        self.conv_id, self.symbols, self.seen = conv_id, bytearray(), set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.low = self.high = self.last_turn = self.last_initial = None
        self.numbers = self.illegal = 0
        self.plan: list[str] | None = None
        self.at = self.place = 0
        self.state = START

    def add(self, turn: float, role: str, content: bytes, fault: str) -> None:
        if turn == turn:
            self.low = turn if self.low is None else self.low
            self.numbers += turn != self.high
            self.high = turn
        initial = role[:1]
        if self.last_initial is not None:
            self.illegal += self.last_initial + initial not in ORDERLY
        self.last_initial = initial
        if fault != "blank":
            fault = "duplicate" if content in self.seen else fault
            self.seen.add(content)
        if fault:
            self.faults[fault] += 1
        known = initial if initial in INITIALS else ""
        self.symbols.append(0 if fault in ("blank", "duplicate") else SYMBOL[known, fault == "truncated"])

    def settle(self, tables: BlockTables) -> tuple:
        """Plan the edits; returns the row that describes the conversation."""
        cost, self.plan = tables.repair(bytes(self.symbols))
        gaps = 0 if self.low is None else int(self.high - self.low) + 1 - self.numbers
        self.seen.clear()
        return (self.conv_id, 0, None, None, None, gaps, *self.faults.values(), self.illegal, cost, "".join(self.plan))

    def turns(self, role: str | None, text: str | None) -> Iterator[tuple]:
        """The repaired turns that the next turn, or the end, gives."""
        for edit in self.plan[self.at]:
            if edit == "D":
                continue
            own = edit == "K"
            self.state = SYSTEM if own and role[0] == "s" else NEXT[self.state]
            self.place += 1
            yield (self.conv_id, self.place, edit, role if own else ROLE_OF[self.state], "" if edit == "I" else text, *[None] * 7)
        self.at += 1


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tables, now, columns = BlockTables(), None, [c.split()[0] for c in RESULT.split(", ")]

    def end() -> Iterator[tuple]:
        if now is not None:
            if now.plan is None:
                yield now.settle(tables)
            yield from now.turns(None, None)

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, phase, turn, role, text, content, fault in zip(*[batch[c].tolist() for c in batch]):
            if now is None or conv_id != now.conv_id:
                rows += end()
                now = Judged(conv_id)
            if phase == 1:
                now.add(float("nan") if turn is None else turn, role, content, fault)
            elif phase == 2:
                if now.plan is None:
                    rows.append(now.settle(tables))
                rows += now.turns(role, text)
        yield _frame(rows, columns)
    yield _frame(list(end()), columns)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns)
    return out.astype({c: "Int64" for c in columns[5:11]})
