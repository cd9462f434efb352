import heapq
import random
import re
from hashlib import sha256

import pytest

from orderlake.llm import conversation_repair
from orderlake.llm.queries import repaired_conversations
from tests.llm.rows import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least cost and the first edits by alphabet, by searching all edits
    of ``(role, text, fault)`` in order of cost and spelling."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        state = roles if len(roles) < 3 else roles[-2:]  # enough to continue by
        if (at, state) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, state))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, roles + new[0], (*out, (new, text))))
    raise AssertionError


def plain_report(conv_id: int, rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    judged, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        judged.append((role, text, fault))
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit, out = cheapest(judged)
    faults = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (conv_id, gaps, *faults, illegal, cost, audit, sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def test_repairs_are_the_cheapest_ones(spark):
    rng = random.Random(4)
    # Made-up chat turns with every kind of damage.
    texts = ["Yes.", "No! \n", "Why?", "and then", "", " \t", None, "é…", "a.b", "Ok.\x0b"]
    conversations = {
        i: [(rng.choice([None, *range(7)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]), rng.choice(texts))
            for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 8, 11]))]
        for i in range(600)
    }
    rows = [(i, *r) for i, own in conversations.items() for r in own] + [(None, 1, "user", "Hello.")]
    rng.shuffle(rows)
    turns = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "phase", "fault", "content", "place", "edit")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = {r[0]: tuple(r) for r in repaired_conversations(turns, ids).collect()}
    assert len(got) == len(conversations)
    for i, own in conversations.items():
        assert got[i] == plain_report(i, own), own


def test_repaired_turns_keep_their_text(spark):
    # A made-up chat whose first answer is missing.
    rows = [(5, 1, "system", "Be kind."), (5, 2, "user", "Hi!"), (5, 4, "user", "Hello?"), (5, 5, "user", "Hello?"), (5, 6, "user", "Bye.")]
    got = sorted(conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["place"])
    assert [(r["edit"], r["role"], r["text"]) for r in got[1:]] == [("K", "system", "Be kind."), ("K", "user", "Hello?"), ("R", "assistant", "Bye.")]
    assert (got[0]["gaps"], got[0]["duplicate"], got[0]["cost"], got[0]["audit"]) == (1, 1, 5, "KDKDR")


def test_long_conversations_and_empty_tables(spark):
    tables = conversation_repair.BlockTables()
    whole = bytes([conversation_repair.SYMBOL["u", False], conversation_repair.SYMBOL["a", False]] * 100_000)
    assert tables.repair(whole) == (0, ["K"] * 200_000 + [""])
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
