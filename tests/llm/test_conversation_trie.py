import random
from hashlib import sha256

import pytest

from orderlake.llm import conversation_trie
from orderlake.llm.queries import shared_openings, with_end_digests
from tests.llm.rows import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, each from its members directly."""
    members: dict[tuple, list[int]] = {}
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    out = set()
    for path, own in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        has_child = {p[:-1] for p in members if p}
        ends = ",".join(str(i) for i in own if len(conversations[i]) == len(path))
        out.add((
            own[0], len(path), members[path[:-1]][0] if path else None, len(own),
            sum(len(p) == len(path) + 1 for p in subtree), sum(p not in has_child for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p), sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("per_shard", [1, 3, 1000])
def test_trie_equals_a_plain_one(spark, per_shard):
    rng = random.Random(per_shard)
    # Made-up chat turns; few distinct ones, so that openings are shared.
    conversations = {
        i: [(rng.choice("ua"), rng.choice(["x", "é😀", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in rng.sample(range(-50, 500), 40)
    }
    conversations |= {1000 + i: [("user", "hot"), ("assistant", "same")] for i in range(20)} | {7000: [("user", "hot")] * 300}
    rows = [(i, t, r, x) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "node", "shard", "first", "content", "depth")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = with_end_digests(*conversation_trie.prefix_trie(turns, ids, per_shard)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (2, 6, "", ""), (None, 1, "user", "x")]
    got = shared_openings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (3,), (None,)], "conv_id long")).collect()
    assert set(map(tuple, got)) == plain_trie({1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")], 3: []})
    assert not any(df.count() for df in conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)))
