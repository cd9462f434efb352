"""Trie of the openings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Conversations are divided into shards.  In each, an index
says for every turn at every position which conversations have it there, one bit
for each conversation.  Going down from the root, a node's bits and those of a
turn at the next position give a child and its members.  Nodes of all shards are
then merged by a digest of their turns.

What a node's whole subtree holds is summed in the shards too: every node counts
in one shard only, the one with its smallest member, which is a member of all
nodes above it as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

# A shard is full with so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 1_000, 100_000

SHARD_NODES = (
    "shard long, place int, last int, parent int, node binary, depth long, characters long, members long, "
    "conv_id long, ends array<long>"
)
Conversation = tuple[int, list[bytes], list[int]]


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, per_shard: int = SHARD_CONVERSATIONS
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns (conv_id, turn, role, text)``, and
    which conversations end where.

    Nodes: ``node`` (its identity), ``depth`` (number of turns, 0 at the root),
    ``conv_id`` (smallest member), ``parent_conv_id`` (that of its parent; root:
    NULL), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    below it, itself included) and ``saved_tokens`` (characters that need not be
    processed again if every node of its subtree is processed once).  The text
    of a node is turn number ``depth`` of its ``conv_id``.

    Ends: ``node, shard, ids`` with the members that have no further turn, in
    lists of bounded length: ascending, and in the order of ``shard``.

    Turns are ordered by ``turn``, NULL first; those with equal numbers by a
    digest.  A NULL role or text counts as empty.  Repeated rows are turns of
    their own.  ``conversations (conv_id)`` adds conversations that may have no
    turn.  Rows without a ``conv_id`` take no part.  Without any conversation,
    both results are empty.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), content.alias("content"), F.char_length(text).alias("characters"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None), F.lit(None), F.lit(0)))
    rows = stored(rows.where("conv_id IS NOT NULL"), "conversation-turns")
    shards = stored(
        rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content").mapInPandas(
            lambda batches: _shards(batches, per_shard), SHARD_NODES
        ),
        "conversation-shards",
    )
    merged = shards.groupBy("node").agg(
        F.sum("members").alias("n_convs"), F.min("conv_id").alias("first"),
        (F.sum("members") == F.sum(F.coalesce(F.size("ends"), F.lit(0)))).alias("childless"),
    )
    known = shards.drop("ends", "members").join(merged, "node")
    summed = known.groupBy("shard").applyInPandas(
        _subtrees, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    )
    same = ["depth", "conv_id", "parent_conv_id", "n_convs"]
    nodes = summed.groupBy("node").agg(
        *[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    return nodes, shards.where("ends IS NOT NULL").select("node", "shard", F.col("ends").alias("ids"))


def _shards(batches: Iterator[pd.DataFrame], per_shard: int) -> Iterator[pd.DataFrame]:
    """Cut a stream of turns, sorted by conversation, into shards."""
    shard: list[Conversation] = []
    turns = 0
    for batch in batches:
        for conv_id, content, characters in zip(batch["conv_id"].tolist(), batch["content"], batch["characters"].tolist()):
            if not shard or shard[-1][0] != conv_id:
                if len(shard) >= per_shard or turns >= SHARD_TURNS:
                    yield shard_nodes(shard)
                    shard, turns = [], 0
                shard.append((conv_id, [], []))
            if content is not None:
                shard[-1][1].append(content)
                shard[-1][2].append(characters)
                turns += 1
    if shard:
        yield shard_nodes(shard)


def shard_nodes(conversations: list[Conversation]) -> pd.DataFrame:
    """The trie of one shard, parents before their children; ``last`` is the
    place after a node's subtree."""
    having: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, (_, contents, _) in enumerate(conversations):
        bit = 1 << i
        for position, content in enumerate(contents):
            having[position, content] = having.get((position, content), 0) | bit
        ending[len(contents)] = ending.get(len(contents), 0) | bit

    rows = []
    below = [((1 << len(conversations)) - 1, 0, -1, b"", 0)]
    while below:
        members, depth, parent, node, characters = below.pop()
        place, ends = len(rows), members & ending.get(depth, 0)
        ids = [conversations[i][0] for i in _places(ends)] if ends else None
        rows.append([conversations[0][0], place, 0, parent, node, depth, characters, members.bit_count(), conversations[_lowest(members)][0], ids])
        left = members ^ ends
        while left:
            one = _lowest(left)
            content = conversations[one][1][depth]
            child = members & having[depth, content]
            below.append((child, depth + 1, place, blake2b(node + content, digest_size=16).digest(), conversations[one][2][depth]))
            left &= ~child
    size = [1] * len(rows)
    for place in range(len(rows) - 1, 0, -1):
        size[rows[place][3]] += size[place]
    for place, row in enumerate(rows):
        row[2] = place + size[place]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SHARD_NODES.split(", ")])


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _subtrees(shard: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to the sums of its nodes."""
    shard = shard.sort_values("place", ignore_index=True)
    own = (shard["conv_id"] == shard["first"]).to_numpy()
    parent, first = shard["parent"].to_numpy(), shard["first"]
    below = lambda x: (total := np.concatenate([[0], np.cumsum(x)]))[shard["last"]] - total[shard["place"]]
    return pd.DataFrame({
        "node": shard["node"], "depth": shard["depth"], "conv_id": first,
        "parent_conv_id": first.take(np.maximum(parent, 0)).reset_index(drop=True).astype("Int64").where(parent >= 0),
        "n_convs": shard["n_convs"],
        "n_children": np.bincount(parent[own & (parent >= 0)], minlength=len(shard)),
        "n_leaves": below((own & shard["childless"]).astype("int64")),
        "saved_tokens": below(np.where(own, (shard["n_convs"] - 1) * shard["characters"], 0)),
    })
