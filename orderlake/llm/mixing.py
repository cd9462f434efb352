"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a number of words to contribute.  Whole copies of its
documents are taken first; the rest is a sample in which every document has
the same chance, drawn so that the sampled words and the number of sampled
documents both come out at their expected totals.  At most two documents of a
source are left over in the end; they give the words still missing, each a part
of its text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.llm.text import words

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
# Documents that one step of the sampling handles together.
BLOCK = 2_000


def targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS,
            total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES) -> dict[str | None, float]:
    """Words to take from each ``(source, size)``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``total_share`` of all words by them.  No source gives more than
    ``max_copies`` times its size; what it can't give is shared by the others.
    """
    order = sorted(sizes, key=lambda x: (x[0] is None, (x[0] or "").encode()))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(order)}
    most = {s: max_copies * n for s, n in order}
    left, out, free = total_share * sum(n for _, n in order), {}, list(weight)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most[s]]
        if not full:
            return out | {s: weight[s] * unit for s in free}
        for s in full:
            out[s] = most[s]
            left -= most[s]
            free.remove(s)
    return out


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
        max_copies: float = MAX_COPIES) -> DataFrame:
    """How many words of each row of ``docs (doc_id, text, source)`` the mix
    takes: ``doc_id, source, size, source_size, target, taken``.

    ``size`` is the number of words in the text (NULL: 0), ``taken`` a whole
    multiple of it, but for up to two documents of a source that are taken in
    part.  A NULL source is a source of its own.  Repeated rows are
    drawn one by one.  Reruns give the same mix.  An empty table gives an empty
    result.  Other columns are ignored.

    One number for each source passes through the driver: a mixture names its
    sources, so they are few.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    goal = targets([(r["source"], r["size"]) for r in sources], weights, total_share, max_copies)
    spark = docs.sparkSession
    per_source = spark.createDataFrame(
        [(r["source"], r["size"], r["n"], float(goal[r["source"]])) for r in sources],
        "name string, source_size long, n long, target double",
    )
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sized.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("copies", F.floor(copies + 1e-12))
        .withColumn("chance", F.greatest(copies - F.col("copies"), F.lit(0.0)))
    )
    drawn = draw_balanced(units, max((r["n"] for r in sources), default=0))
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target",
        F.round(F.col("size") * (F.col("copies") + F.col("chance"))).cast("long").alias("taken"),
    )


def draw_balanced(units: DataFrame, largest: int) -> DataFrame:
    """``units`` with ``chance`` moved to 0 or 1 for all but two of each
    ``source``, balanced within it.

    ``units`` has ``doc_id``, ``source``, ``size``, ``n`` (rows of the source)
    and ``chance``.  Each source is divided into blocks; a block settles all
    but two of its documents, and those meet in the blocks of the next step,
    until one block of each source is left.
    """
    settled, open_units, rows, largest = None, units, F.col("n"), max(largest, 1)
    while True:
        blocks = F.ceil(rows / F.lit(BLOCK))
        last = largest <= BLOCK
        flown = stored(
            open_units.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
            .groupBy("source", "block").applyInPandas(_settle, _with_block(units)).drop("block"),
            "mix-draw",
        )
        if last:
            return flown if settled is None else settled.union(flown)
        done = flown.where("chance IN (0, 1)")
        settled = done if settled is None else settled.union(done)
        open_units, rows, largest = flown.where("chance NOT IN (0, 1)"), 2 * blocks, 2 * math.ceil(largest / BLOCK)


def _with_block(units: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in units.schema) + ", block long"


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Settle all but two of a block's documents."""
    block = block.sort_values(["size", "doc_id"], ignore_index=True)
    seed = np.random.default_rng([len(block), int(block["size"].sum()) & 0xFFFFFFFF, int(block["block"].iloc[0])])
    return block.assign(chance=flight(block["size"].tolist(), block["chance"].tolist(), seed))


def flight(sizes: list[int], chances: list[float], random: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1 in random steps that keep each one's expectation,
    the sum of the chances, and the sum of chance times size.

    Three open documents always leave one direction free of both sums; a step
    along it ends where one of them is settled.  The last two have none and stay
    open.
    """
    chances, hand = list(chances), []
    draws = iter(random.random(len(chances) + 3).tolist())

    def step(members: list[int], along: list[float]) -> None:
        up = min((1 - chances[i] if u > 0 else chances[i]) / abs(u) for i, u in zip(members, along) if u)
        down = min((chances[i] if u > 0 else 1 - chances[i]) / abs(u) for i, u in zip(members, along) if u)
        move = up if next(draws) * (up + down) < down else -down
        for i, u in zip(members, along):
            x = chances[i] + move * u
            chances[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x

    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            hand.append(i)
        if len(hand) == 3:
            a, b, c = (sizes[k] for k in hand)
            scale = max(a, b, c) - min(a, b, c)
            step(hand, [(b - c) / scale, (c - a) / scale, (a - b) / scale] if scale else [1.0, -1.0, 0.0])
            hand = [k for k in hand if 0 < chances[k] < 1]
    return chances
