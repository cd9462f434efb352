"""Near-duplicate documents by SimHash fingerprints and a generalised
pigeonhole search.

A document's fingerprint has 64 bits; a bit is 1 if it is set in over half of
the hashes of the document's word shingles.  Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits, and linked documents
form a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles hashed at a time: bounds the memory that one very long text needs.
CHUNK = 100_000
# Number of parts the fingerprint may be divided into by the search plan.
PARTS = (1, 2, 3, 4)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, A-Z in lower case; 0 if it has no word.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else iter([b" ".join(words)])
    ones, n = np.zeros(BITS, np.int64), 0
    while True:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, CHUNK), repeat(HASH_SEED)), np.uint64)
        if not len(hashes):
            break
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a
    signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, size) for t in batch], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs (doc_id, text)``: ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the document's group, itself included.

    Texts that are NULL, empty or without a word have fingerprint zero and are
    linked like any others.  Repeated rows come back repeated.  A document
    whose ``doc_id`` is NULL belongs to its group but does not name it.  An
    empty table gives an empty result.  Other columns are ignored.

    Equal fingerprints are reduced to one node before the search, so a third
    of all rows being copies of one text costs one row there.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    nodes = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "fingerprint-nodes"
    )
    groups = connected_components(_links(nodes, max_bits))
    moved = nodes.join(groups, "node").where("component <> node").select("fingerprint", "component")
    roots = nodes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(roots, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their group, with all their
    columns; rows without a ``doc_id`` stay."""
    dropped = near_duplicates(docs, size, max_bits).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in at most
    ``max_bits`` bits, each pair once.

    If the bits fall into parts with thresholds that sum to ``max_bits`` minus
    the number of parts plus one, any such pair is within the threshold of at
    least one part.  Each fingerprint is filed under its value of every part
    and looked up under all values within that part's threshold.
    """
    plan = search_plan(*_bit_statistics(nodes), max_bits)
    looked_up, filed = [], []
    for number, (bits, threshold) in enumerate(plan):
        if threshold < 0:
            continue
        mask = _signed(sum(1 << b for b in bits))
        flips = [_signed(sum(1 << b for b in c)) for k in range(threshold + 1) for c in combinations(bits, k)]
        value = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        filed.append(_entry(number, value))
        looked_up.append(_near_entries(number, value, flips))
    left = nodes.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.concat(*looked_up)))
    right = nodes.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*filed)))
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return left.join(
        right, (left["part"] == right["part"]) & (left["value"] == right["value"]) & (F.col("a") > F.col("b")) & near
    ).select("a", "b")


def _entry(part: int, value: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), value.alias("value"))


def _near_entries(part: int, value: Column, flips: list[int]) -> Column:
    """An entry for each way to flip bits of ``value``."""
    return F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), lambda flip: _entry(part, value.bitwiseXOR(flip)))


def _bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have each pair of bits set.

    All fingerprints are counted, in their tasks; 64 x 64 sums come back.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64)
            bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"i": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = nodes.select("fingerprint").mapInPandas(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n"))
    values = np.zeros(BITS * BITS + 1)
    for i, n in sums.collect():
        values[i] = n
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def search_plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint as ``(bits, threshold)``; a part with threshold
    -1 is not searched.

    Correlated bits are put into the same part, so that each part's values say
    something that the others do not.  For each number of parts, dynamic
    programming gives every part the threshold with the least estimated work:
    look-ups plus the candidates that they return.  The cheapest plan wins.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    same = share**2 + (1 - share) ** 2
    best: tuple[float, list] = (math.inf, [])
    for parts in PARTS:
        if parts > max_bits + 1:
            break
        groups = _correlated_groups(correlation, parts)
        costs = [_costs(n, [same[b] for b in bits], max_bits) for bits in groups]
        # reached[s]: least work of the parts so far whose thresholds sum to s.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (work, chosen) in reached.items():
                for threshold, more in cost.items():
                    option = (work + more, [*chosen, threshold])
                    step[s + threshold] = min(step.get(s + threshold, (math.inf, [])), option)
            reached = step
        work, thresholds = reached[max_bits - parts + 1]
        best = min(best, (work, list(zip(groups, thresholds))))
    return best[1]


def _correlated_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, each grown from a
    free bit by adding the bit most correlated with the group."""
    free, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) / k:
            group.append(free.pop(int(np.argmax(correlation[np.ix_(group, free)].sum(0)))))
        groups.append(sorted(group))
    return groups


def _costs(n: int, same: list[float], max_bits: int) -> dict[int, float]:
    """Estimated work of a part for each threshold: -1 costs nothing."""
    within = np.array([1.0] + [0.0] * max_bits)  # chance of 0, 1, ... differing bits
    for p in same:
        within = within * p + np.append(0.0, within[:-1]) * (1 - p)
    costs, probes = {-1: 0.0}, 0
    for threshold in range(max_bits + 1):
        probes += math.comb(len(same), threshold)
        costs[threshold] = n * probes + n * n / 2 * float(within[: threshold + 1].sum())
    return costs


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x
