"""Benchmark decontamination: passages of a training corpus that repeat
benchmark items.

Windows as long as an item are fingerprinted with SimHash, looked up in an
index of the items' fingerprints, and verified by the weighted similarity of
their word shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.llm.text import SHINGLE_WORDS, let, shingle_hashes, total, words

MIN_SIMILARITY = 0.8
# Fingerprints of passages with the least accepted similarity differ in about
# 10 of 64 bits; more than this many differ in less than one case of a thousand.
RADIUS = 19
BITS = 64


def _shingles(text: Column) -> Column:
    return shingle_hashes(words(F.lower(text)), SHINGLE_WORDS)


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint of an array of hashes: a bit is 1 if it is set in
    over half of them, repeats counted."""
    bit = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
        lambda x, b: x.bitwiseOR(F.when(2 * bit(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)),
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles, each weighted by how often it occurs."""
    times = lambda h, x: F.size(F.filter(h, lambda y: y == x))
    shared = let(a, lambda p: let(b, lambda q: total(
        F.transform(F.array_intersect(p, q), lambda x: F.least(times(p, x), times(q, x)))
    )))
    return shared / F.greatest(F.size(a) + F.size(b) - shared, F.lit(1))


def _blocks(print_: Column, radius: int) -> list[Column]:
    """The fingerprint in one block more than ``radius``: two fingerprints
    within the radius have at least one block in common."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    return [print_.bitwiseAND(F.lit(signed((1 << b) - (1 << a))).cast("long")) for a, b in zip(edges, edges[1:])]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """``doc_id, item_id, start, n_words, similarity`` for each item of
    ``benchmark (item_id, text)`` that a text of ``docs (doc_id, text)``
    repeats: the most similar window, the first of equals.

    Words are runs between white space, in lower case; ``start`` counts them
    from 0.  Shingles have five words, so items and texts with fewer, NULL and
    empty ones match nothing, nor do rows without an id.  Repeated rows give one
    match; of several items with one id, the most similar counts.  Other columns are
    ignored.

    A text is compared only with items of which it has a rare shingle, and
    there only windows that have one of the item's shingles in its place are
    fingerprinted.
    """
    items = stored(
        benchmark.where("item_id IS NOT NULL").select("item_id", _shingles(F.col("text")).alias("item")).where(F.size("item") > 0)
        .select("item_id", "item", F.size("item").alias("length"), simhash(F.col("item")).alias("item_print"), F.xxhash64("item_id", "item").alias("key"))
        .dropDuplicates(["key"]),
        "benchmark-items",
    )
    shingles = stored(items.select("key", "length", F.posexplode("item").alias("offset", "shingle")), "benchmark-shingles")
    pairs = stored(_sharing_rare_shingle(docs, shingles, min_similarity), "benchmark-pairs")
    # Ids alone are often small enough to send to the texts; then only the texts
    # that have a pair move.
    hit = docs.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    starts = (
        hit.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("at", "shingle")).join(pairs, "doc_id")
        .join(shingles, ["key", "shingle"])
        .select("doc_id", F.struct((F.col("at") - F.col("offset")).alias("start"), "length", "key").alias("place"))
    )
    windows = (
        hit.join(starts.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "doc_id")
        .select("doc_id", _shingles(F.col("text")).alias("all"), "places")
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
            F.greatest(p["start"], F.lit(0)).alias("start"), p["key"].alias("key"),
            F.slice("all", F.greatest(p["start"], F.lit(0)) + 1, p["length"] + F.least(p["start"], F.lit(0))).alias("window"),
        ))).alias("w"))
        .select("doc_id", "w.*").withColumn("print", simhash(F.col("window")))
    )
    blocks = lambda name: F.array(*_blocks(F.col(name), radius))
    looked_up = windows.select("*", F.posexplode(blocks("print")).alias("block", "value"))
    filed = items.select("*", F.posexplode(blocks("item_print")).alias("block", "value"))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    first_common = reduce(
        lambda rest, x: F.when(x[1] == 0, x[0]).otherwise(rest), reversed(list(enumerate(_blocks(differing, radius)))), F.lit(-1)
    )
    candidates = looked_up.join(filed, ["key", "block", "value"]).where(
        (F.bit_count(differing) <= radius) & (F.col("block") == first_common)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length")).alias("best")
    return (
        candidates.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
        .where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"),
                (F.col("best.length") + (SHINGLE_WORDS - 1)).alias("n_words"), "best.similarity")
    )


def _sharing_rare_shingle(docs: DataFrame, shingles: DataFrame, min_similarity: float) -> DataFrame:
    """``(doc_id, key)`` of all texts that may repeat an item.

    A similar window holds at least the share ``min_similarity`` of an item's
    ``length`` shingles.  So it has one of any choice of one more than it may
    lack; chosen are those that the fewest items have, which keeps phrases that
    many items share out of the search."""
    items_with = shingles.groupBy("shingle").agg(F.count_distinct("key").alias("items"))
    rarest = F.row_number().over(Window.partitionBy("key").orderBy("items", "offset"))
    may_lack = F.col("length") - F.ceil(F.col("length") * min_similarity - 1e-9)
    chosen = shingles.join(items_with, "shingle").withColumn("rank", rarest).where(F.col("rank") <= may_lack + 1)
    held = docs.select("doc_id", F.explode(F.array_distinct(_shingles(F.col("text")))).alias("shingle"))
    return held.join(chosen.select("key", "shingle").distinct(), "shingle").select("doc_id", "key").distinct()


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no item of
    ``benchmark``."""
    found = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
