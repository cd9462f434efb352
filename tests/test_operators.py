"""Operators checked against brute-force Python on small rows, including a
group holding most of the rows and NULL keys."""

import random

from pyspark.sql import functions as F

from orderlake.operators.latest import latest_per_key
from orderlake.operators.numbering import number_within
from orderlake.operators.scan import prior_max
from orderlake.operators.sketches import heavy_hitters
from orderlake.operators.weights import expand, key_counts


def test_number_within_matches_sequential_numbering(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 4), rnd.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "p int, src bigint, i int").repartition(6)
    start = spark.createDataFrame([(0, 100), (2, 7)], "p int, _start bigint")
    got = {(r.p, r.src, r.i): r.offset for r in number_within(df, "p", ["src", "i"], start).collect()}
    expected = {}
    for p in sorted({r[0] for r in rows}):
        base = {0: 100, 2: 7}.get(p, 0)
        for n, r in enumerate(sorted((r for r in rows if r[0] == p), key=lambda r: (r[1], r[2]))):
            expected[r] = base + n
    assert got == expected


def test_prior_max_matches_running_maximum(spark):
    rnd = random.Random(3)
    rows = [("t", p, o, rnd.randint(0, 1000)) for p in range(2) for o in range(0, 500)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v int")
    got = {(r.partition, r.offset): r.m for r in prior_max(df, ["topic", "partition"], "offset", "v", "m", chunk=37).collect()}
    for p in range(2):
        best = None
        for o in range(500):
            assert got[(p, o)] == best
            v = rows[p * 500 + o][3]
            best = v if best is None else max(best, v)


def test_latest_per_key_keeps_null_values_and_breaks_ties_by_partition(spark):
    rows = [("a", "X", 5, 0), ("a", None, 9, 0), ("a", "Y", 9, 1), ("b", "Z", 1, 0), (None, "Q", 99, 0)]
    df = spark.createDataFrame(rows, "k string, s string, offset bigint, partition int")
    got = {r.k: (r.s, r.n) for r in latest_per_key(df, "k", ["s"], count_as="n").collect()}
    assert got == {"a": ("Y", 3), "b": ("Z", 1)}


def test_weights_expand_to_the_same_multiset(spark):
    rows = [("o1", "A"), ("o1", "A"), ("o1", None), ("o2", "B"), (None, "C")]
    df = spark.createDataFrame(rows, "orderID string, status string")
    counted = key_counts(df, ["orderID", "status"])
    got = sorted(map(tuple, expand(counted).collect()), key=str)
    assert got == sorted([r for r in rows if r[0] is not None], key=str)


def test_heavy_hitters_exact_on_skewed_keys(spark):
    rows = [("hot",)] * 700 + [(f"k{i}",) for i in range(300)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "p string")
    got = {r.p: r.c for r in heavy_hitters(df, "p", 0.02, "c").collect()}
    assert got == {"hot": 700.0}
