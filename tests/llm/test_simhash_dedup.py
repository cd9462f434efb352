import random

import numpy as np
import xxhash

from orderlake.llm import simhash_dedup as dedup
from orderlake.llm.components import connected_components
from tests.llm.rows import by_id, documents, with_clashing_columns


def plain_fingerprint(text):
    """The definition, bit by bit."""
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    """Smallest id reachable over pairs that differ in few bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def made_up_texts(n=120):
    rng = random.Random(3)
    vocabulary = ["Ab", "cÉ", "d", "eF", "ßg", "hi j", "k.", "l", "m", "no"]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 30, 300]))) for _ in range(n)]
    near = [t + " zz" for t in base if len(t) > 400]
    return dict(enumerate([None, "", " \n\t", *base, *near, *base[:20]]))


def test_matches_the_definition_on_odd_texts(spark):
    texts = made_up_texts()
    docs = with_clashing_columns(documents(spark, texts), "fingerprint", "node", "component_id")
    found = by_id(dedup.near_duplicates(docs))
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(prints)
    kept = by_id(dedup.one_of_each_group(docs))
    assert set(kept) == set(plain_groups(prints).values())
    assert dedup.one_of_each_group(docs).columns == docs.columns


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert dedup.near_duplicates(documents(spark, {})).count() == 0
    rows = dedup.near_duplicates(documents(spark, [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "x y")])).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in rows) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")
    ]


def test_search_plan_finds_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 3000, np.int64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    for n in (3000, 10**6, 10**11):
        for distance in (0, 1, 2, 3, 5):
            plan = dedup.search_plan(n, bits.T @ bits * (n / 3000), distance)
            assert sorted(b for part, _ in plan for b in part) == list(range(64))
            assert sum(t for _, t in plan) == distance - len(plan) + 1
            for _ in range(200):
                flipped = set(rng.choice(64, distance, replace=False).tolist())
                assert any(len(flipped & set(part)) <= t for part, t in plan)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (300, 299), (299, 300)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}
