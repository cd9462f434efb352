import random
from collections import Counter

from pyspark.sql import functions as F

from orderlake.llm import decontamination as decon
from tests.llm.rows import documents, with_clashing_columns


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def similarity(a, b):
    a, b = Counter(shingles(a)), Counter(shingles(b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_finds_planted_items_and_nothing_else(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijk", k=rng.randint(2, 7)))
    prose = lambda n: [word() for _ in range(n)]
    items = {i: prose(rng.randint(12, 80)) for i in range(30)}
    items[30] = ["again", "and"] * 20
    texts, expected = {}, set()
    for d in range(120):
        words = prose(rng.randint(0, 150))
        if d % 3 == 0:
            item = rng.randrange(31)
            passage = [w.upper() for w in items[item]]
            if d % 2 and len(passage) > 50:
                passage[rng.randrange(len(passage))] = "changed"
            if similarity([w.lower() for w in passage], items[item]) >= 0.8:
                expected.add((d, item))
            words = words + passage + prose(20)
        texts[d] = "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
    for d in range(200, 230):  # half of an item is no copy of it
        texts[d] = " ".join(items[d - 200][: len(items[d - 200]) // 2] + prose(30))
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in items.items()] + [(None, "a b c d e f", ""), (90, None, ""), (91, "too short", "")],
                                      "item_id long, text string, item string")
    docs = with_clashing_columns(documents(spark, texts), "item_id", "length", "start", "window")
    found = decon.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    for r in found:
        window = texts[r["doc_id"]].lower().split()[r["start"] : r["start"] + r["n_words"]]
        assert abs(similarity(window, items[r["item_id"]]) - r["similarity"]) < 1e-9
    clean = decon.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {d for d, _ in expected}


def test_odd_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    odd = documents(spark, [(1, None), (2, ""), (3, "a b"), (4, "a b c d e f g"), (4, "a b c d e f g"), (None, "a b c d e f g")])
    assert decon.without_contaminated(documents(spark, {}), benchmark).count() == 0
    assert sorted(r["doc_id"] for r in decon.contaminated(odd, benchmark).collect() if r["doc_id"]) == [4]
    assert decon.without_contaminated(odd, benchmark.where("false")).count() == 6


def test_phrases_that_many_items_share(spark):
    """Made-up questions that all begin alike: each text matches its own item,
    also where two items have one id, and a text of the phrase alone none."""
    opening = "read the passage below and choose the answer that fits best"
    question = lambda i: f"{opening} " + " ".join(f"w{i}x{k}" for k in range(25))
    items = [(i, question(i)) for i in range(40)] + [(7, question(1007)), (7, question(7))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {i: f"{i} before it {question(i)} and after" for i in (3, 7, 39, 1007)} | {5000: f"{opening} " * 5}
    found = decon.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["similarity"]) for r in found) == [(3, 3, 3, 1), (7, 7, 3, 1), (39, 39, 3, 1), (1007, 7, 3, 1)]


def test_simhash_bits(spark):
    rng = random.Random(2)
    rows = [([rng.randrange(-(2**63), 2**63) for _ in range(n)],) for n in (1, 2, 3, 40)]
    for r in spark.createDataFrame(rows, "h array<long>").withColumn("p", decon.simhash(F.col("h"))).collect():
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in r["h"]) > len(r["h"]))
        assert r["p"] % 2**64 == expected
