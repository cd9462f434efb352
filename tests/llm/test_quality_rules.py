import random
import re

import numpy as np

from orderlake.llm import quality_rules as quality
from tests.llm.rows import by_id, documents, with_clashing_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_match_the_definition(spark):
    rng = random.Random(1)
    texts = {i: rng.choice([" ", "\n", "\t ", "\x0b"]).join(rng.choices(["a", "b", "c#", "é|", "dd\n", "<e>"], k=n)) for i, n in enumerate([*range(60), 300])}
    texts |= {100: None, 101: "", 102: " \n ", 103: "a b c d e " * 40, 104: "漢 字 x\n漢 字 x", 105: "x\n\nx\n x\nx"}
    docs = with_clashing_columns(documents(spark, texts), "words", "lines", "n_words", "kept")
    found = by_id(quality.judge(docs, []))
    for i, text in texts.items():
        counts = plain_counts(text)
        assert tuple(found[i][c] for c in quality.COUNTS) == counts, text
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert (found[i]["base_failed"], found[i]["kept"]) == (failed, not failed)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def test_rules_reject_unseen_junk_and_keep_clean_texts(spark):
    rng = random.Random(4)
    junk = lambda: " ".join(w + "***" for w in prose(rng, 60).split()) if rng.random() < 0.5 else prose(rng, 60).upper() + "!!"
    texts = {i: junk() if i % 5 == 0 else prose(rng, rng.randint(20, 200)) for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 5 != 0), None) for i in range(300)] + [(None, 0, 1), (5, None, 1)], "doc_id long, quality int, text string")
    docs = documents(spark, texts)
    rules = quality.learn(docs, labels)
    assert 1 <= len(rules) <= quality.MAX_RULES
    kept = {i for i, r in by_id(quality.judge(docs, rules)).items() if r["kept"]}
    clean = {i for i in texts if i % 5}
    assert kept <= clean and len(kept) >= 0.98 * len(clean)
    left = quality.without_rejected(with_clashing_columns(docs, "kept"), rules)
    assert left.columns == [*docs.columns, "kept"] and {r["doc_id"] for r in left.collect()} == kept


def test_no_labels_no_rules(spark):
    docs = documents(spark, {1: "a b", None: None})
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.learn(docs, none) == []
    assert quality.judge(documents(spark, {}), []).count() == 0
    assert quality.judge(docs, []).count() == 2
    assert quality.cover({f: np.ones(9) for f in quality.FEATURES}, np.arange(9) % 2 == 0) == []
