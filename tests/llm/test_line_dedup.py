import random

from pyspark.sql import functions as F

from orderlake.llm import line_dedup as dedup
from tests.llm.rows import by_id, documents, with_clashing_columns


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        i = rng.randrange(len(line))
        rng.choice([lambda: line.insert(i, "x"), lambda: line.pop(i), lambda: line.__setitem__(i, "é")])()
    return "".join(line)


def corpus(rng):
    base = ["".join(rng.choices("abcdefg hijklé", k=rng.randint(1, 60))) for _ in range(40)]
    pool = base + [edited(rng, x, rng.choice([1, 1, 2, 3])) for x in base * 3 if len(x) > 4]
    return {i: "\n".join(rng.choices([*pool, "", "  "], k=rng.randint(0, 6))) for i in range(150)}


def plain_removed(texts, edits, shortest):
    first = {}
    lines = [(i, k, x) for i, t in sorted(texts.items()) for k, x in enumerate((t or "").split("\n")) if x.strip()]
    for i, k, x in lines:
        first.setdefault(x, (i, k))
    late = {x for x in first for y in first if first[y] < first[x] and min(len(x), len(y)) >= shortest and distance(x, y) <= edits}
    out = {}
    for i, k, x in lines:
        if x in late or first[x] != (i, k):
            out.setdefault(i, []).append(k)
    return out


def test_matches_all_pairs(spark):
    for edits in (0, 1, 2):
        texts = corpus(random.Random(edits))
        docs = with_clashing_columns(documents(spark, texts), "line", "at", "id", "removed", "row")
        found = {i: r["removed"] for i, r in by_id(dedup.repeated_lines(docs, edits, 10)).items()}
        assert found == plain_removed(texts, edits, 10)
    cleaned = dedup.without_repeated_lines(docs, edits, 10)
    assert cleaned.columns == docs.columns
    for i, r in by_id(cleaned).items():
        assert r["text"] == "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in found.get(i, [])) and r["source"] == "a"


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(4)
    texts, expected = {}, set()
    for shortest, edits in dedup.bands(None, dedup.MIN_CHARACTERS)[:10]:
        for more in (0, 0, 1):
            for length in (shortest + 2 * edits, int(shortest * 1.4)):
                line = "".join(rng.choices("abcdefghijklmnop ", k=length))
                changed = edited(rng, line, edits + more)
                allowed = max(k for n, k in dedup.bands(None, dedup.MIN_CHARACTERS) if n <= min(len(line), len(changed)))
                texts |= {len(texts): line, len(texts) + 1: changed}
                if distance(line, changed) <= allowed:
                    expected.add(len(texts) - 1)
    sentence = "the committee met in the town hall and agreed to publish its yearly report on {} before the end of the month of May"
    texts |= {9000: sentence.format("roads"), 9001: sentence.format("rail")}
    assert set(by_id(dedup.repeated_lines(documents(spark, texts)))) == expected | {9001}


def test_pieces_meet_after_any_allowed_move():
    for reach in range(30):
        marks = dedup._marks(reach)
        assert {a - b for a in marks for b in marks if a >= b} == set(range(reach + 1))


def test_pieces_are_filed_in_parts(spark):
    lines = [(i, 0, c * n, n) for i, (c, n) in enumerate([("ab", 150), ("é", 150), ("a", 46)])]
    table = spark.createDataFrame([(i, at, x, len(x)) for i, at, x, _ in lines], "doc_id long, at int, line string, length int")
    bands = dedup.bands(None, dedup.MIN_CHARACTERS)
    parts = [{r["key"] for r in dedup._piece_keys(table, bands, part).collect()} for part in range(dedup.PARTS)]
    assert dedup.PARTS > 1 and all(parts)
    assert sum(map(len, parts)) == len(set().union(*parts))


def test_letters_tell_lines_apart_but_no_variants(spark):
    rng = random.Random(3)
    line = lambda n: "".join(rng.choices(dedup.LETTERS + "é", k=n))
    pairs = []
    for _ in range(400):
        text = line(rng.randint(60, 90))
        pairs.append((text, edited(rng, text, rng.randint(0, 6))))
    # The same letters in another order: only the windows differ.
    pairs.append(("a" * 30 + "e" * 30, "e" * 30 + "a" * 30))
    pairs.append(("t" * 60, "t" * 50 + "." * 4 + "k" * 3 + "W" * 3))
    letters = lambda c: dedup.line_letters(F.col(c), F.lit(27))
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", letters("a").alias("x"), letters("b").alias("y"))
    found = table.select("a", "b", dedup.alike(F.col("x"), F.col("y"), F.lit(5)).alias("alike")).collect()
    assert all(r["alike"] for r in found if distance(r["a"], r["b"]) <= 5)
    assert [r["alike"] for r in found[-2:]] == [False, False]


def test_edit_distance_on_random_pairs(spark):
    rng = random.Random(9)
    pairs = [("".join(rng.choices("abé", k=rng.randint(0, 9))), "".join(rng.choices("abé", k=rng.randint(0, 9)))) for _ in range(1500)]
    table = spark.createDataFrame(pairs, "a string, b string")
    for edits in (0, 1, 2, 4):
        for r in table.withColumn("near", dedup.within_edits(F.col("a"), F.col("b"), edits)).collect():
            assert r["near"] == (distance(r["a"], r["b"]) <= edits), (r, edits)


def test_odd_tables(spark):
    assert dedup.without_repeated_lines(documents(spark, {})).count() == 0
    long = "a line that is long enough to compare"
    rows = [(1, None), (2, ""), (3, long), (3, long), (4, long + "!"), (None, long), (5, "x" * 200_000), (6, "x" * 199_999 + "y")]
    kept = sorted((str(r["doc_id"]), (r["text"] or "")[:5]) for r in dedup.without_repeated_lines(documents(spark, rows)).collect())
    assert len(kept) == len(rows)
    assert ("4", "") in kept and ("6", "") in kept and ("5", "xxxxx") in kept
