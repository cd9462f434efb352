"""Removal of lines that repeat, exactly or within a few edits, across a corpus.

How many edits two lines may differ by grows with their length.  A line is cut
into one segment more than there are edits, half of them placed from its start
and half from its end.  Either from the start or from the end, some segment is
then free of edits and has no more edits before it than there are segments
before it, so it has moved by at most that many places.  Lines are filed under
pieces of each segment, taken at places chosen such that any such move brings
two of them together.  Pairs that share a piece are verified by edit distance.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.llm.text import WORD_CHARACTER, let

# Shorter lines are compared exactly: a single edit makes them another line.
MIN_CHARACTERS = 20
# Edits allowed from each length on; beyond, two more for each half as long again.
EDITS_FROM_LENGTH = {20: 1, 45: 3, 80: 5, 120: 7}
# Lengths are divided into bands, each half as long again as the one before, up
# to this length; pieces are as long as the shortest line of a band allows.
BAND_GROWTH, LAST_BAND = 1.5, 1_000_000
# The edit distance takes time with the square of the length, so longer texts
# first lose the beginning and end that they share.
LONG_TEXT = 2_000
# A key's lowest bits say how many edits its band allows.
EDIT_BITS = 8
# One edit takes at most one character away and adds another, so texts whose
# numbers of these characters differ by more in total are never a pair.
LETTERS = "etanohrisdlucmg .,fbwypvkTAOEISW"
# Codes of the numbers 0 to 7, four bits each: two codes differ in as many bits
# as the numbers are apart, counted around from 7 to 0.
COUNT_CODES, CODE_BITS = [0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], 4
# Pieces are filed in so many parts, one after the other, which bounds the disk.
PARTS = 3


def letter_counts(text: Column) -> Column:
    """How often a text has each of ``LETTERS``, as codes packed into numbers.
    Counts start again at 0 after 7, which can only bring two texts closer."""
    codes = F.lit(sum(code << CODE_BITS * n for n, code in enumerate(COUNT_CODES)))
    def code(letter: str) -> Column:
        count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(letter), F.lit("")))
        return F.call_function("shiftright", codes, count.bitwiseAND(F.lit(7)) * CODE_BITS).bitwiseAND(F.lit(15))

    size = 64 // CODE_BITS
    parts = [LETTERS[i:i + size] for i in range(0, len(LETTERS), size)]
    return F.struct(*[
        reduce(Column.bitwiseOR, [F.shiftleft(code(x), CODE_BITS * i) for i, x in enumerate(part)]).alias(f"part{n}")
        for n, part in enumerate(parts)
    ])


def line_letters(line: Column, window: Column) -> Column:
    """What ``alike`` compares: the length, and the letters of the whole line and
    of its first and last ``window`` characters."""
    return F.struct(
        F.char_length(line).alias("length"), letter_counts(line).alias("whole"),
        letter_counts(F.left(line, window)).alias("start"), letter_counts(F.right(line, window)).alias("end"),
    )


def alike(a: Column, b: Column, edits: Column) -> Column:
    """False if the letters alone say that two lines differ by more edits.

    The windows at a line's start and end must not overlap, so that no edit
    counts in both.
    """
    apart = lambda x: reduce(Column.__add__, [
        F.bit_count(a[x][f"part{n}"].bitwiseXOR(b[x][f"part{n}"])) for n in range(len(LETTERS) * CODE_BITS // 64)
    ])
    return (apart("whole") + F.abs(a["length"] - b["length"]) <= 2 * edits) & (apart("start") + apart("end") <= 2 * edits)


def within_edits(left: Column, right: Column, max_edits: int | Column) -> Column:
    """Whether two texts differ by at most ``max_edits`` insertions, deletions
    or replacements of one character."""
    limit = F.lit(max_edits) if isinstance(max_edits, int) else max_edits
    near = lambda a, b: F.call_function("levenshtein", a, b, limit) >= 0
    ends_cut = let(_without_common_start(F.struct(left.alias("a"), right.alias("b"))), lambda x: let(
        _without_common_start(F.struct(F.reverse(x["a"]).alias("a"), F.reverse(x["b"]).alias("b"))),
        lambda y: near(y["a"], y["b"]),
    ))
    return F.when(F.char_length(left) > LONG_TEXT, ends_cut).otherwise(near(left, right))


def _without_common_start(texts: Column) -> Column:
    """Two texts ``(a, b)`` without most of the beginning that they share,
    which leaves their distance as it is."""
    def cut(x: Column) -> Column:
        shorter = F.least(F.char_length(x["a"]), F.char_length(x["b"]))
        shared = F.aggregate(F.array(*[F.lit(1 << k) for k in range(24, 7, -1)]), F.lit(0), lambda done, n: F.when(
            (done + n <= shorter) & (x["a"].substr(done + 1, n) == x["b"].substr(done + 1, n)), done + n
        ).otherwise(done))
        return let(shared, lambda n: F.struct(*[x[c].substr(n + 1, F.char_length(x[c])).alias(c) for c in "ab"]))

    return let(texts, cut)


def bands(max_edits: int | None, min_characters: int) -> list[tuple[int, int]]:
    """``(shortest length, allowed edits)`` of each band of lengths.  With
    ``max_edits``, all bands allow as many."""
    edges = {min_characters}
    if max_edits is None:
        edges |= {n for n in EDITS_FROM_LENGTH if n > min_characters}
    while (last := max(edges)) < LAST_BAND:
        edges.add(int(last * BAND_GROWTH) + 1)
    out, grown = [], max(EDITS_FROM_LENGTH.values())
    for edge in sorted(edges):
        if max_edits is not None:
            out.append((edge, max_edits))
        elif edge <= max(EDITS_FROM_LENGTH):
            out.append((edge, max((k for n, k in EDITS_FROM_LENGTH.items() if n <= edge), default=1)))
        else:
            grown += 2
            out.append((edge, grown))
    return out


def _marks(reach: int) -> list[int]:
    """Few numbers from 0 to ``reach`` whose differences are all numbers up to
    ``reach``."""
    step = max(1, round((reach / 2) ** 0.5 + 0.3))
    return sorted({*range(min(step, reach + 1)), *range(2 * step - 1, reach, step), reach})


def pieces(shortest: int, edits: int) -> tuple[int, list[tuple[int, int]]]:
    """Length of a band's pieces, and ``(segment, place)`` of each.  Places
    count from 1 at the line's start and from -1 at its end.  Without edits only
    equal lines match, which takes no pieces."""
    if not edits:
        return 0, []
    halves = [(edits + 2) // 2, (edits + 1) // 2]
    size = max(0, (shortest - sum(sum(range(n)) for n in halves)) // (edits + 1))
    out = []
    for side, segments in enumerate(halves):
        start = 0
        for i in range(segments):
            out += [(2 * i + side, -(start + m + size) if side else start + m + 1) for m in _marks(i)]
            start += size + i
    return size, out


def _piece_keys(distinct: DataFrame, all_bands: list[tuple[int, int]], part: int) -> DataFrame:
    """``(key, doc_id, at)``: hashes of the pieces of each line, taken from every
    ``PARTS``-th segment from ``part`` on.  A line just above a band is filed
    there too, as it may be a variant of a line inside."""
    table = []
    for number, (shortest, edits) in enumerate(all_bands):
        size, places = pieces(shortest, edits)
        end = all_bands[number + 1][0] + edits if number + 1 < len(all_bands) else (1 << 31) - 1
        table.append({"shortest": shortest, "end": end, "places": [
            {"number": number, "segment": i, "place": p, "size": size, "edits": edits} for i, p in places if i % PARTS == part
        ]})
    schema = "array<struct<shortest:int,end:int,places:array<struct<number:int,segment:int,place:int,size:int,edits:bigint>>>>"
    own = F.filter(F.from_json(F.lit(json.dumps(table)), schema), lambda b: (F.col("length") >= b["shortest"]) & (F.col("length") < b["end"]))
    # Characters of plain ASCII are bytes, whose places need no counting.
    lines = distinct.select(
        "doc_id", "at", "line", F.col("line").cast("binary").alias("bytes"), (F.octet_length("line") == F.col("length")).alias("ascii"),
        F.flatten(F.transform(own, lambda b: b["places"])).alias("places"),
    )
    piece = F.when(F.col("ascii"), F.col("bytes").substr(F.col("place"), F.col("size"))).otherwise(
        F.col("line").substr(F.col("place"), F.col("size")).cast("binary")
    )
    key = F.shiftleft(F.xxhash64("number", "segment", piece), EDIT_BITS).bitwiseOR(F.col("edits"))
    return lines.select("doc_id", "at", "line", "bytes", "ascii", F.inline("places")).select(key.alias("key"), "doc_id", "at")


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, line, id, length)`` for every line that has a word."""
    cut = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return cut.where(F.col("line").rlike(WORD_CHARACTER)).select(
        "doc_id", "at", "line", F.xxhash64("line").alias("id"), F.char_length("line").alias("length")
    )


def repeated_lines(docs: DataFrame, max_edits: int | None = None, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``(doc_id, removed)`` for the documents of ``docs (doc_id, text)`` that
    lose lines; ``removed`` holds their numbers, from 0, in order.

    Of equal lines, the first stays: the one in the document with the smallest
    ``doc_id``, and there the topmost.  A line of at least ``min_characters``
    is also removed, wherever it stands, if a line within the allowed edits
    first appeared before it.  The shorter line's length says how many are
    allowed (see ``bands``), unless ``max_edits`` does.  Lines without a word
    always stay.  NULL and empty texts lose nothing, and rows without a
    ``doc_id`` take no part.  Lines count as equal if a 64-bit hash and the
    length agree.  A ``doc_id`` is taken to name one text, though its row may be
    repeated.
    """
    lines = _lines(docs)
    distinct = stored(
        lines.groupBy("id", "length").agg(F.min(F.struct("doc_id", "at", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("id", "length", "n", "first.*"),
        "lines",
    )
    comparable = distinct.where(F.col("length") >= min_characters)
    late = _late_variants(comparable, bands(max_edits, min_characters)).withColumn("variant", F.lit(True))
    removable = distinct.select("id", "length", "n", "doc_id", "at").join(late, ["doc_id", "at"], "left").where(
        "n > 1 OR variant"
    ).select("id", "length", F.struct("doc_id", "at").alias("first"), "variant")
    kept = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.at") == F.col("at")) & F.col("variant").isNull()
    return (
        lines.select("doc_id", "at", "id", "length").join(removable, ["id", "length"]).where(~kept)
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("removed"))
    )


def _late_variants(distinct: DataFrame, all_bands: list[tuple[int, int]]) -> DataFrame:
    """``(doc_id, at)`` of first appearances of lines that have a verified
    variant which came before.

    A line goes by the place of its first appearance.  Each is compared with the
    first line under each of its keys, and only if none of those is a variant
    with the others before it whose letters are alike: a large group of variants
    is mostly settled by its first lines.
    """
    by_place = Window.partitionBy("key").orderBy("doc_id", "at")
    shared = reduce(DataFrame.union, [stored(
        _piece_keys(distinct, all_bands, part)
        .select("*", F.first(F.struct("doc_id", "at")).over(by_place).alias("leader"))
        .where("doc_id <> leader.doc_id OR at <> leader.at").distinct(),
        "shared-pieces",
    ) for part in range(PARTS)])
    edits = F.col("key").bitwiseAND(F.lit((1 << EDIT_BITS) - 1)).cast("int").alias("edits")
    shared = shared.select("*", edits)
    places = shared.select("doc_id", "at", "edits").union(shared.select("leader.*", "edits")).distinct()
    # Half of the shortest line that may differ by so many edits.
    windows = {k: n // 2 for n, k in reversed(all_bands)}
    window = F.create_map(*[F.lit(x) for item in windows.items() for x in item])[F.col("edits")]
    texts = stored(
        distinct.select("doc_id", "at", "line").join(places, ["doc_id", "at"]).withColumn("letters", line_letters(F.col("line"), window)),
        "shared-lines",
    )
    letters = texts.select("doc_id", "at", "edits", "letters")
    near = alike(F.col("a_letters"), F.col("b_letters"), F.col("edits"))
    with_leader = shared.select(
        F.col("doc_id").alias("a_doc"), F.col("at").alias("a_at"), F.col("leader.doc_id").alias("b_doc"), F.col("leader.at").alias("b_at"), "edits"
    )
    settled = stored(_verified(texts, _with_both(_most_edits(with_leader), letters).where(near)), "line-variants")
    earlier = shared.join(letters, ["doc_id", "at", "edits"])
    unsettled = earlier.join(settled, ["doc_id", "at"], "left_anti")
    named = lambda df, name: df.select("key", *[F.col(c).alias(f"{name}_{n}") for c, n in (("doc_id", "doc"), ("at", "at"), ("letters", "letters"))])
    a_later = (F.col("a_doc") > F.col("b_doc")) | ((F.col("a_doc") == F.col("b_doc")) & (F.col("a_at") > F.col("b_at")))
    near_by_key = alike(F.col("a_letters"), F.col("b_letters"), edits)
    others = named(unsettled, "a").join(named(earlier, "b"), "key").where(a_later & near_by_key).select("*", edits)
    return settled.union(_verified(texts, _most_edits(others)))


def _most_edits(found: DataFrame) -> DataFrame:
    """Each pair of lines once, with the most edits that a shared piece allows."""
    return found.groupBy("a_doc", "a_at", "b_doc", "b_at").agg(F.max("edits").alias("edits"))


def _with_both(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The last column of ``lines (doc_id, at, edits, x)`` for both lines of each
    pair, as ``a_x`` and ``b_x``."""
    for name in "ab":
        pairs = pairs.join(lines.toDF(f"{name}_doc", f"{name}_at", "edits", f"{name}_{lines.columns[-1]}"), [f"{name}_doc", f"{name}_at", "edits"])
    return pairs


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, at)`` of the lines ``a`` of ``pairs (a_doc, a_at, b_doc, b_at,
    edits)`` that are within the edits of their ``b``."""
    both = _with_both(pairs.select("a_doc", "a_at", "b_doc", "b_at", "edits"), texts.select("doc_id", "at", "edits", "line"))
    near = within_edits(F.col("a_line"), F.col("b_line"), F.col("edits"))
    return both.where(near).select("a_doc", "a_at").toDF("doc_id", "at").distinct()


def without_repeated_lines(docs: DataFrame, max_edits: int | None = None, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with the same rows and columns and the repeated lines taken
    out of ``text``.

    A document that loses every line keeps its row with an empty text.
    Repeated rows keep and lose the same lines.
    """
    removed = repeated_lines(docs, max_edits, min_characters)
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)), "\n")
    both = docs.select("doc_id", F.struct("*").alias("row")).join(removed, "doc_id", "left")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return both.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
