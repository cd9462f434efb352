"""Packing of tokenized documents into as few fixed-size sequences as possible.

Documents longer than a sequence are cut into pieces; all others stay whole.
Which lengths share a sequence is planned from the number of pieces of each
length alone (linear grouping): long pieces are divided into groups of equal
number and rounded up to the longest of their group, which leaves few sizes; the
best mix of ways to fill a sequence with these sizes is a small linear program.
Actual pieces then take the places of their group, and short ones go wherever
they fit best.  The plan is as small for a billion documents as for a thousand.
"""

from __future__ import annotations

import bisect
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.storage import stored

CAPACITY = 2048
END_OF_TEXT = 0
# Groups of long pieces, and the share of a sequence above which a piece is long.
GROUPS = 128
LONG_SHARE = 0.45
# Words whose tokens are remembered, characters tokenized and bytes returned at a time.
CACHED_WORDS = 800_000
CHUNK_CHARACTERS = 1_000_000
BATCH_BYTES = 16_000_000

# Marks that are tokens of their own after a letter, and those that follow another mark.
MARKS = ".,;:!?#$%&*()"
JOINED_MARKS = re.compile(r"(?:[^\w\s]|_)[.,][ \n]")

# Byte-level vocabularies write the bytes that can't be printed as the
# characters from U+0100 on.
PRINTABLE = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD))}

# Places of the pieces of one length: the ``first`` to the one before ``end``
# take one place each in consecutive sequences.
Places = list[tuple[int, int, int, int]]


class WordTokens(dict):
    """The token ids of words, as little-endian 32-bit numbers.

    For tokenizers that treat the words between blanks one by one, such as
    those that mark word ends.  Words in letters go straight to the vocabulary's
    merges, after what the tokenizer would do to them: lower case and bytes
    written as printable characters.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = all(self._merged(w) == self._encoded(w) == self._encoded(w.upper()) for w in ("word", "été"))
        sample = "One two, 3 été.\nDon't"
        if self._encoded(sample) != b"".join(map(self._encoded, sample.split())):
            raise ValueError("this tokenizer doesn't treat words one by one")

    def _encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, word: str) -> bytes:
        printable = word if word.isascii() else word.encode().decode("latin-1").translate(PRINTABLE)
        ids = [t.id for t in self.model.tokenize(printable)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(MARKS)
        if self.letters and bare != word and bare.isalpha():
            ids = self[bare] + self[word[len(bare):]]
        elif self.letters and word.isalpha() and max(word) < "Ā":
            lower = word.lower()
            ids = self._merged(word) if lower == word else self[lower]
        else:
            ids = self._encoded(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        parts, start = [], 0
        while start < len(text):
            end = start + CHUNK_CHARACTERS
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or len(text)
            chunk = text[start:end]
            if self.letters and not JOINED_MARKS.search(chunk):  # fewer distinct words to look up
                chunk = chunk.replace(". ", " . ").replace(", ", " , ").replace(".\n", " .\n")
                chunk = chunk.lower() if chunk.isascii() else chunk
            parts.append(b"".join(map(self.__getitem__, chunk.replace("\n", " ").split(" "))))
            start = end
        return b"".join(parts)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every row of ``docs (doc_id,
    text)``: the text's token ids and ``end_id``, cut into pieces of
    ``capacity`` tokens, the last of which may be shorter.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file.  ``ids`` are
    little-endian 32-bit numbers.  NULL and empty texts give one piece with
    ``end_id`` alone.  Repeated rows come back repeated.  An empty table gives
    an empty result.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, names = WordTokens(vocabulary), struct.pack("<I", end_id), ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held = [], 0
            for at, text in enumerate(batch["text"]):
                ids = tokens.of(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(own) // 4, own))
                held += len(ids)
                if held > BATCH_BYTES or at == batch.num_rows - 1:
                    places, *columns = zip(*rows)
                    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(places)), *map(pa.array, columns, types)], names
                    )
                    rows, held = [], 0

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row's place.

    ``length`` says how many tokens a row has, from 1 to ``capacity``.  The rows
    of a sequence follow each other without gaps from 0.  Repeated rows take a
    place each, and an empty table gives an empty result.  Columns that are named
    like the two new ones are replaced.

    Rows are numbered within their length to meet the plan: first within a task's
    rows, then by how many the tasks before hold, so that no length, however
    common, is gathered anywhere.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("length").cast("int").alias("n"), F.monotonically_increasing_id().alias("at")
    ), "packing-pieces").withColumn("task", F.shiftright("at", 33))
    found = {r["n"]: r["count"] for r in rows.groupBy("n").count().limit(capacity + 1).collect()}
    if any(n is None or not 0 < n <= capacity for n in found):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = [(n, *place) for n, own in placement(fill(found, capacity)).items() for place in own]
    plan = pieces.sparkSession.createDataFrame(places, "n int, first long, end long, sequence long, offset long")

    before = Window.partitionBy("n").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("n", "task").count().select("n", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = rows.withColumn("rank", F.row_number().over(Window.partitionBy("n", "task").orderBy("at")) - 1).join(
        counts, ["n", "task"]
    ).select("row", "n", (F.col("rank") + F.col("earlier")).alias("rank"))
    # The plan's size is bounded by the capacity, not by the data.
    return numbered.join(F.broadcast(plan), (numbered.n == plan.n) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))).select(
        *[F.col("row")[c].alias(c) for c in kept],
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )


def placement(runs: list[tuple[tuple[int, ...], int]]) -> dict[int, Places]:
    """For each length, ``(first, end, sequence, offset)`` of its places."""
    out: dict[int, Places] = {}
    sequence = 0
    for lengths, n in runs:
        offset = 0
        for length in lengths:
            own = out.setdefault(length, [])
            first = own[-1][1] if own else 0
            own.append((first, first + n, sequence, offset))
            offset += length
        sequence += n
    return out


def fill(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, n)``: n sequences each with pieces of these lengths, which
    together hold ``counts`` pieces of each length."""
    counts = {length: n for length, n in counts.items() if n}
    runs = [((capacity,), counts.pop(capacity))] if capacity in counts else []
    long = {length: n for length, n in counts.items() if length > capacity * LONG_SHARE}
    left = {length: n for length, n in counts.items() if length not in long}
    sizes, members = rounded_up(long, groups)
    for ways, n in best_ways(sizes, [sum(n for _, n in m) for m in members], capacity):
        runs += _substitute([members[g] for g, k in enumerate(ways) for _ in range(k)], n)
    for group in members:
        for length, n in group:
            left[length] = left.get(length, 0) + n
    return best_fit(runs, left, capacity)


def rounded_up(counts: dict[int, int], groups: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    """Groups with about the same number of pieces: the longest length of each,
    and its ``(length, n)``, longest first.  A length is never divided."""
    share, seen = max(1, sum(counts.values()) / groups), 0
    sizes: list[int] = []
    members: list[list[tuple[int, int]]] = []
    for length, n in sorted(counts.items(), reverse=True):
        if not members or seen >= len(members) * share:
            sizes.append(length)
            members.append([])
        members[-1].append((length, n))
        seen += n
    return sizes, members


def best_ways(sizes: list[int], need: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """``(ways, n)``: n sequences with ``ways[g]`` pieces of each size, which
    hold no more than ``need`` pieces of any.

    Ways to fill a sequence enter the linear program one by one, each the most
    valuable at the current value of a place of each size, until none is worth
    more than the sequence it takes.  Fractions of sequences are left out.
    """
    if not sizes:
        return []
    ways = np.diag([capacity // s for s in sizes]).astype(float)
    amount = np.array(need, float)
    while True:
        value = np.linalg.solve(ways.T, np.ones(len(sizes)))
        way = _most_valuable(sizes, value, capacity)
        used = np.linalg.solve(ways, amount)
        if way @ value <= 1 + 1e-5:
            return [(w.astype(int).tolist(), int(n + 1e-6)) for w, n in zip(ways.T, used) if n + 1e-6 >= 1]
        change = np.linalg.solve(ways, way)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        ways[:, ratio.argmin()] = way


def _most_valuable(sizes: list[int], value: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill a sequence with the largest value."""
    best, steps = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        more, chosen = best.copy(), np.full(capacity + 1, -1)
        for g, (size, v) in enumerate(zip(sizes, value)):
            with_it = best[:capacity + 1 - size] + v
            better = with_it > more[size:] + 1e-12
            more[size:][better], chosen[size:][better] = with_it[better], g
        best = more
        steps.append(chosen)
    way, room = np.zeros(len(sizes)), capacity
    for chosen in reversed(steps):
        if (g := chosen[room]) >= 0:
            way[g] += 1
            room -= sizes[g]
    return way


def _substitute(places: list[list[tuple[int, int]]], n: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill n sequences, taking the longest piece left in each place's group."""
    runs = []
    while n:
        lengths, most, taken = [], n, {}
        for group in places:
            taken[id(group)] = taken.get(id(group), 0) + 1
            lengths.append(group[-1][0])
        for group in places:
            most = min(most, group[-1][1] // taken[id(group)])
        if not most:  # a length runs out within one sequence
            lengths, most = [], 1
            for group in places:
                lengths.append(group[-1][0])
                _take(group, 1)
        else:
            for group in places:
                _take(group, most)
        runs.append((tuple(lengths), most))
        n -= most
    return runs


def _take(group: list[tuple[int, int]], n: int) -> None:
    length, there = group.pop()
    if there > n:
        group.append((length, there - n))


def best_fit(runs: list[tuple[tuple[int, ...], int]], counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Add ``counts`` pieces to the sequences of ``runs``, longest first, each
    where it leaves the least room, or in a new sequence."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for lengths, n in runs:
        by_room.setdefault(capacity - sum(lengths), []).append((lengths, n))
    rooms = sorted(by_room)

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = capacity - sum(lengths)
        if room not in by_room:
            bisect.insort(rooms, room)
        by_room.setdefault(room, []).append((lengths, n))

    for length, left in sorted(counts.items(), reverse=True):
        while left:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            lengths, n = by_room[room].pop() if at < len(rooms) else ((), left)
            each = min(room // length, left)
            filled = min(n, left // each)
            if at < len(rooms):
                if n > filled:
                    by_room[room].append((lengths, n - filled))
                if not by_room[room]:
                    del by_room[room], rooms[at]
            put((*lengths, *[length] * each), filled)
            left -= filled * each
    return [run for own in by_room.values() for run in own]
