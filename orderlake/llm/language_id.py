"""Language identification with a bit-sliced Bloom filter over character n-grams.

One filter serves all languages: each slot holds a bitmask of languages, and
the masks found in an n-gram's slots, combined with AND, name every language
that the n-gram is typical of.  A text's n-grams are counted for each language,
the counts are corrected for the filter's false positives, and the language
with the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
SLOTS_LOG2 = 20
HASHES = 3
# The filter is fitted to a sample: about this many documents of each language.
SAMPLE_DOCUMENTS = 3_000
# N-grams kept for each language, those in the most sampled documents first.
GRAMS_PER_LANGUAGE = 20_000
# An n-gram is typical of a language that uses it at least this often, as a
# share of the language that uses it most.
TYPICAL_SHARE = 0.3
# Characters looked up at a time: bounds the memory that one long text needs.
CHUNK = 1_000_000
UNDETERMINED = "und"

# Which code points are letters.
_IS_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has one row of language bits for each slot, 8 to a byte.
    Languages are in order of their number of documents, largest first."""

    languages: list[str]
    slots: np.ndarray

    def false_rates(self) -> np.ndarray:
        """For each language, the chance that an n-gram outside it passes."""
        filled = np.array([_bit_counts(column) for column in self.slots.T]).ravel()[: len(self.languages)]
        return (filled / len(self.slots)) ** HASHES

    def predict(self, text: str | None, false_rates: np.ndarray) -> tuple[str, float]:
        """Language and its share of all languages' corrected counts."""
        n, counts, letters = 0, np.zeros(len(self.languages)), False
        for grams, has_letter in _grams(text or ""):
            letters |= has_letter
            masks = self.slots[_slots(grams, 0)]
            for k in range(1, HASHES):
                masks = masks & self.slots[_slots(grams, k)]
            n += len(grams)
            counts += np.array([_bit_counts(column) for column in masks.T]).ravel()[: len(counts)]
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        counts = np.maximum(0, (counts - n * false_rates) / np.maximum(1 - false_rates, 1e-9))
        best = int(np.argmax(counts))
        return self.languages[best], float(counts[best] / counts.sum()) if counts.sum() else 0.0


def learn(labelled: DataFrame) -> LanguageFilter:
    """Fit the filter to ``labelled (text, lang)``; rows without a language
    are left out.  An empty table gives a filter that knows no language."""
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    slots = np.zeros((1 << SLOTS_LOG2, max(1, -(-len(languages) // 8))), np.uint8)
    if not languages:
        return LanguageFilter([], slots)
    sample = labelled.sampleBy("lang", {x: min(1.0, SAMPLE_DOCUMENTS / n) for x, n in sizes.items()}, seed=7)
    used = sample.mapInPandas(_document_grams, "lang string, gram long").groupBy("lang", "gram").count()
    share = F.col("count") / F.element_at(
        F.create_map(*[F.lit(v) for x, n in sizes.items() for v in (x, float(min(n, SAMPLE_DOCUMENTS)))]), F.col("lang")
    )
    most = F.max("share").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram"))
    typical = (
        used.where("count > 1").withColumn("share", share).withColumn("most", most)
        .where(F.col("share") >= TYPICAL_SHARE * F.col("most"))
        .withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
        .select("lang", "gram").toPandas()
    )
    for number, language in enumerate(languages):
        grams = typical.loc[typical["lang"] == language, "gram"].to_numpy(np.int64).view(np.uint64)
        for k in range(HASHES):
            slots[_slots(grams, k), number // 8] |= np.uint8(1 << (number % 8))
    return LanguageFilter(languages, slots)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs (doc_id, text)``.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 if the
    text is NULL or has no letter.  Texts with letters but no known n-gram get
    the language with the most labelled documents and score 0; ties go to the
    language with more documents.  Repeated rows come back repeated.  Other
    columns are ignored.
    """
    rates = model.false_rates()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(text, rates) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "lang_pred": [x[0] for x in found],
                "score": np.array([x[1] for x in found], np.float64),
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double")


def _document_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each n-gram once for each document that has it."""
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            parts = [np.unique(grams) for grams, _ in _grams(text or "")]
            grams = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
            yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64)})


def _grams(text: str) -> Iterator[tuple[np.ndarray, bool]]:
    """Hashes of a text's n-grams, a bounded number at a time, and whether
    there was a letter.  Case is ignored; anything between letters counts as
    one space, and so do both ends of the text."""
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - GRAM + 1) : start + CHUNK].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = _IS_LETTER[codes]
        codes = np.where(is_letter, codes, 32)
        codes = np.concatenate([[32], codes[(codes != 32) | np.append(True, codes[:-1] != 32)], [32] * (GRAM - 2)])
        codes = codes.astype(np.uint64)
        grams = codes[: len(codes) - GRAM + 1].copy()
        for k in range(1, GRAM):
            grams = grams * np.uint64(0x110001) + codes[k : len(codes) - GRAM + 1 + k]
        yield grams, bool(is_letter.any())


def _slots(grams: np.ndarray, k: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (grams ^ (grams >> np.uint64(29))) * (_MIX + np.uint64(2 * k * 0x51ED2701))
        return ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(64 - SLOTS_LOG2)


def _bit_counts(column: np.ndarray) -> np.ndarray:
    """How many bytes of ``column`` have each of the 8 bits."""
    return np.bincount(column, minlength=256) @ _BYTE_BITS


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
