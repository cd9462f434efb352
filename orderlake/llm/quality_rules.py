"""Learned quality rules: an ordered list of threshold conditions on text
statistics.

Sequential covering learns one rule at a time from labelled documents.  A rule
grows condition by condition while that raises its information gain on one
part of the labels, is cut back on the other part, and removes what it covers.
The finished list becomes one conditional column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import SEPARATOR, WORD_CHARACTER, let, shingle_hashes, total, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
# The rules are fitted to at most this many labelled documents.
SAMPLE_DOCUMENTS = 10_000
# A rule is kept only if this share of what it rejects is labelled as bad.
MIN_PRECISION = 0.95
MAX_RULES = 12
MAX_CONDITIONS = 4
CUTS = 40

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics that a rule may compare with a threshold.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Rejects documents that meet every condition ``(feature, sign, cut)``,
    where sign 1 means at least the cut and -1 at most."""

    conditions: tuple[tuple[str, int, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.all([s * table[f] >= s * c for f, s, c in self.conditions], axis=0)

    def column(self) -> Column:
        out = F.lit(True)
        for feature, sign, cut in self.conditions:
            value = F.expr(FEATURES[feature])
            out = out & (value >= cut if sign > 0 else value <= cut)
        return out


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts behind the rules for every row of ``docs
    (doc_id, text)``; a NULL text counts like an empty one.

    ``n_dup_lines`` are lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` are words in runs of five that occur at least
    twice in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    listed = docs.select("doc_id", text.alias("text"), words(text).alias("words"), F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    ).alias("lines"))
    removed = lambda characters: F.char_length("text") - F.char_length(F.regexp_replace("text", characters, ""))
    return listed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", SEPARATOR + "+", "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        removed("[A-Z]").alias("n_capitals"),
        removed("!").alias("n_exclamations"),
    )


def _repeated_words(word_list: Column) -> Column:
    """Words covered by runs of ``WINDOW`` words that occur more than once."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, k: (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"])),
            lambda x: x["i"],
        )))
        return let(starts, lambda s: total(
            F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.get(s, k + 1) - x))
        ))

    return let(shingle_hashes(word_list, WINDOW), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")
    ).otherwise(covered(h)))


def learn(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that reject documents like those labelled ``quality`` 0.

    Fitted to at most ``SAMPLE_DOCUMENTS`` rows of ``labels (doc_id,
    quality)``, chosen by a hash of the id.  Without labels of both kinds there
    is no rule.
    """
    chosen = (
        labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = statistics(labelled).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", (F.col("quality") == 0).cast("int"), *[F.expr(e) for e in FEATURES.values()]
    ).collect()
    table = np.array(sorted(rows), float).reshape(-1, len(FEATURES) + 2)
    return cover(dict(zip(FEATURES, table.T[2:])), table[:, 1] == 1)


def cover(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Learn rules one by one until no reliable one is left."""
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and bad.any() and not bad.all():
        grow = np.random.default_rng(len(rules)).random(len(bad)) < 2 / 3
        rule = _prune(_grow({f: v[grow] for f, v in table.items()}, bad[grow]), {f: v[~grow] for f, v in table.items()}, bad[~grow])
        if rule is None:
            break
        rules.append(rule)
        left = ~rule.covers(table)
        table, bad = {f: v[left] for f, v in table.items()}, bad[left]
    return rules


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad
    documents are covered or nothing is gained."""
    conditions: tuple = ()
    inside = np.ones(len(bad), bool)
    while len(conditions) < MAX_CONDITIONS and (bad & inside).any() and (~bad & inside).any():
        before = np.log2(bad[inside].mean())
        best = (1e-9, None, None)
        for feature, values in table.items():
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, CUTS))):
                for sign in (1, -1):
                    now = inside & (sign * values >= sign * cut)
                    p = (bad & now).sum()
                    if p and (gain := p * (np.log2(p / now.sum()) - before)) > best[0]:
                        best = (gain, (feature, sign, float(cut)), now)
        if best[1] is None:
            break
        conditions, inside = (*conditions, best[1]), best[2]
    return Rule(conditions)


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule | None:
    """The beginning of ``rule`` that does best on held-out documents, or None
    if that isn't reliable enough."""
    best = (0.0, None)
    for n in range(1, len(rule.conditions) + 1):
        short = Rule(rule.conditions[:n])
        inside = short.covers(table)
        p, all_in = (bad & inside).sum(), inside.sum()
        if p and p / all_in >= MIN_PRECISION and p - (all_in - p) > best[0]:
            best = (p - (all_in - p), short)
    return best[1]


def verdict(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` as expressions on ``statistics``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = F.when(failed, False)
    for rule in rules:
        kept = kept.when(rule.column(), False)
    return failed.alias("base_failed"), kept.otherwise(True).alias("kept")


def without_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge`` keeps."""
    whole = docs.select(F.struct("*").alias("doc_id"), "text")
    return statistics(whole).where(verdict(rules)[1]).select("doc_id.*")


def judge(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of
    ``docs (doc_id, text)``.

    ``base_failed`` documents have fewer than ten words, or over a fifth of
    their words in repeated runs; NULL and empty texts are among them.  Of the
    others, the first rule that applies rejects.  Repeated rows are judged one
    by one.  Other columns are ignored.
    """
    return statistics(docs).select("doc_id", *COUNTS, *verdict(rules))
