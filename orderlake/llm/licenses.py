"""Licence notices in texts: a trained paragraph classifier whose findings are
confirmed against templates.

Sparse logistic regression over hashed words and word pairs names a licence
family for each paragraph.  A paragraph is unknown if the best probability is
below a threshold calibrated on held-out paragraphs, and a finding stands only
if it shares enough word pairs with one of the family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common notices of each licence family.
TEMPLATES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Paragraphs that are no notice though they use the same words.
PLAIN = [
    "The driver lost his license last year.", "A public version of the work is planned.", "Permission to enter was granted by the owner.",
    "The general was in the public eye.", "She studied at MIT for four years.", "You may not use this door.",
    "This work is a creative version of the source.", "The library is free and open to any person.",
]
NONE = "none"
BUCKETS = 1 << 16
# Corpus paragraphs among the training examples, at most.
SAMPLE_PARAGRAPHS = 1_000
# Training copies of each template, each with some words left out or replaced.
VARIANTS = 40
MIN_PRECISION = 0.99
MIN_SIMILARITY = 0.6
STEPS, RATE, DECAY = 100, 4.0, 1e-5


def _pairs(words: list[bytes]) -> list[bytes]:
    return [a + b" " + b for a, b in zip(words, words[1:])]


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


def _features(words: list[bytes]) -> np.ndarray:
    """Buckets of a paragraph's words and word pairs."""
    return np.fromiter(map(crc32, words + _pairs(words)), np.int64) % BUCKETS


TEMPLATE_PAIRS = {p for texts in TEMPLATES.values() for t in texts for p in _pairs(_words(t))}
# No notice has more words between its first and last line, comment marks included.
REACH = 2 * max(len(_words(t)) for texts in TEMPLATES.values() for t in texts)


def _windows(lines: list[list[bytes]]) -> Iterator[tuple[int, int, list[bytes]]]:
    """``(first line, last line, words)`` of each line and of each run of
    adjacent lines that a notice may be wrapped over.

    Blank lines end a run.  Of a run's outer lines, only the words within a
    notice's reach count, and runs without a template's word pairs are left out.
    """
    for first, words in enumerate(lines):
        if not words:
            continue
        yield first, first, words
        run, inner = words[-REACH:], 0
        for last in range(first + 1, len(lines)):
            if not lines[last] or inner > REACH:
                break
            joined = run + lines[last][:REACH]
            if len(TEMPLATE_PAIRS.intersection(_pairs(joined))) > 1:
                yield first, last, joined
            run, inner = run + lines[last], inner + len(lines[last])


@dataclass(frozen=True)
class LicenseClassifier:
    families: list[str]
    weights: np.ndarray
    threshold: float

    def scan(self, text: str | None) -> list[tuple[int, str, float, float]]:
        """``(paragraph, family, probability, similarity)`` of each notice.

        Where runs of lines overlap, the one most similar to a template
        stands, and of equally similar ones the shortest."""
        windows = list(_windows([_words(p) for p in (text or "").split("\n")]))
        if not windows:
            return []
        features = [_features(words) for _, _, words in windows]
        starts = np.cumsum([0, *map(len, features[:-1])])
        scores = np.add.reduceat(self.weights[np.concatenate(features)], starts)
        scores /= np.sqrt([len(f) for f in features])[:, None]
        chances = _softmax(scores)
        best = chances.argmax(1)
        found = []
        for k in np.flatnonzero((best > 0) & (chances.max(1) >= self.threshold)):
            (first, last, words), family = windows[k], self.families[best[k]]
            if (alike := similarity(words, family)) >= MIN_SIMILARITY:
                found.append((-alike, last - first, first, family, float(chances[k, best[k]])))
        out, taken = [], set()
        for unlike, more, first, family, chance in sorted(found):
            if taken.isdisjoint(lines := range(first, first + more + 1)):
                taken.update(lines)
                out.append((first, family, chance, -unlike))
        return sorted(out)


def similarity(words: list[bytes], family: str) -> float:
    """The largest share of a template's word pairs that a paragraph has."""
    own = set(_pairs(words))
    return max(len(own & t) / len(t) for t in (set(_pairs(_words(t))) for t in TEMPLATES[family]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def learn(docs: DataFrame) -> LicenseClassifier:
    """Train on variants of the templates against ``PLAIN`` and at most
    ``SAMPLE_PARAGRAPHS`` paragraphs of ``docs (text)`` that resemble no
    template."""
    random = np.random.default_rng(7)
    sample = [
        _words(r[0]) for r in docs.where("text IS NOT NULL").select(F.element_at(F.split("text", "\n"), 1))
        .limit(SAMPLE_PARAGRAPHS).collect()
    ]
    filler = [w for words in sample for w in words][:10_000] or [b"word"]
    families = [NONE, *TEMPLATES]
    examples = [(0, w) for w in sample if w and max(similarity(w, f) for f in TEMPLATES) < MIN_SIMILARITY / 2]
    for number, texts in enumerate([PLAIN, *TEMPLATES.values()]):
        for text in texts:
            examples.append((number, _words(text)))
            for _ in range(VARIANTS):
                words = [w for w in _words(text) if random.random() > 0.05]
                around = [filler[i] for i in random.integers(0, len(filler), random.integers(0, 8))]
                examples.append((number, words + around if random.random() < 0.5 else around + words))
    held = random.random(len(examples)) < 0.25
    weights = _fit([e for e, h in zip(examples, held) if not h], len(families))
    judged = []
    for (label, words), h in zip(examples, held):
        if h and words:
            chances = _softmax(weights[_features(words)].sum(0, keepdims=True) / np.sqrt(2 * len(words) - 1))[0]
            if best := int(chances.argmax()):
                judged.append((float(chances[best]), best == label))
    judged.sort(reverse=True)
    right = np.cumsum([r for _, r in judged])
    reliable = [p for (p, _), r, n in zip(judged, right, range(1, len(judged) + 1)) if r >= MIN_PRECISION * n]
    return LicenseClassifier(families, weights, min(reliable, default=1.0))


def _fit(examples: list[tuple[int, list[bytes]]], classes: int) -> np.ndarray:
    """Weights of each bucket for each class, by gradient descent."""
    examples = [(y, _features(w)) for y, w in examples if w]
    rows = np.concatenate([np.full(len(f), i) for i, (_, f) in enumerate(examples)])
    buckets, columns = np.unique(np.concatenate([f for _, f in examples]), return_inverse=True)
    scale = np.array([1 / np.sqrt(len(f)) for _, f in examples])
    label = np.eye(classes)[[y for y, _ in examples]]
    share = 1 / label.sum(0).clip(1)[[y for y, _ in examples]]
    small = np.zeros((len(buckets), classes))
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    order = np.argsort(columns, kind="stable")
    column_starts = np.flatnonzero(np.append(True, np.diff(columns[order]) > 0))
    for _ in range(STEPS):
        scores = np.add.reduceat(small[columns], starts) * scale[:, None]
        error = (label - _softmax(scores)) * (share * scale)[:, None]
        small += RATE * np.add.reduceat(error[rows[order]], column_starts) - DECAY * small
    weights = np.zeros((BUCKETS, classes), np.float32)
    weights[buckets] = small
    return weights


def find_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """A row for each licence notice in ``docs (doc_id, text)``: ``doc_id,
    paragraph, family, probability, similarity``.

    ``paragraph`` is the number, from 0, of the line where the notice starts;
    it may go on over the next lines.  NULL and empty texts have no
    notice.  Repeated rows give repeated notices.  Other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *x) for i, text in zip(batch["doc_id"], batch["text"]) for x in classifier.scan(text)]
            yield pd.DataFrame(found, columns=["doc_id", "paragraph", "family", "probability", "similarity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {id_type}, paragraph int, family string, probability double, similarity double"
    )
