"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word.  Dynamic
programming over the word's positions carries the best score and the number of
pieces that reach it, which is all that a count needs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers.
CACHED_WORDS = 300_000
# Longer words are not remembered.
CACHED_LENGTH = 40


class UnigramCounter:
    """Counts the pieces of the best segmentation under ``pieces (text,
    score)``, which write a space as ``SPACE``.

    Of equally good segmentations, the one whose last piece is longest wins,
    at every position.  A character that is no piece is unknown: neighbouring
    unknown characters make one token, or with ``byte_fallback`` one token for
    each UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool = False):
        self.pieces, self.byte_fallback, self.cache = list(pieces), byte_fallback, {}

    def __reduce__(self):
        return UnigramCounter, (self.pieces, self.byte_fallback)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for text, score in self.pieces:
            found.add_word(text, (len(text), score))
        found.make_automaton()
        return found

    @cached_property
    def unknown_score(self) -> float:
        return min(score for _, score in self.pieces) - UNKNOWN_PENALTY

    @cached_property
    def words_are_separate(self) -> bool:
        """Whether no token can reach from a word into the spaces after it."""
        return any(text == SPACE for text, _ in self.pieces) and not any(
            re.search(f"[^{SPACE}]{SPACE}", text) for text, _ in self.pieces
        )

    def count(self, text: str | None) -> int:
        """Tokens of a text, which starts with a space.  Each word is counted
        with all spaces before it, as pieces may hold several; if pieces reach
        across words, the text is counted as a whole."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if not text.startswith(SPACE):
            text = SPACE + text
        if not self.words_are_separate:
            return self.count_word(text)
        cache, n = self.cache, 0
        for word in WORD.findall(text):
            tokens = cache.get(word)
            if tokens is None:
                tokens = self.count_word(word)
                if len(word) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = tokens
            n += tokens
        return n

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of ``word``."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        score, tokens, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, start, is_piece = -math.inf, end - 1, False
            # Longest first, as the automaton reports them.
            for length, own in ending[end - 1]:
                if (s := score[end - length] + own) > best:
                    best, start, is_piece = s, end - length, True
            if not ending[end - 1] or ending[end - 1][-1][0] > 1:
                if (s := score[end - 1] + self.unknown_score) > best:
                    best, start, is_piece = s, end - 1, False
            score[end], unknown[end] = best, not is_piece
            if is_piece:
                tokens[end] = tokens[start] + 1
            elif self.byte_fallback:
                tokens[end] = tokens[start] + len(word[start].encode("utf-8", "surrogatepass"))
            else:
                tokens[end] = tokens[start] + (not unknown[start])
        return tokens[n]


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with unigram scores.

    The scores of a merge-based model are ranks; they are turned into log
    probabilities by Zipf's law.  Scores that are log probabilities are used
    as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i))]
    scores = [model.GetScore(i) for i in ids]
    if all(s == round(s) for s in scores):
        scores = [-math.log(2 - s) for s in scores]
    return [(model.IdToPiece(i), s) for i, s in zip(ids, scores)]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """``doc_id, n_tokens, n_characters`` for every row of ``docs (doc_id,
    text)``.

    NULL and empty texts have no token.  Repeated rows come back repeated.
    Other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype=np.int64)

    return docs.select(
        "doc_id", tokens("text").alias("n_tokens"), F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_characters")
    )
