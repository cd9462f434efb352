import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from orderlake.llm import token_counts as tokens
from tests.llm.rows import by_id, documents


def reference(pieces, byte_fallback):
    unknown = [("<unk>", 0.0)] + ([(f"<0x{b:02X}>", -100.0) for b in range(256)] if byte_fallback else [])
    lowest = min(s for _, s in pieces)
    unknown = [(t, lowest) for t, _ in unknown]
    tokenizer = Tokenizer(models.Unigram([*unknown, *pieces], unk_id=0, byte_fallback=byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    return tokenizer


def check(pieces, texts, byte_fallback):
    counter, tokenizer = tokens.UnigramCounter(pieces, byte_fallback), reference(pieces, byte_fallback)
    for text in texts:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_equal_the_tokenizers_on_ties_and_unknown_characters():
    rng = random.Random(1)
    for _ in range(60):
        pieces = {"".join(rng.choices("ab▁c", k=rng.randint(1, 5))): -float(rng.randint(1, 4)) for _ in range(12)}
        texts = ["".join(rng.choices("abc é漢", k=rng.randint(1, 14))) for _ in range(60)]
        for byte_fallback in (False, True):
            check(list(pieces.items()), texts, byte_fallback)


def test_counts_equal_the_tokenizers_on_a_large_vocabulary():
    pieces = tokens.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The quick brown fox, jumps over 12 lazy dogs.\nAgain!", " leading", "two  spaces ", "def f(x):\n        return  x\n" + " " * 37 + "y", "Überraschung für señor ☃ 漢字", "x" * 500]
    check(pieces, texts, True)


def test_documents(spark):
    counter = tokens.UnigramCounter([("▁a", -1.0), ("b", -2.0), ("▁", -3.0)])
    found = by_id(tokens.count_tokens(documents(spark, {1: "ab b", 2: None, 3: "", None: "a", 4: "a " * 100_000}), counter))
    assert {i: r["n_tokens"] for i, r in found.items()} == {1: 4, 2: 0, 3: 0, None: 1, 4: 100_001}
    assert tokens.count_tokens(documents(spark, {}), counter).count() == 0
