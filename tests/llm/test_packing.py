import functools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import packing
from orderlake.llm.queries import PACKING_TOKENIZER_FILE, packed_sequences
from tests.llm.rows import documents, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@functools.cache
def plain_tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(vocabulary: str, text: str | None) -> list[int]:
    return plain_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids + [0]


# Made-up texts that are hard to split into words.
ODD_TEXTS = [
    "", " ", "Don't STOP., now!? 'so' it's", "naïve Été ÅNGSTRÖM ß ﬁ Ωσς İstanbul ª µ", "a_b c_. d-. 12.5, ½. x2. 3,\n4",
    "<|endoftext|> \t tabs and wide blanks", "été combininǵ. ́", "日本語。 テキスト😀. ok", "##$.. %% (word), word)", "I'll, we've. they're 'LL",
]


def test_words_have_the_tokenizers_own_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_CHARACTERS", 40)
    words = packing.WordTokens(vocabulary)
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "É", "s", "'", ".", ",", " ", "\n", "  ", "7", "_", "#", "ç", "Σ", "\t", "!", "ll"]
    for text in ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 90))) for _ in range(1500)]:
        assert np.frombuffer(words.of(text), "<u4").tolist() == plain_ids(vocabulary, text)[:-1], text


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_every_token_once(spark, vocabulary):
    texts = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3]), (None, "no id"), (50, None), (51, "long text, " * 700)]
    docs = with_clashing_columns(documents(spark, texts), "piece", "start", "length", "ids", "sequence_id", "offset", "row", "n", "at", "task")
    rows = packing.pack(packing.token_pieces(docs, vocabulary, 100), 100).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == 100 * r["piece"] and r["length"] == len(r["ids"]) // 4
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert sorted(found[3]) == sorted(2 * plain_ids(vocabulary, ODD_TEXTS[3]))
    for i, text in texts:
        if i != 3:
            assert found[i] == plain_ids(vocabulary, text)
    check_sequences(rows, 100)
    assert packing.pack(packing.token_pieces(documents(spark, {}), vocabulary)).count() == 0


def test_rows_of_one_length_share_out_over_tasks(spark):
    lengths = [700] * 900 + [1300] * 850 + [40] * 1000 + [2048] * 5 + list(range(1, 900))
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long").repartition(7)
    rows = packing.pack(pieces).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(lengths))
    assert check_sequences(rows, 2048) <= 1.01 * sum(lengths) / 2048 + 1
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 2049)], "id long, length long"))


@pytest.mark.parametrize("seed", range(12))
def test_plan_holds_every_piece_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([50, 512, 2048]))
    lengths = np.clip(rng.lognormal(np.log(capacity / 3), [0.2, 0.9][seed % 2], int(rng.choice([1, 40, 30_000]))), 1, capacity).astype(int)
    counts = dict(Counter(lengths.tolist()))
    runs = packing.fill(counts, capacity)
    held = Counter()
    for own, n in runs:
        assert sum(own) <= capacity and n > 0
        for length in own:
            held[length] += n
    assert held == counts
    plain = sum(n for _, n in packing.best_fit([], counts, capacity))
    assert sum(n for _, n in runs) <= 1.01 * plain + 1


def test_every_document_is_packed_with_its_checksum(spark, sf_small, vocabulary):
    rows = packed_sequences(spark, sf_small).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert check_sequences(rows, 2048) <= 1.01 * sum(r["length"] for r in rows) / 2048 + 1
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows[::5]:
        ids = np.array(plain_ids(vocabulary, texts[r["doc_id"]]), "<u4")[r["start"]:r["start"] + 2048]
        assert r["length"] == len(ids) and r["ids_crc32"] == zlib.crc32(ids.tobytes())
