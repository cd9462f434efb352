"""The operators applied to the tables of a data folder.

Each function takes ``(spark, folder)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    conversation_repair, conversation_trie, decontamination, language_id, licenses, line_dedup, mixing, packing,
    quality_rules, simhash_dedup, token_counts, warc_archive,
)
from orderlake.session import new_run_dir

TOKENIZER_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that each document loses because they repeat earlier ones."""
    docs = _table(spark, folder, "documents")
    removed = line_dedup.repeated_lines(docs)
    return docs.select("doc_id").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents."""
    docs = _table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.learn(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the learned rules on every document."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.learn(docs, _table(spark, folder, "labels")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = new_run_dir(spark, "web-archive")
    warc_archive.write_archive(_table(spark, folder, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources takes."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document.

    ``vocabulary`` is a SentencePiece model file; by default the one named
    ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counter = token_counts.UnigramCounter(token_counts.sentencepiece_vocabulary(path), byte_fallback=True)
    return token_counts.count_tokens(_table(spark, folder, "documents"), counter)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items repeated in the documents."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training
    sequences.

    ``tokenizer`` is a ``tokenizers`` JSON file; by default the one named
    ``PACKING_TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = packing.token_pieces(_table(spark, folder, "documents"), file.read())
    return packing.pack(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    ))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the ids that end at
    each node."""
    return with_end_digests(*conversation_trie.prefix_trie(turns, conversations))


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of a trie, each with the digest of its ``ends`` as one list."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["ids"]):
                text = ",".join(map(str, ids)).encode()
                if own == node:
                    hashed.update(b"," + text)
                else:
                    done += [(node, hashed.hexdigest())] if hashed else []
                    node, hashed = own, sha256(text)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if hashed:
            yield pd.DataFrame([(node, hashed.hexdigest())], columns=["node", "ends_sha256"])

    # Lists of a node meet in one task but pass through it one by one.
    digests = ends.repartition("node").sortWithinPartitions("node", "shard").mapInPandas(digest, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """How each conversation was damaged and repaired, with a digest of its
    repaired turns."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, hashed = None, None
        for batch in batches:
            done = []
            for place, role, text, *about in zip(*[batch[c] for c in ("place", "role", "text", *names)]):
                if place == 0:
                    done += [(*now, hashed.hexdigest())] if now else []
                    now, hashed = about, sha256()
                else:
                    hashed.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=[*names, "repaired_sha256"])
        if now:
            yield pd.DataFrame([(*now, hashed.hexdigest())], columns=[*names, "repaired_sha256"])

    kinds = ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names)
    return conversation_repair.repair(turns, conversations).mapInPandas(digest, f"{kinds}, repaired_sha256 string")
