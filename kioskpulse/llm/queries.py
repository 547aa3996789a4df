"""The corpus operators over the tables of a folder: functions of (spark, folder).

Each reads whole tables and returns one row per document (or piece, or query),
with long outputs such as ids and texts reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kioskpulse.context import work_dir
from kioskpulse.llm import (
    byte_bpe, exact_dedup, language_id, near_dedup, packing, private_data, secret_scan, token_counts, token_files, topk_search,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    coded = byte_bpe.encode_round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 1024-token window."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk_search.top_k(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and the member that stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back: position, length and checksum of each."""
    path = f"{work_dir(spark, 'llm')}/token_files"
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_files.ids_crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in each document."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents")).select("doc_id", "found")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secret_scan.RULES]
    spans = secret_scan.span_text(F.col("found"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in 1024-token sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from labels of four fifths of them."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["place"] < len(private_data.BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}") for k in private_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"), secret_scan.span_text(F.col("found")).alias("spans"))
