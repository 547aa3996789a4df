"""Encoding, packing and token files on small made-up texts."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import regex
import tiktoken

from kioskpulse.llm import tokenizing
from kioskpulse.llm.byte_bpe import encode_round_trip
from kioskpulse.llm.packing import pack_documents
from kioskpulse.llm.token_files import read_documents, read_token_files, write_token_files
from kioskpulse.llm.tokenizing import TextEncoder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoding_equals_the_library(name):
    encoder = TextEncoder(tokenizer(name))
    assert encoder.fast is not None
    texts = ["It's here,  isn't\tit? 12 345\n\nÉCOLE straße", "ΑΣ ΟΔΟΣ", "Ᲊ's", "a<|endoftext|>b", "\0 x\x1cy", "中文 한국어 😀!", " " * 5000, "a" * 50_000]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == ids, text[:20]


def test_ascii_words_are_those_of_the_whole_pattern():
    pattern = r"'s|'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    text = " a".join(chr(a) + chr(b) for a in range(128) for b in range(128))
    fast = tokenizing._ascii_pattern(pattern)
    assert isinstance(fast, re.Pattern) and fast.findall(text) == regex.findall(pattern, text)
    assert tokenizing._ascii_pattern(r"\d+|[\p{L}]+").findall("a1") == ["a", "1"]


def test_round_trip_of_letters_from_new_unicode_versions(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines)}
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Ᲊ's it", "it's  12", "", None]
    rows = encode_round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == whole.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_padding_is_small_on_many_partitions(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', int(id % 700)) as text").repartition(150)
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json")).drop("ids").collect()
    ends: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 1024
    assert 1 - sum(ends.values()) / (1024 * len(ends)) < 0.01


def test_single_documents_from_token_files(spark, tmp_path):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('word ', int(id % 40)) as text")
    write_token_files(docs, f"{tmp_path}/ids", tokenizer("word_bpe_49k.json"), end_id=2, block_ids=900)
    every = {r.doc_id: r.ids for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    some = {r.doc_id: r.ids for r in read_documents(spark, f"{tmp_path}/ids", [0, 7, 399, 499, 9999]).collect()}
    assert some == {i: every[i] for i in (0, 7, 399, 499)}
