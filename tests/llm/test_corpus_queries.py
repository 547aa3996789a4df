"""The corpus queries against plain single-threaded versions, over whole small tables."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from kioskpulse.llm import queries

@pytest.fixture(params=["sf0.001", "odd"])
def corpus(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture
def table(corpus):
    """Rows of a table as dictionaries."""

    def rows(name: str) -> list[dict]:
        found = duckdb.execute(f"select * from read_parquet('{corpus}/{name}.parquet')")
        names = [c[0] for c in found.description]
        return [dict(zip(names, r)) for r in found.fetchall()]

    return rows


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_exact_copies(spark, corpus, table):
    groups = defaultdict(list)
    for d in table("documents"):
        groups[(d["text"] or "").translate(LOWER)].append(d["doc_id"])
    found = by_id(queries.exact_copies(spark, corpus))
    assert len(found) == sum(map(len, groups.values()))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))


def test_bpe_round_trip(spark, corpus, table):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.bpe_round_trip(spark, corpus))
    for d in table("documents"):
        ids = plain.encode_ordinary(d["text"] or "")
        assert tuple(found[d["doc_id"]]) == (d["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(d["text"] or ""))


def test_document_token_counts(spark, corpus, table):
    plain = tokenizer("byte_bpe_50k.json")
    found = by_id(queries.document_token_counts(spark, corpus))
    for d in table("documents"):
        text = d["text"] or ""
        n = len(plain.encode(text).ids)
        assert tuple(found[d["doc_id"]]) == (d["doc_id"], len(text.encode()), n, n > 1024)


def test_nearest_vectors(spark, corpus, table):
    sound = {v["vec_id"]: [math.floor(256 * float(x)) for x in v["embedding"]] for v in table("embeddings")
             if v["embedding"] is not None and all(x is not None and math.isfinite(x) for x in v["embedding"])}
    ids = np.array(list(sound))
    vectors = np.array(list(sound.values()))
    expected = set()
    for query in ids[ids % 50 == 0].tolist():
        scores = vectors @ np.array(sound[query])
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:5]
        expected |= {(query, rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(order)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, corpus).collect()} == expected


def test_token_file_index(spark, corpus, table):
    plain = tokenizer("word_bpe_49k.json")
    found = by_id(queries.token_file_index(spark, corpus))
    start = 0
    for d in sorted(table("documents"), key=lambda d: d["doc_id"]):
        ids = [*plain.encode(d["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(found[d["doc_id"]]) == (d["doc_id"], start, len(ids), crc(ids))
        start += len(ids)


KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def secrets(text: str) -> list[str]:
    spans = [(m.start(), n, m.end(), kind) for n, (kind, (pattern, group, least)) in enumerate(KINDS.items())
             for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_document_secrets(spark, corpus, table):
    found = by_id(queries.document_secrets(spark, corpus))
    hits = 0
    for d in table("documents"):
        spans = secrets(d["text"] or "")
        hits += len(spans)
        counts = [sum(s.startswith(kind) for s in spans) for kind in KINDS]
        assert tuple(found[d["doc_id"]]) == (d["doc_id"], *counts, sha(",".join(spans)), ",".join(spans))
    assert hits


def test_packed_sequences(spark, corpus, table):
    plain = tokenizer("byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, corpus).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tokens = 0
    for d in table("documents"):
        ids = [*plain.encode(d["text"] or "", add_special_tokens=False).ids, 0]
        tokens += len(ids)
        at = 0
        for r in sorted(pieces.pop(d["doc_id"]), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(sequences) <= tokens / 1024 * 1.03 + 1


def test_document_languages(spark, corpus, table):
    found = by_id(queries.document_languages(spark, corpus))
    right = total = 0
    for d in table("documents"):
        r = found[d["doc_id"]]
        assert r.held_out == (zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r.score <= 1
        if not re.search(r"[^\W\d_]", d["text"] or ""):
            assert r.lang_pred == "und"
        elif r.held_out and d["lang"]:
            total += 1
            right += r.lang_pred == d["lang"]
    assert right >= 0.9 * total > 0


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_near_copies(spark, corpus, table):
    bags = {d["doc_id"]: bag(d["text"]) for d in table("documents")}
    parent = {i: i for i in bags}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, shingles in bags.items():
        for s in shingles:
            holders[s].append(i)
    near = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    for a, b in near:
        if root(a) != root(b) and similarity(bags[a], bags[b]) >= 0.8:
            parent[root(a)] = root(b)
    classes = defaultdict(set)
    for i in bags:
        classes[root(i)].add(i)
    found = by_id(queries.near_copies(spark, corpus))
    for members in classes.values():
        for i in members:
            assert (found[i].class_id, found[i].class_size, found[i].kept) == (max(members), len(members), i == max(members))


def test_document_toxicity(spark, corpus, table):
    toxic = {r["doc_id"]: r["toxic"] for r in table("labels")}
    found = by_id(queries.document_toxicity(spark, corpus))
    assert len(found) == len(table("documents"))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    scores = [(r.score, toxic[i]) for i, r in found.items() if r.held_out and toxic.get(i) is not None]
    pairs = [(a > b) + (a == b) / 2 for a, x in scores for b, y in scores if x == 1 and y == 0]
    if len(pairs) < 20:
        pytest.skip("too few held-out labels")
    assert sum(pairs) / len(pairs) >= 0.7
