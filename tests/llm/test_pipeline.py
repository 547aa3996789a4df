"""The corpus pipeline on a small corpus in which every stage has something to decide."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from kioskpulse.llm.near_dedup import shingle_items

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, label string, kept string, body string, _id string, _kinds string")


def prose(seed: int, words: int = 60) -> str:
    """Distinct made-up words in an order of their own."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeilmnorstu"), 6)) for _ in range(words))


# The credential is made up for the test.
SECRET = prose(5) + " password = Zx81kQmmP02vTT7a end"
TEXTS = {
    1: None, 2: "", 3: "12 34 !",  # no language can be told
    10: prose(1), 11: prose(1).upper(), 12: prose(1),  # equal but for case
    20: prose(2) + " once", 21: prose(2) + " twice",  # near copies
    30: SECRET, 40: prose(3), 41: "short", 50: prose(4, 3000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, None, None if text is None else len(text), *["x"] * 6) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_decides(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = []

    def watched(written):
        def keep(df, label):
            seen.append(written(df, label))
            return seen[-1]
        return keep

    monkeypatch.setattr(corpus_pipeline, "written", watched(corpus_pipeline.written))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    language, exact, near, clean, _ = seen
    assert all(stage.columns == docs.columns for stage in seen[:-1])
    ids = [sorted(r.doc_id for r in stage.select("doc_id").collect()) for stage in seen[:-1]]
    assert ids == [[10, 11, 12, 20, 21, 30, 40, 41, 50], [12, 20, 21, 30, 40, 41, 50], [12, 21, 30, 40, 41, 50], [12, 21, 30, 40, 41, 50]]
    texts = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    hidden = prose(5) + " [REDACTED] end"
    assert texts == {i: (TEXTS[i], len(TEXTS[i])) for i in ids[-1] if i != 30} | {30: (hidden, len(hidden))}
    assert {r.doc_id for r in packed} == set(ids[-1])
    totals = {r.doc_id: r.doc_tokens for r in packed}
    assert {i: sum(r.length for r in packed if r.doc_id == i) for i in totals} == totals


def test_parity_prints_never_overstate_a_difference(spark):
    base = prose(7, 200)
    texts = [base, base + " more", prose(8, 200), base + " " + base, "", "one", prose(9, 5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(shingle_items("text").alias("b")).select("b.*").collect()
    for a in rows:
        for b in rows:
            bits = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a.parity, b.parity))
            assert bits <= len(set(a["items"]) ^ set(b["items"]))
