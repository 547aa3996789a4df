"""Toxicity models on made-up texts in which no single word marks a class."""

from __future__ import annotations

import zlib

import numpy as np

from kioskpulse.llm.toxicity import fit_toxicity, score_toxicity, word_keys


def name(kind: str, n: int) -> str:
    """A made-up word: letters only, different for each number."""
    return kind + "".join(chr(97 + int(digit)) for digit in str(n))


def tables(spark, texts: list[tuple[str, int]]):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")


def test_rare_insults_are_evidence(spark):
    # The insults are made up for the test; each is in about 3 % of the toxic texts.
    rng = np.random.default_rng(1)
    texts = []
    for i in range(1500):
        words = [name("word", n) for n in rng.integers(0, 200, 20)]
        toxic = int(i % 3 == 0)
        texts.append((" ".join(words + [name("insult" if toxic else "praise", n) for n in rng.integers(0, 60, 2)]), toxic))
    scores = {r.doc_id: r.score for r in score_toxicity(*tables(spark, texts)).filter("held_out").collect()}
    pairs = [scores[a] > scores[b] for a in scores for b in scores if texts[a][1] > texts[b][1]]
    assert len(pairs) > 1000 and sum(pairs) / len(pairs) >= 0.95


def test_every_labelled_text_is_counted(spark):
    texts = [(f"{name('word', i // 20)} {name('other', i % 7)}", 1) for i in range(12_000)]
    counted = {name("word", i // 20) for i in range(12_000) if zlib.crc32(str(i).encode()) % 5 > 1 and
               any(zlib.crc32(str(j).encode()) % 5 > 1 for j in range(i // 20 * 20, i // 20 * 20 + 20) if j != i)}
    assert set(word_keys(sorted(counted)).tolist()) <= set(fit_toxicity(*tables(spark, texts)).keys.tolist())


def test_nothing_is_toxic_without_labels(spark):
    docs, labels = tables(spark, [("some words", 1), ("", 0), (None, 0)] * 4)
    for known in (labels.limit(0), labels.selectExpr("doc_id", "int(null) as toxic")):
        found = score_toxicity(docs, known).collect()
        assert len(found) == 12 and len({r.score for r in found}) == 1
        assert all(r.score < 0.5 and r.predicted == 0 for r in found)
