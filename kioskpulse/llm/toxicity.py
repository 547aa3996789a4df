"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models share one backoff distribution, taken from how many different words
an expression follows in either class, so an expression that is rare in one
class is not mistaken for evidence. A document's score is the difference of the two
log-likelihoods per word, mapped to a probability on labelled documents that
the models have not counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kioskpulse.llm.language_id import held_out
from kioskpulse.llm.tables import written

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.1
BACKOFF = 1.0


def word_keys(words: list[str]) -> np.ndarray:
    """64-bit digests that stand for the words, so that a vocabulary is one array of numbers."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def places(words: list[str], keys: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted ``keys``; ``len(keys)`` for all others."""
    if not len(keys):
        return np.zeros(len(words), dtype=np.int64)
    wanted = word_keys(words)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


@dataclass
class ToxicityModel:
    """Log-likelihood ratio (toxic over ordinary) of each word, and the mapping to a probability.

    Until it is calibrated, a text without evidence counts as ordinary.
    """

    keys: np.ndarray  # of the words, sorted
    ratios: np.ndarray  # by word; the last entry stands for all others
    bias: float = -1.0
    slope: float = 1.0

    def evidence(self, text: str | None) -> float:
        """Log-likelihood ratio of the whole text per word; 0 without words."""
        words = WORD.findall((text or "").lower())
        if not words:
            return 0.0
        return float(self.ratios[places(words, self.keys)].mean())

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either class that hold each word."""
    for batch in batches:
        texts = Counter(), Counter()
        for text, toxic in zip(batch.column("body").to_pylist(), batch.column("toxic").to_pylist()):
            texts[toxic].update(set(WORD.findall(text.lower())))
        words = list(texts[0] | texts[1])
        yield pa.RecordBatch.from_pydict({
            "word": word_keys(words), "ordinary": pa.array([texts[0][w] for w in words], pa.int64()),
            "toxic": pa.array([texts[1][w] for w in words], pa.int64())})


def _contexts(keys: np.ndarray):
    """The distinct pairs of a word of the vocabulary and the word before it, batch by batch.

    A pair packs the places of both in the vocabulary; all words outside it count as one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.int64)]
            for text in batch.column("body").to_pylist():
                at = places(WORD.findall(text.lower()), keys)
                found.append(np.unique((at[1:] << 32 | at[:-1])[at[1:] < len(keys)]))
            yield pa.RecordBatch.from_pydict({"pair": np.unique(np.concatenate(found))})

    return pairs


def build_model(words: pd.DataFrame) -> ToxicityModel:
    """Two interpolated Kneser-Ney models over one vocabulary.

    words: word (its key, ascending), ordinary, toxic (texts of either class that hold it) and contexts
    (different words before it in both). The discounts' mass of either class goes
    to the words in proportion to their contexts. The fewer texts of a class can be
    expected to hold a word, the more its estimate leans on this shared backoff:
    half, where ``BACKOFF`` texts are expected.
    """
    shared = (words["contexts"].to_numpy(float) + 1) / (words["contexts"].sum() + len(words))
    logs = []
    for kind in ("toxic", "ordinary"):
        texts = words[kind].to_numpy(float)
        total = max(1.0, texts.sum())
        own = (np.maximum(texts - DISCOUNT, 0) + DISCOUNT * (texts > 0).sum() * shared) / total
        trust = total * shared / (total * shared + BACKOFF)
        estimate = trust * own + (1 - trust) * shared
        logs.append(np.log(estimate / estimate.sum()))
    return ToxicityModel(words["word"].to_numpy(np.int64), np.append(logs[0] - logs[1], 0.0))


def calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """Fit the probability of label 1 to the evidence by logistic regression (lightly regularised)."""
    if len(set(toxic.tolist())) < 2:
        return
    scale = float(evidence.std()) or 1.0
    x = np.column_stack([np.ones(len(evidence)), evidence / scale])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
    model.bias, model.slope = float(w[0]), float(w[1] / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, calibrating: int = 5_000, least_texts: int = 2) -> ToxicityModel:
    """Learn from labelled documents that are not held out.

    A fifth of them, at most ``calibrating``, chosen by a hash of their id, only
    sets the mapping to probabilities. The models count all others; a word
    enters their vocabulary when ``least_texts`` of these texts hold it.
    """
    known = written(
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(~held_out(F.col("doc_id"))),
        "labels")
    sample = (
        known.filter(F.crc32(F.col("doc_id").cast("string")) % 5 == 1).orderBy(F.xxhash64("doc_id")).limit(calibrating)
        .select("doc_id", F.lit(True).alias("calibrates"))
    )
    known = known.join(F.broadcast(sample), "doc_id", "left").fillna(False, "calibrates")
    bodies = docs.select("doc_id", docs["text"].alias("body")).filter(F.col("body").isNotNull() & ~held_out(F.col("doc_id")))
    texts = written(bodies.join(known, "doc_id"), "labelled_texts")
    counted = texts.filter("not calibrates").select("body", "toxic")
    words = (
        counted.mapInArrow(_count, "word long, ordinary long, toxic long").groupBy("word")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .filter(F.col("ordinary") + F.col("toxic") >= least_texts).toPandas().sort_values("word", ignore_index=True)
    )
    contexts = (
        counted.mapInArrow(_contexts(words["word"].to_numpy(np.int64)), "pair long").distinct()
        .groupBy(F.shiftright("pair", 32).alias("place")).count().toPandas().set_index("place")["count"]
    )
    words["contexts"] = contexts.reindex(words.index, fill_value=0)
    model = build_model(words)
    check = texts.filter("calibrates").select("toxic", evidence_column(F.col("body"), model).alias("evidence")).toPandas()
    calibrate(model, check["evidence"].to_numpy(float), check["toxic"].to_numpy(float))
    return model


def evidence_column(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([model.evidence(t.as_py()) for t in texts], pa.float64())

    return evidence(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, **settings: int) -> DataFrame:
    """One row per document row: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    Null and empty texts get the score of no evidence either way. Without any
    usable label every score is the same and below 0.5.
    """
    model = fit_toxicity(docs, labels, **settings)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(np.array([model.evidence(t.as_py()) for t in texts], dtype=float)))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
