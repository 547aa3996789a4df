"""Language identification by rank-order n-gram profiles.

Each language is the ranked list of its most frequent letter n-grams. A text is
given the language whose list its own ranking differs from least, summed over
the text's n-grams (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kioskpulse.llm.byte_bpe import LETTER, class_table
from kioskpulse.llm.tables import written

UNKNOWN = "und"
PROFILE_SIZE = 300


def held_out(doc_id: Column) -> Column:
    """Every fifth document, by checksum of its id; models learn from the others."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the text's letters with their counts; anything else separates words.

    A key packs up to three code points of 21 bits each.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    codes = np.where(class_table()[codes] == LETTER, codes, 0x20)
    codes = codes[np.append(True, (codes[1:] != 0x20) | (codes[:-1] != 0x20))]
    pairs = codes[:-1] | codes[1:] << 21
    keys = np.concatenate([codes[codes != 0x20], pairs, pairs[:-1] | codes[2:] << 42])
    return np.unique(keys, return_counts=True) if len(codes) > 1 else (keys[:0], keys[:0])


def ranked(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by key."""
    return keys[np.lexsort((keys, -counts))[:size]]


def _count(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams, added up for about ``most`` of them at a time."""
    for batch in batches:
        languages, texts = batch.column("lang").to_pylist(), batch.column("body")
        for language in sorted(set(languages)):
            held, size = [], 0
            own = [i for i, other in enumerate(languages) if other == language]
            for i in own:
                held.append(ngrams(texts[i].as_py()))
                size += len(held[-1][0])
                if size < most and i != own[-1]:
                    continue
                keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate([c for _, c in held]), minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(keys), pa.string()), "gram": keys, "n": counts})
                held, size = [], 0


def fit_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ranked profile of each language in column ``lang``, from every text in ``body``.

    Rows without a language or text are left out. Only ``size`` n-grams a language reach the driver.
    """
    rows = labelled.select("lang", "body").dropna()
    counts = written(
        rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {language: np.array(grams) for language, grams in profiles.items()}


def classify(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[str, float]:
    """The nearest language and 1 minus its distance as a share of the largest possible one."""
    own = ranked(*ngrams(text or ""), size)
    if not len(own) or not profiles:
        return UNKNOWN, 0.0
    places = np.arange(len(own))
    best, least = UNKNOWN, np.inf
    for language, (keys, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        distance = np.where(keys[at] == own, np.minimum(np.abs(ranks[at] - places), size), size).sum()
        if distance < least:
            best, least = language, distance
    return best, 1 - float(least) / (size * len(own))


def language_column(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column; ``und`` and 0 without any letter."""
    lookup = {}
    for language, profile in profiles.items():
        if len(profile):
            order = np.argsort(profile)
            lookup[language] = (profile[order], order)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [classify(t.as_py(), lookup, size) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return identify(text)


def profiles_of(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles learned from the documents that are not held out."""
    return fit_profiles(docs.filter(~held_out(docs["doc_id"])).select(docs["lang"], docs["text"].alias("body")))


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, held_out, lang_pred, score (0 to 1).

    Null texts and texts without a letter get ``und`` and 0; repeated rows get the same result.
    """
    found = docs.select("doc_id", language_column(docs["text"], profiles_of(docs)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents in which a language can be told, columns unchanged; texts without letters go.

    When no document names its language there is nothing to compare with, and
    every text with letters stays.
    """
    profiles = profiles_of(docs)
    if profiles:
        return docs.filter(language_column(docs["text"], profiles)["lang_pred"] != UNKNOWN)

    @F.arrow_udf("boolean")
    def has_letters(texts: pa.Array) -> pa.Array:
        return pa.array([len(ngrams(t.as_py() or "")[0]) > 0 for t in texts], pa.bool_())

    return docs.filter(has_letters(docs["text"]))
